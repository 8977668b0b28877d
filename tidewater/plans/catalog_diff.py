"""What an insert-only catalog has missed: its loaded documents against the newest ones."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans import catalog

#: The rows that a document gives in each table, without ids that the catalog deals out and without the species' generation.
DOCUMENT_ROWS = {
    "entities": lambda docs: catalog.entity_facts(docs).select(F.col("id").alias("entity_id"), "name", "base_experience", "height", "weight"),
    "entity_types": catalog.type_links,
    "entity_abilities": catalog.ability_links,
    "entity_moves": lambda docs: catalog.move_rows(docs).drop("row_id"),
    "stats": catalog.stat_rows,
}


def catalog_refresh_diff(responses: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per loaded entity and table, how many rows its newest valid document would add and remove.

    Each row of the newest document counts +1 and each of the loaded one -1; what is left per distinct row is the difference.
    Ids with a single document are left out before anything is unpacked. ``materialize`` writes the chosen documents once.
    """
    valid = catalog.parse_entity_documents(responses).filter("reason is null and entity_id is not null")
    ends = valid.groupBy("entity_id").agg(
        F.min_by("_v", "_key").alias("loaded"), F.max_by("_v", "_key").alias("newest"), F.min("_key").alias("first"), F.max("_key").alias("last"))
    chosen = materialize(ends.filter("first != last").select("entity_id", "loaded", "newest"))
    rows = []
    for table, rows_of in DOCUMENT_ROWS.items():
        for side, weight in (("loaded", -1), ("newest", 1)):
            given = rows_of(chosen.select("entity_id", F.col(side).alias("_v")))
            rows.append(given.select("entity_id", F.lit(table).alias("tabela"), F.to_json(F.struct(*given.columns)).alias("row"), F.lit(weight).alias("weight")))
    net = reduce(DataFrame.unionByName, rows).groupBy("entity_id", "tabela", "row").agg(F.sum("weight").alias("net")).filter("net != 0")
    return net.groupBy("entity_id", "tabela").agg(
        F.sum(F.greatest("net", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("rows_removed"))
