"""The nine catalog reports and their CSV export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.catalog import TABLE_ORDER, CatalogTables
from tidewater.sources.csv import write_csv
from tidewater.sources.writes import run_concurrently


def entity_overview(t: CatalogTables) -> DataFrame:
    """Report 1: every loaded entity with generation and measures in source units, by id."""
    return t.entities.select("id", "name", "generation", F.col("height").alias("height_dm"),
                             F.col("weight").alias("weight_hg"), "base_experience").orderBy("id")


def entities_with_types(t: CatalogTables) -> DataFrame:
    """Report 2: entities with their types and slots, by id then slot."""
    return (t.entities.select("id", "name")
            .join(t.entity_types.select(F.col("entity_id").alias("id"), "type_name", "slot"), "id", "inner")
            .orderBy(F.col("id"), F.col("slot").asc_nulls_last(), F.col("type_name")))


def entities_with_abilities(t: CatalogTables) -> DataFrame:
    """Report 3: entities with abilities, hidden flag and slot, by id then slot."""
    return (t.entities.select("id", "name")
            .join(t.entity_abilities.select(F.col("entity_id").alias("id"), "ability_name", "is_hidden", "slot"),
                  "id", "inner")
            .orderBy(F.col("id"), F.col("slot").asc_nulls_last(), F.col("ability_name")))


def entities_with_stats(t: CatalogTables) -> DataFrame:
    """Report 4: base stats of every loaded entity in long form, by id then stat name."""
    return (t.entities.select("id", "name")
            .join(t.stats.select(F.col("entity_id").alias("id"), "stat_name", "base_stat", "effort"), "id", "inner")
            .orderBy("id", "stat_name"))


def top_entities_by_stat(t: CatalogTables, stat: str = "hp", k: int = 10) -> DataFrame:
    """Report 5: the ``k`` entities with the highest base value of ``stat`` (ties: smaller id)."""
    rows = (t.stats.filter(F.col("stat_name") == F.lit(stat))
            .select(F.col("entity_id").alias("id"), F.col("base_stat").alias(stat))
            .join(t.entities.select("id", "name", "generation"), "id", "inner"))
    return rows.orderBy(F.col(stat).desc_nulls_last(), F.col("id")).limit(k).select("id", "name", "generation", stat)


def entities_per_generation(t: CatalogTables) -> DataFrame:
    """Report 6: loaded entities per generation, in plain text order."""
    return (t.entities.groupBy("generation").agg(F.count(F.lit(1)).cast("bigint").alias("total_entities"))
            .orderBy(F.col("generation").asc_nulls_last()))


def most_common_types(t: CatalogTables) -> DataFrame:
    """Report 7: types by the number of entities carrying them, most first."""
    return (t.entity_types.groupBy("type_name").agg(F.count(F.lit(1)).cast("bigint").alias("total_entities"))
            .orderBy(F.col("total_entities").desc(), F.col("type_name")))


def moves_per_method(t: CatalogTables) -> DataFrame:
    """Report 8: distinct moves learnable per learning method, most first."""
    return (t.entity_moves.groupBy("learn_method")
            .agg(F.count_distinct("move_name").cast("bigint").alias("total_moves"))
            .orderBy(F.col("total_moves").desc(), F.col("learn_method").asc_nulls_last()))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Report 9: row count of each of the eight tables (0 when empty), by table name."""
    parts = [tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("total"))
             .select(F.lit(name).alias("tabela"), "total") for name in TABLE_ORDER]
    return reduce(DataFrame.unionByName, parts).orderBy("tabela")


REPORT_FILES = [
    ("01_entity_overview.csv", entity_overview),
    ("02_entities_with_types.csv", entities_with_types),
    ("03_entities_with_abilities.csv", entities_with_abilities),
    ("04_entities_with_stats.csv", entities_with_stats),
    ("05_top10_hp.csv", top_entities_by_stat),
    ("06_entities_per_generation.csv", entities_per_generation),
    ("07_most_common_types.csv", most_common_types),
    ("08_moves_per_method.csv", moves_per_method),
]


def catalog_report_export(spark: SparkSession, t: CatalogTables, out_dir: str) -> DataFrame:
    """Write every report as CSV under ``out_dir`` (one folder per report file name, part files in the
    report's order) and return (file_name, rows).

    Each report is written once; the row counts are read back from the written files.
    """
    reports = [(name, fn(t)) for name, fn in REPORT_FILES]
    reports.append(("09_table_row_counts.csv", table_row_counts({n: t.table(n) for n in TABLE_ORDER})))
    run_concurrently({name: (lambda n=name, df=df: write_csv(df, f"{out_dir}/{n}")) for name, df in reports})
    counts = [spark.read.option("header", "true").option("multiLine", "true").csv(f"{out_dir}/{name}")
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("file_name"), "rows")
              for name, _ in reports]
    return reduce(DataFrame.unionByName, counts)


def moves_per_version_group(t: CatalogTables) -> DataFrame:
    """Distinct learnable moves and entities per version group, most moves first."""
    return (t.entity_moves.groupBy("version_group")
            .agg(F.count_distinct("move_name").cast("bigint").alias("total_moves"),
                 F.count_distinct("entity_id").cast("bigint").alias("total_entities"))
            .orderBy(F.col("total_moves").desc(), F.col("version_group").asc_nulls_last()))
