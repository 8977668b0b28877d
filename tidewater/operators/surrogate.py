"""Surrogate ids for name dimensions: a pure function of the name.

An id is the 63-bit xxhash64 of the name. It needs no sort, no window and no coordination between
tasks, it is the same however the plan is partitioned or re-evaluated (so a bridge resolved in one
job always agrees with the dimension written by another), and it never changes once given. Two names
sharing an id is astronomically unlikely for name vocabularies; ``id_collisions`` finds it, and the
catalog store refuses to commit a batch that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK = 0x7FFFFFFFFFFFFFFF


def name_id(name: Column) -> Column:
    """Stable positive bigint id of a name."""
    return F.xxhash64(name).bitwiseAND(F.lit(_MASK))


def assign_ids(names: DataFrame, name_col: str) -> DataFrame:
    """Each distinct non-null name with its id."""
    return (names.select(name_col).filter(F.col(name_col).isNotNull()).distinct()
            .withColumn("id", name_id(F.col(name_col))))


def extend_dimension(existing: DataFrame, names: DataFrame, name_col: str = "name") -> DataFrame:
    """Get-or-create: ``existing`` (name, id) plus the new names with their ids; existing ids never change."""
    new_names = names.select(name_col).filter(F.col(name_col).isNotNull()).distinct() \
        .join(existing.select(name_col), name_col, "left_anti")
    return existing.select(name_col, "id").unionByName(assign_ids(new_names, name_col))


def id_collisions(dimension: DataFrame) -> DataFrame:
    """Ids held by more than one name."""
    return dimension.groupBy("id").agg(F.count_distinct("name").alias("_names")).filter(F.col("_names") > 1)
