"""Keep one row per key.

``first_per_key`` uses ``row_number() == 1`` over a key window. Spark plans this with a partial
``WindowGroupLimit`` before the shuffle, so a key repeated across many input partitions sends at most
one row per map task - a hot key does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (ties are broken arbitrarily among equal rows)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str]) -> DataFrame:
    """The row with the greatest ``newest_first`` columns (compared in order) for each key."""
    return first_per_key(df, keys, [F.col(c).desc_nulls_last() for c in newest_first])
