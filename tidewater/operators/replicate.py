"""Repeat each row a given number of times without building one huge array per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1000


def replicate(df: DataFrame, times: str, partitions: int | None = None) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (the column is dropped; 0 or less drops the row).

    The count is split into chunks of at most ``CHUNK`` in three levels, so no generated array holds
    more than ``CHUNK`` elements for counts up to a billion (and grows only as count / 10^6 beyond),
    and the first-level chunks are redistributed before they are expanded, so one heavily repeated
    row does not expand inside a single task.
    """
    big = CHUNK * CHUNK
    n = F.col(times).cast("bigint")
    outer = df.filter(n > 0).withColumn("_r1", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(n / F.lit(big)) - 1)))
    outer = outer.withColumn("_left1", F.least(F.lit(big).cast("bigint"), n - F.col("_r1") * big))
    outer = outer.repartition(partitions) if partitions else outer.repartition("_r1", *df.columns)
    mid = outer.withColumn("_r2", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_left1") / F.lit(CHUNK)) - 1)))
    mid = mid.withColumn("_left2", F.least(F.lit(CHUNK).cast("bigint"), F.col("_left1") - F.col("_r2") * CHUNK))
    out = mid.withColumn("_r3", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_left2"))))
    return out.drop(times, "_r1", "_left1", "_r2", "_left2", "_r3")
