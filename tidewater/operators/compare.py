"""Multiset comparison of two results with one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.replicate import replicate


def net_difference(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows that one side holds more often than the other, with ``_net``: above 0 if that is ``left``.

    Rows count +1 on the left and -1 on the right, summed per distinct row (NULL equals NULL, doubles by value). The
    partial aggregation runs before the shuffle, so repeated rows cost one entry each.
    """
    tagged = left.select(*columns, F.lit(1).alias("_w")).unionByName(right.select(*columns, F.lit(-1).alias("_w")))
    return tagged.groupBy(*columns).agg(F.sum("_w").alias("_net")).filter(F.col("_net") != 0)


def multiset_difference(left: DataFrame, right: DataFrame, columns: Sequence[str],
                        left_label: str, right_label: str, side: str = "side") -> DataFrame:
    """Rows present more often on one side, repeated by the surplus, tagged with their side."""
    cols = list(columns)
    labelled = net_difference(left, right, cols).select(
        F.when(F.col("_net") > 0, F.lit(left_label)).otherwise(F.lit(right_label)).alias(side),
        *cols, F.abs(F.col("_net")).alias("_times"))
    return replicate(labelled, "_times")


def side_counts(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    """Row counts of both sides in one job."""
    tagged = left.select(F.lit(1).alias("_w")).unionByName(right.select(F.lit(-1).alias("_w")))
    row = tagged.agg(F.count_if(F.col("_w") == 1).alias("l"), F.count_if(F.col("_w") == -1).alias("r")).first()
    return int(row["l"]), int(row["r"])
