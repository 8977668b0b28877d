"""As-of lookup: what was last known of a key at the time of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 24 * 3600


def latest_before(rows: DataFrame, events: DataFrame, key: str, at: str, tie: str, value: str) -> DataFrame:
    """``rows`` with the column ``value`` of the latest of ``events`` of the same ``key`` at or before their time ``at``.

    Of events at the same time, the one with the larger ``tie`` counts. The value is null where there is no such event.
    A key's time line is read day by day, and only one row a day is carried on to later days, so that a busy key
    doesn't end in one task.
    """
    known = events.select(key, at, F.col(tie).alias("_tie"), F.struct(value).alias("_event"), F.lit(None).cast(rows.schema).alias("_row"))
    asked = rows.select(key, at, F.lit(None).cast(events.schema[tie].dataType).alias("_tie"), F.lit(None).cast(known.schema["_event"].dataType).alias("_event"), F.struct(*rows.columns).alias("_row"))
    line = known.filter(F.col(key).isNotNull()).unionByName(asked.filter(F.col(key).isNotNull()))
    line = line.withColumn("_day", F.floor(F.unix_seconds(at) / BUCKET_SECONDS))
    so_far = Window.partitionBy(key, "_day").orderBy(F.col(at), F.col("_row").isNotNull(), F.col("_tie")).rowsBetween(Window.unboundedPreceding, 0)
    today = line.withColumn("_event", F.last("_event", ignorenulls=True).over(so_far)).filter("_row is not null")
    last = line.groupBy(key, "_day").agg(F.max_by("_event", F.when(F.col("_event").isNotNull(), F.struct(at, "_tie"))).alias("_last"))
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "_day", F.last("_last", ignorenulls=True).over(days_before).alias("_carried"))
    found = today.join(carried, [key, "_day"]).select("_row.*", F.coalesce("_event", "_carried")[value].alias(value))
    return found.unionByName(rows.filter(F.col(key).isNull()).withColumn(value, F.lit(None).cast(events.schema[value].dataType)))
