"""The raw zone: every source kept unchanged, partitioned by ingest day, so any day can be replayed.

Writes use dynamic partition overwrite: writing a day's rows replaces that day's folder and nothing
else, so replaying a day is idempotent. No shuffle is added before the write - each task writes its
own files for the days it holds - so a heavy day costs as many parallel writers as it has input
splits; ``spark.sql.files.maxRecordsPerFile`` bounds file sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "ingest_date"

RAW_SOURCES = {
    "transactions": "shop_transactions",
    "products": "product_feed",
    "logs": "nav_log_lines",
    "api": "api_responses",
}


def source_path(zone: str, source: str) -> str:
    return f"{zone.rstrip('/')}/{source}"


def land(df: DataFrame, zone: str, source: str, max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` unchanged under the zone, one folder per ingest day, replacing only those days."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(PARTITION)
     .parquet(source_path(zone, source)))


def read_landed(spark: SparkSession, zone: str, source: str, schema: T.StructType) -> DataFrame:
    """Read a landed source back with its declared schema (the day comes from the folder names)."""
    return spark.read.schema(schema).parquet(source_path(zone, source)).select(*schema.fieldNames())


def read_day(spark: SparkSession, zone: str, source: str, schema: T.StructType, day) -> DataFrame:
    """Rows landed for one day; the filter prunes to that day's folder."""
    return read_landed(spark, zone, source, schema).filter(F.col(PARTITION) == F.lit(day))


def landed_counts(spark: SparkSession, zone: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """(source, ingest_date, rows) over everything landed for the given sources."""
    parts = [read_landed(spark, zone, src, schema).groupBy(PARTITION).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(src).alias("source"), PARTITION, "rows") for src, schema in schemas.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
