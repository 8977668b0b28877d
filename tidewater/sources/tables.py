"""Declared schemas of the raw input tables and a reader that enforces them.

Every job reads its inputs with these schemas rather than trusting inference, so a producer that
changes a column type fails loudly at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SHOP_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", MONEY),
])

PRODUCT_FEED = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])

CATEGORY_TREE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("department", T.StringType()),
])

NAV_LOG_LINES = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ingest_date", T.DateType()),
])

SALES_EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "shop_transactions": SHOP_TRANSACTIONS,
    "product_catalog": PRODUCT_CATALOG,
    "product_feed": PRODUCT_FEED,
    "category_tree": CATEGORY_TREE,
    "nav_log_lines": NAV_LOG_LINES,
    "api_responses": API_RESPONSES,
    "sales_export_lines": SALES_EXPORT_LINES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of one Parquet file per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
