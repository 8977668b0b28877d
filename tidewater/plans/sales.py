"""The sales study: the original and corrected daily sales queries, their audit and comparison,
product repairs, input profiling and sales monitors.

Transactions are the large, skewed fact (a few best sellers take a large share of rows); products
grow with the catalogue. The aggregating queries therefore pre-aggregate transactions on
``(product_id, day)`` before they meet the products, so a hot product costs one partial-aggregate row
per task instead of a skewed join partition, and the join input shrinks by orders of magnitude.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.money import line_value
from tidewater.functions.text import strip_spaces, strip_whitespace
from tidewater.functions.tiers import CATEGORY_FIXES, corrected_tier, original_tier
from tidewater.functions.timeparse import iso_utc_day
from tidewater.operators.audit import audit_rows, count_findings
from tidewater.operators.cleaning import remap_values, trim_columns
from tidewater.operators.compare import multiset_difference, side_counts
from tidewater.sources.csv import read_csv, write_csv
from tidewater.sources.tables import PRODUCT_CATALOG

log = logging.getLogger(__name__)

SALES_COLUMNS = ["product_name", "transaction_day", "category_importance",
                 "total_quantity", "total_value", "avg_ticket"]

SALES_SCHEMA = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("transaction_day", T.DateType()),
    T.StructField("category_importance", T.StringType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_value", T.DoubleType()),
    T.StructField("avg_ticket", T.DoubleType()),
])


def _zero_money() -> Column:
    return F.lit(0).cast("decimal(38,2)")


def _products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category")


def daily_product_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Corrected daily sales per product name, trimmed category and UTC day.

    Only positive quantities count; unmatched sales keep a NULL name and category. ``total_value``
    and the ticket's denominator cover priced rows (price > 0) only, so ``avg_ticket`` is the mean
    unit price over priced units, 0 when there are none. Money is summed as exact decimals.
    """
    priced = F.col("price") > 0
    per_product_day = (
        transactions
        .filter(F.col("quantity") > 0)
        .select("product_id", iso_utc_day("transaction_date").alias("transaction_day"), "quantity",
                F.when(priced, line_value(F.col("price"), F.col("quantity"))).alias("priced_value"),
                F.when(priced, F.col("quantity")).alias("priced_quantity"))
        .groupBy("product_id", "transaction_day")
        .agg(F.sum("quantity").alias("quantity"),
             F.sum("priced_value").alias("priced_value"),
             F.sum("priced_quantity").alias("priced_quantity"))
    )
    joined = per_product_day.join(_products(products), "product_id", "left")
    grouped = (
        joined.groupBy("product_name", strip_spaces("category").alias("category"), "transaction_day")
        .agg(F.sum("quantity").alias("total_quantity"),
             F.coalesce(F.sum("priced_value"), _zero_money()).alias("value"),
             F.coalesce(F.sum("priced_quantity"), F.lit(0)).alias("priced_quantity"))
    )
    return grouped.select(
        "product_name",
        "transaction_day",
        corrected_tier(F.col("category")).alias("category_importance"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        F.col("value").cast("double").alias("total_value"),
        F.when(F.col("priced_quantity") > 0,
               F.col("value").cast("double") / F.col("priced_quantity").cast("double"))
        .otherwise(F.lit(0.0)).alias("avg_ticket"),
    )


def sales_by_transaction(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """The original, faulty query: one group per product name, raw category, day and transaction id.

    No quantity filter and no trimming; the tier compares the raw category with the original
    literals. Kept as the "before" side of the audit and the comparison.
    """
    per_tx = (
        transactions
        .select("transaction_id", "product_id", iso_utc_day("transaction_date").alias("transaction_day"),
                "quantity", line_value(F.col("price"), F.col("quantity")).alias("value"))
        .join(_products(products), "product_id", "left")
        .groupBy("product_name", "category", "transaction_day", "transaction_id")
        .agg(F.sum("quantity").alias("total_quantity"), F.sum("value").alias("value"))
    )
    qty = F.col("total_quantity").cast("double")
    return per_tx.select(
        "product_name",
        "transaction_day",
        original_tier(F.col("category")).alias("category_importance"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        F.col("value").cast("double").alias("total_value"),
        F.when(qty != 0, F.col("value").cast("double") / qty).alias("avg_ticket"),
    )


def category_tier(products: DataFrame) -> DataFrame:
    """Each product's tier from its space-trimmed category (no spelling repair)."""
    return products.select("product_id", "category",
                           corrected_tier(strip_spaces("category")).alias("category_importance"))


def trim_product_fields(products: DataFrame) -> DataFrame:
    """Products with names and categories stripped of leading/trailing spaces (U+0020)."""
    return trim_columns(products.select(*PRODUCT_CATALOG.fieldNames()), ["product_name", "category"])


def repair_categories(products: DataFrame) -> DataFrame:
    """Products with categories trimmed and known misspellings replaced (exact, case-sensitive)."""
    trimmed = trim_columns(products.select(*PRODUCT_CATALOG.fieldNames()), ["category"])
    return remap_values(trimmed, "category", CATEGORY_FIXES)


def write_product_table(spark: SparkSession, products: DataFrame, path: str) -> DataFrame:
    """Write a repaired product table to a new location and return it as read back."""
    products.write.mode("overwrite").parquet(path)
    return spark.read.schema(PRODUCT_CATALOG).parquet(path)


def audit_rules() -> dict[str, Column]:
    """The three audit rules on a sales result: missing tier, zero value, zero quantity."""
    return {
        "null_tier": F.col("category_importance").isNull(),
        "zero_value": F.coalesce(F.col("total_value"), F.lit(0.0)) == 0,
        "zero_quantity": F.coalesce(F.col("total_quantity"), F.lit(0)) == 0,
    }


def audit_sales_rows(sales: DataFrame) -> DataFrame:
    """One finding per sales row and broken rule."""
    return audit_rows(sales, ["product_name", "transaction_day"], audit_rules())


def compare_sales_results(original: DataFrame, corrected: DataFrame) -> DataFrame:
    """Rows found on only one side of the two sales results, as multisets."""
    return multiset_difference(original, corrected, SALES_COLUMNS, "original_only", "corrected_only")


def report_row_counts(original: DataFrame, corrected: DataFrame) -> tuple[int, int]:
    """Log and return the row counts of both sales results."""
    n_original, n_corrected = side_counts(original, corrected)
    log.info("sales comparison: original %d rows, corrected %d rows", n_original, n_corrected)
    return n_original, n_corrected


def profile_sales_inputs(transactions: DataFrame, products: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Counts of the five known input defects: padded, wrongly cased and misspelt categories in the
    products, zero prices and zero quantities in the sales.

    The vocabulary is the fixed category tree, so it is broadcast.
    """
    vocab = vocabulary.select(F.col("category").alias("_exact"))
    vocab_ci = vocabulary.select(F.lower("category").alias("_lower")).distinct()
    stripped = strip_whitespace("category")
    cats = (
        products.select("category", stripped.alias("_stripped"))
        .join(F.broadcast(vocab), F.col("_stripped") == F.col("_exact"), "left")
        .join(F.broadcast(vocab_ci), F.lower("_stripped") == F.col("_lower"), "left")
    )
    in_vocab = F.col("_exact").isNotNull()
    in_vocab_ci = F.col("_lower").isNotNull()
    cat_counts = cats.agg(
        F.count_if(F.col("category") != F.col("_stripped")).alias("padded_category"),
        F.count_if(~in_vocab & in_vocab_ci).alias("wrong_case_category"),
        F.count_if((F.col("_stripped") != "") & ~in_vocab & ~in_vocab_ci).alias("misspelt_category"),
    )
    tx_counts = transactions.agg(
        F.count_if(F.col("price") == 0).alias("zero_price"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantity"),
    )
    cat_rows = cat_counts.select(F.expr(
        "stack(3, 'padded_category', 'product_catalog', padded_category, "
        "'wrong_case_category', 'product_catalog', wrong_case_category, "
        "'misspelt_category', 'product_catalog', misspelt_category) as (defect, table_name, rows)"))
    tx_rows = tx_counts.select(F.expr(
        "stack(2, 'zero_price', 'shop_transactions', zero_price, "
        "'zero_quantity', 'shop_transactions', zero_quantity) as (defect, table_name, rows)"))
    return cat_rows.unionByName(tx_rows).select("defect", "table_name", F.col("rows").cast("bigint"))


def category_repair_impact(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Rows and value per tier of the corrected daily sales before and after category repair.

    Both sides share the same scan and pre-aggregation of the transactions (Spark reuses the
    exchange), and the per-tier comparison is one aggregation over the tagged union.
    """
    before = daily_product_sales(transactions, products).select(
        "category_importance", "total_value", F.lit(True).alias("_before"))
    after = daily_product_sales(transactions, repair_categories(products)).select(
        "category_importance", "total_value", F.lit(False).alias("_before"))
    b = F.col("_before")
    return before.unionByName(after).groupBy("category_importance").agg(
        F.count_if(b).cast("bigint").alias("rows_before"),
        F.count_if(~b).cast("bigint").alias("rows_after"),
        F.coalesce(F.sum(F.when(b, F.col("total_value"))), F.lit(0.0)).alias("value_before"),
        F.coalesce(F.sum(F.when(~b, F.col("total_value"))), F.lit(0.0)).alias("value_after"),
    )


def orphan_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Daily sales whose product id is NULL or unknown to the catalogue.

    Transactions are first reduced to one row per (product id, day) so the anti-join against the
    catalogue moves aggregates, not sales.
    """
    positive = F.col("quantity") > 0
    per_product_day = (
        transactions.select(
            "product_id", iso_utc_day("transaction_date").alias("transaction_day"),
            F.when(positive, F.col("quantity")).alias("units"),
            F.when(positive & (F.col("price") > 0), line_value(F.col("price"), F.col("quantity"))).alias("value"))
        .groupBy("product_id", "transaction_day")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("units").alias("units"), F.sum("value").alias("value"))
    )
    orphans = per_product_day.join(products.select("product_id"), "product_id", "left_anti")
    return orphans.groupBy("transaction_day").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.count("product_id").cast("bigint").alias("unknown_ids"),
        F.coalesce(F.sum(F.when(F.col("product_id").isNull(), F.col("sales"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("value"), _zero_money()).cast("double").alias("value"),
    )


def sales_csv_export(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    """Write a sales result as CSV (overwriting) and return the file read back with its schema."""
    write_csv(sales, path)
    return read_csv(spark, path, SALES_SCHEMA)


@dataclass
class ComparisonRun:
    original_rows: int
    corrected_rows: int
    summary: DataFrame


def sales_query_comparison(spark: SparkSession, transactions: DataFrame, products: DataFrame,
                           out_dir: str) -> ComparisonRun:
    """Run both sales queries, save each as CSV, audit both and compare their sizes.

    Each result is written once and the counts and findings are read from the written files, so the
    queries run one time each.
    """
    original_path = f"{out_dir}/original"
    corrected_path = f"{out_dir}/corrected"
    original = sales_csv_export(spark, sales_by_transaction(transactions, products), original_path)
    corrected = sales_csv_export(spark, daily_product_sales(transactions, products), corrected_path)
    rules = audit_rules()
    summary = (
        original.select(F.lit("original").alias("query"), *SALES_COLUMNS)
        .unionByName(corrected.select(F.lit("corrected").alias("query"), *SALES_COLUMNS))
        .groupBy("query")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
             sum(F.count_if(F.coalesce(c, F.lit(False))) for c in rules.values()).cast("bigint").alias("findings"))
    )
    counts = {r["query"]: r["rows"] for r in summary.collect()}
    n_original, n_corrected = counts.get("original", 0), counts.get("corrected", 0)
    log.info("sales comparison: original %d rows, corrected %d rows", n_original, n_corrected)
    skeleton = spark.createDataFrame([("original",), ("corrected",)], "query string")
    result = skeleton.join(summary, "query", "left").select(
        "query", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"))
    return ComparisonRun(n_original, n_corrected, result)


__all__ = [
    "SALES_COLUMNS", "SALES_SCHEMA", "audit_rules", "audit_sales_rows", "category_repair_impact",
    "category_tier", "compare_sales_results", "count_findings", "daily_product_sales", "orphan_sales",
    "profile_sales_inputs", "repair_categories", "report_row_counts", "sales_by_transaction",
    "sales_csv_export", "sales_query_comparison", "trim_product_fields", "write_product_table",
]
