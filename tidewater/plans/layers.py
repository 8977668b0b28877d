"""Entry points of the staging, analytics and dashboard layers.

Each layer writes its tables under one folder and returns (table_name, rows) read back from what was
written. Downstream layers read the upstream layer's written tables, which cuts lineage between
layers: a lost executor re-runs only the current layer's stages. Writes overwrite whole tables, so a
rerun on the same inputs leaves the same tables.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import analytics, catalog_store, staging
from tidewater.sources.writes import run_concurrently

STAGING_TABLES = ["stg_transactions", "stg_transactions_rejects", "stg_products", "stg_logs",
                  "log_parse_rejects", "stg_api"]
ANALYTICS_TABLES = ["fct_sales", "dim_products", "dim_users", "conversion_funnel"]
DASHBOARD_TABLES = ["sales_by_period", "product_performance", "top_products_per_category", "conversion_funnel"]


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    def write(name: str):
        return lambda: tables[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")

    run_concurrently({name: write(name) for name in tables})
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def materializer(spark: SparkSession, folder: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a DataFrame under ``folder`` and returns it read back (a lineage cut)."""
    counter = itertools.count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{folder}/part-{next(counter)}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return materialize


@contextmanager
def scratch(spark: SparkSession, folder: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A materializer for intermediate tables; its own new folder under ``folder`` is removed at the end."""
    path = f"{folder}/_work-{uuid.uuid4().hex}"
    try:
        yield materializer(spark, path)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def refresh_staging(spark: SparkSession, transactions: DataFrame, feed: DataFrame, lines: DataFrame,
                    responses: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Clean, type and deduplicate every raw source; write the six staging tables.

    Log lines are parsed once: the parsed lines feed both the events and their quarantine.
    """
    keep = materializer(spark, f"{out_dir}/_work")
    parsed = keep(staging.parse_log_lines(lines))
    tables = {
        "stg_transactions": staging.stg_transactions(transactions),
        "stg_transactions_rejects": staging.stg_transactions_rejects(transactions),
        "stg_products": staging.stg_products(feed),
        "stg_logs": staging.stg_logs(lines, keep, parsed),
        "log_parse_rejects": staging.log_parse_rejects(lines, parsed),
        "stg_api": catalog_store.stg_api(responses),
    }
    return _write_all(spark, tables, out_dir)


def refresh_analytics(spark: SparkSession, stg: dict[str, DataFrame], category_tree: DataFrame,
                      out_dir: str) -> dict[str, DataFrame]:
    """Sales fact, product and user dimensions and the funnel, from the staging tables."""
    fct = analytics.fct_sales(stg["stg_transactions"], stg["stg_products"])
    tables = {
        "fct_sales": fct,
        "dim_products": analytics.dim_products(stg["stg_products"], category_tree),
        "dim_users": analytics.dim_users(stg["stg_logs"], fct),
        "conversion_funnel": analytics.conversion_funnel(stg["stg_logs"]),
    }
    return _write_all(spark, tables, out_dir)


def refresh_dashboards(spark: SparkSession, fct: DataFrame, dim: DataFrame, stg_logs: DataFrame,
                       out_dir: str, period: str = "month") -> dict[str, DataFrame]:
    """The tables behind the sales, product and funnel dashboards."""
    written = _write_all(spark, {"product_performance": analytics.product_performance(fct, dim)}, out_dir)
    tables = {
        "sales_by_period": analytics.sales_by_period(fct, period),
        "top_products_per_category": analytics.top_products_per_category(written["product_performance"]),
        "conversion_funnel": analytics.conversion_funnel(stg_logs),
    }
    written.update(_write_all(spark, tables, out_dir))
    return {n: written[n] for n in DASHBOARD_TABLES}
