"""The nightly run against full builds of every table, for several days on the irregular tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_multiset
from tidewater.plans import analytics, catalog_store, staging
from tidewater.plans.layers import materializer
from tidewater.sources import raw_zone
from tidewater.sources.parts import PartedTable
from tidewater.sources.tables import read_table


def rows(df):
    return as_multiset(tuple(r) for r in df.collect())


def full_build(sources, tree, keep):
    """Every table of the nightly run computed at once from all rows."""
    sales, feed, lines = sources["transactions"], sources["products"], sources["logs"]
    products, logs = keep(staging.stg_products(feed)), keep(staging.stg_logs(lines))
    fact = keep(analytics.fct_sales(staging.stg_transactions(sales), products))
    return {
        "stg_transactions": staging.stg_transactions(sales), "stg_transactions_rejects": staging.stg_transactions_rejects(sales),
        "stg_products": products, "stg_logs": logs, "log_parse_rejects": staging.log_parse_rejects(lines),
        "stg_api": catalog_store.stg_api(sources["api"]), "fct_sales": fact, "dim_products": analytics.dim_products(products, tree),
        "dim_users": analytics.dim_users(logs, fact), "conversion_funnel": analytics.conversion_funnel(logs),
        "sales_by_day": analytics.sales_by_period(fact, "day"),
    }


def sources_until(spark, root, first, last):
    day = F.col("ingest_date")
    return {s: read_table(spark, root, t).filter((day > F.lit(first)) & (day <= F.lit(last))) for s, t in raw_zone.RAW_SOURCES.items()}


def test_only_touched_parts_are_written(spark, scratch):
    table = PartedTable(spark, f"{scratch}/table", "k bigint, v string", "k div 10")
    assert table.read().count() == 0
    files = lambda: {os.path.join(folder, f) for folder, _, found in os.walk(table.path) for f in found if f.endswith(".parquet")}
    table.replace(spark.createDataFrame([(k, "old") for k in range(40)], "k bigint, v string"), range(4))
    before = files()
    table.replace(spark.createDataFrame([(15, "new")], "k bigint, v string"), [1, 2])
    kept = before & files()
    assert kept == {f for f in before if "_part=0" in f or "_part=3" in f}
    assert sorted(r.k for r in table.read().collect()) == [*range(10), 15, *range(30, 40)]
    assert table.read([2]).count() == 0
