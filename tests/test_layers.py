from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import as_multiset
from tidewater.plans import analytics, catalog_store, sales, staging
from tidewater.sources import raw_zone
from tidewater.sources.tables import SCHEMAS, read_table

D = dt.date(2025, 7, 15)


def rows(df):
    return as_multiset(tuple(r) for r in df.collect())


def test_transaction_merge_equals_full_staging_and_is_idempotent(spark, data_root):
    tx = read_table(spark, f"{data_root}/odd", "shop_transactions")
    day = F.col("ingest_date")
    stored = staging.stg_transactions(tx.filter(day < F.lit(D)))
    new = tx.filter(day >= F.lit(D))
    merged = staging.merge_transactions(stored, new)
    assert rows(merged) == rows(staging.stg_transactions(tx))
    assert rows(staging.merge_transactions(merged, new)) == rows(merged)
    assert rows(staging.stg_transactions(merged.withColumn("transaction_date", F.lit("x")).limit(0))) == rows(merged.limit(0))


def test_product_merge_equals_full_staging_and_is_idempotent(spark, data_root):
    feed = read_table(spark, f"{data_root}/odd", "product_feed")
    day = F.col("ingest_date")
    old, new = feed.filter(day < F.lit(D)), feed.filter(day >= F.lit(D))
    table, versions = staging.merge_products(staging.stg_products(old), staging.product_versions(old), new)
    assert rows(table) == rows(staging.stg_products(feed))
    again, _ = staging.merge_products(table, versions, new)
    assert rows(again) == rows(table)


def test_raw_zone_round_trip_and_day_replay(spark, data_root, tmp_path):
    zone = str(tmp_path)
    tx = read_table(spark, f"{data_root}/odd", "shop_transactions")
    raw_zone.land(tx, zone, "transactions")
    schema = SCHEMAS["shop_transactions"]
    assert rows(raw_zone.read_landed(spark, zone, "transactions", schema)) == rows(tx)
    day = tx.select("ingest_date").first()[0]
    raw_zone.land(tx.filter(F.col("ingest_date") == F.lit(day)), zone, "transactions")
    assert rows(raw_zone.read_landed(spark, zone, "transactions", schema)) == rows(tx)


def test_approximate_counts_within_five_percent(spark, data_root):
    logs = staging.unique_events(read_table(spark, f"{data_root}/sf0.01", "nav_log_lines"))
    known = logs.filter(F.col("user_id").isNotNull())
    exact = {r[0]: r[1] for r in known.groupBy(F.to_date("ts")).agg(F.count_distinct("user_id")).collect()}
    approx = {r["day"]: r["visitors"] for r in analytics.daily_visitors_approx(logs).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    views = known.filter((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    exact_p = {r[0]: (r[1], r[2]) for r in views.groupBy("product_id").agg(F.count_distinct("user_id"), F.count("*")).collect()}
    for r in analytics.product_reach_approx(logs).collect():
        viewers, n = exact_p[r["product_id"]]
        assert r["views"] == n and abs(r["viewers"] - viewers) <= 0.05 * viewers


def test_funnel_counts_never_increase(spark, data_root):
    logs = staging.unique_events(read_table(spark, f"{data_root}/odd", "nav_log_lines"))
    for r in analytics.conversion_funnel(logs).collect():
        assert r["users_view"] >= r["users_click"] >= r["users_purchase"]


def test_category_repair_impact_keeps_total_value(spark, data_root):
    root = f"{data_root}/sf0.01"
    tx, products = read_table(spark, root, "shop_transactions"), read_table(spark, root, "product_catalog")
    out = sales.category_repair_impact(tx, products).collect()
    assert abs(sum(r["value_before"] for r in out) - sum(r["value_after"] for r in out)) < 1e-6
    assert sum(r["rows_before"] for r in out) == sales.daily_product_sales(tx, products).count()


def test_listing_fails_when_a_page_never_succeeded(spark, data_root):
    import pytest

    responses = read_table(spark, f"{data_root}/sf0.01", "api_responses")
    assert catalog_store.rest_page_listing(responses).count() > 0
    # A made-up listing page that only ever failed.
    broken = spark.createDataFrame(
        [("https://api.example.invalid/creature?limit=100&offset=900", "page", 503, None, "HTTP 503", 3,
          dt.datetime(2025, 6, 1), dt.date(2025, 6, 1))], SCHEMAS["api_responses"])
    with pytest.raises(RuntimeError):
        catalog_store.rest_page_listing(responses.unionByName(broken))


def test_replaying_an_ingest_day_changes_nothing(spark, data_root):
    tx = read_table(spark, f"{data_root}/odd", "shop_transactions")
    day = tx.select("ingest_date").first()[0]
    replayed = tx.unionByName(tx.filter(F.col("ingest_date") == F.lit(day)))
    assert rows(staging.stg_transactions(replayed)) == rows(staging.stg_transactions(tx))
    feed = read_table(spark, f"{data_root}/odd", "product_feed")
    fday = feed.select("ingest_date").first()[0]
    again = feed.unionByName(feed.filter(F.col("ingest_date") == F.lit(fday)))
    assert rows(staging.stg_products(again)) == rows(staging.stg_products(feed))
