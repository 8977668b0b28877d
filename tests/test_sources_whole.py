"""Sources read everything they are given: part files, listings longer than advertised, unusual lines."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidewater import jobs
from tidewater.plans import staging
from tidewater.sources import rest
from tidewater.sources.tables import SCHEMAS

DAY = dt.date(2025, 6, 1)
TIME = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("files", [1, 3])
def test_log_stream_reads_every_part_file(spark, scratch, sf001, files):
    lines = spark.read.parquet(f"{sf001}/nav_log_lines.parquet")
    lines.repartition(files).write.parquet(f"{scratch}/nav_log_lines.parquet")
    assert jobs.log_stream_collect(spark, scratch).count() == lines.count()


def test_log_stream_reads_a_single_file(spark, sf001):
    assert jobs.log_stream_collect(spark, sf001).count() == spark.read.parquet(f"{sf001}/nav_log_lines.parquet").count()


class LongerThanAdvertised(rest.RestListing):
    """A made-up collection of 42 entities that advertises 25."""

    sleep = staticmethod(lambda seconds: None)

    @classmethod
    def name(cls):
        return "longer_than_advertised"

    @staticmethod
    def transport(url, timeout):
        offset = int(url.split("offset=")[1])
        found = [{"name": f"n{k}", "url": f"u{k}"} for k in range(offset, min(offset + 10, 42))]
        return 200, json.dumps({"count": 25, "next": "more" if offset + 10 < 42 else None, "results": found}), None


def test_listing_goes_on_past_the_advertised_count(spark):
    listed = rest.read_pages(spark, "http://example.invalid/x", page_size=10, source=LongerThanAdvertised)
    assert sorted(r.url for r in listed.collect()) == sorted(f"u{k}" for k in range(42))


def test_price_history_looks_past_unreadable_prices(spark):
    days = [(DAY, "10.00"), (DAY + dt.timedelta(1), "N/A"), (DAY + dt.timedelta(2), "12.00")]
    rows = [("SK-1", 1, "p", "Toys", price, "f.csv", day) for day, price in days]
    feed = spark.createDataFrame(rows, "sku string, product_id long, product_name string, category string, list_price string, file_name string, ingest_date date")
    assert [(float(r.previous_price), float(r.list_price), r.change_pct) for r in staging.product_price_history(feed).collect()] == [(10, 12, 20)]


def test_an_object_after_a_tab_is_json(spark):
    line = '\t{"event_id": 1, "ts": "2025-06-01T10:00:00.000Z", "event_type": "view", "user_id": 5}'
    lines = spark.createDataFrame([(TIME, DAY, 5, line), (TIME, DAY, None, "[]")], SCHEMAS["nav_log_lines"])
    assert [r.line for r in staging.log_parse_rejects(lines).collect()] == ["[]"]
