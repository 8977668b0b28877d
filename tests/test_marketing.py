"""Marketing queries on small made-up sales, visits and prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from tidewater.plans import marketing


def at(text):
    return dt.datetime.fromisoformat(f"2025-06-{text}+00:00")


SALES = "transaction_id long, user_id long, transaction_ts timestamp, transaction_day date, quantity long, price decimal(18,2)"


def staged(spark, rows):
    return spark.createDataFrame([(k, u, at(t), at(t).date(), q, p and Decimal(p)) for k, u, t, q, p in rows], SALES)


def test_days_between_sales_of_a_buyer(spark):
    sales = staged(spark, [
        (5, 1, "01 10:00", 1, None), (4, 1, "01 10:00", 2, "1"), (6, 1, "01 11:00", 0, "1"), (7, 1, "09 00:00", 1, "1"),
        (8, 1, "20 00:00", 1, "1"), (9, None, "01 10:00", 1, "1"), (10, None, "02 10:00", 1, "1"), (11, 2, "03 10:00", 1, "1"),
    ])
    found = {(r.user_id, r.transaction_id, r.previous_transaction_id, r.days) for r in marketing.repeat_purchase_intervals(sales).collect()}
    assert found == {(1, 5, 4, 0), (1, 7, 5, 8), (1, 8, 7, 11)}
    assert marketing.repeat_purchase_intervals(sales.limit(0)).count() == 0


def test_revenue_goes_to_the_latest_visit_before_the_sale(spark):
    sales = staged(spark, [
        (1, 1, "01 10:00", 2, "1.50"), (2, 1, "09 10:00", 1, "4"), (3, 1, "09 09:00", 1, "7"), (4, None, "02 10:00", 1, "5"),
        (5, 2, "01 10:00", 1, "6"), (6, 1, "01 10:00", -1, "9"), (7, 1, "01 10:00", 1, None),
    ])
    visits = [
        (1, 1, "01 10:00", '{"ref":"mail"}'), (2, 1, "01 09:00", '{"ref":"ads"}'), (3, 1, "09 10:00", '{"ref":"search"}'),
        (4, 1, "09 10:00", '{"ref":"ads"}'), (5, 1, "09 10:00", '{"ref":7}'), (6, 2, "01 10:01", '{"ref":"mail"}'), (7, None, "01 00:00", '{"ref":"x"}'),
    ]
    events = spark.createDataFrame([(e, u, at(t), p) for e, u, t, p in visits], "event_id long, user_id long, ts timestamp, props string")
    found = {r.channel: (r.sales, r.buyers, r.revenue) for r in marketing.revenue_by_channel(sales, events).collect()}
    assert found == {"mail": (2, 1, 10.0), "ads": (1, 1, 4.0), None: (2, 1, 11.0)}


def test_sales_meet_the_list_price_of_their_day(spark):
    prices = [("a", at("02 00:00").date(), Decimal(10)), ("a", at("05 00:00").date(), Decimal(0))]
    periods = marketing.list_price_periods(spark.createDataFrame(prices, "sku string, ingest_date date, list_price decimal(18,2)"))
    sales = [(k, at(f"0{k} 00:00").date(), sku, Decimal(5), ok) for k, sku, ok in ((1, "a", True), (2, "a", True), (4, "a", True), (5, "a", True), (6, "b", True), (7, "a", False), (8, None, True))]
    fct = spark.createDataFrame(sales, "transaction_id long, transaction_day date, sku string, price decimal(18,2), is_positive boolean")
    found = {r.transaction_id: (r.list_price, r.price_ratio) for r in marketing.sales_vs_list_price(fct, periods).collect()}
    assert found == {1: (None, None), 2: (10, 0.5), 4: (10, 0.5), 5: (0, None), 6: (None, None)}


def test_related_products_share_two_buyers(spark):
    bought = [(1, s) for s in "abcdefg"] + [(2, "a"), (2, "b"), (2, "c"), (3, "a"), (3, "b"), (4, "d"), (5, "e"), (6, None)]
    fct = spark.createDataFrame([(u, s, True) for u, s in bought * 2] + [(None, "a", True), (4, "a", False)], "user_id long, sku string, is_positive boolean")
    buyers = marketing.product_buyers(fct)
    found = {(r.sku, r["rank"]): (r.related_sku, r.shared_buyers, round(r.strength, 4)) for r in marketing.related_products(buyers).collect()}
    assert found == {
        ("a", 1): ("b", 3, 1.0), ("a", 2): ("c", 2, 0.6667), ("b", 1): ("a", 3, 1.0), ("b", 2): ("c", 2, 0.6667),
        ("c", 1): ("a", 2, 0.6667), ("c", 2): ("b", 2, 0.6667),
    }
    assert marketing.related_products(buyers.limit(0)).count() == 0


USERS = "user_id long, sessions long, active_days long, views long, clicks long, purchases long, orders long, spend double"


def segments_of(spark, rows):
    profiles = marketing.user_profiles_scaled(spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], USERS)).cache()
    return profiles, {r.user_id: r.segment for r in marketing.user_segments(profiles).collect()}


def least_total(points, random, starts=30):
    """Total squared distance of the best of many plain k-means runs."""
    totals = []
    for _ in range(starts):
        centres = points[random.choice(len(points), 5, replace=False)]
        for _ in range(60):
            group = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[group == k].mean(axis=0) if (group == k).any() else centres[k] for k in range(5)])
        totals.append(((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum())
    return min(totals)


def test_user_segments_are_tight_and_ordered_by_spend(spark):
    random = np.random.default_rng(3)
    level = random.gamma(1.0, 3.0, 1500)
    rows = [(*(int(x) for x in random.poisson(v * np.array([2, 1, 9, 4, 1, 0.5]))), 3.0) for v in level]
    rows = [(*r[:6], r[5] * float(random.integers(5, 90))) for r in rows] + [(0, 0, 0, 0, 0, 0, 0.0)] * 300
    profiles, found = segments_of(spark, rows)
    assert len(found) == len(rows) and set(found.values()) == {1, 2, 3, 4, 5}
    assert len({found[k] for k, r in enumerate(rows) if not any(r)}) == 1
    points, segment = np.log1p(np.array(rows)), np.array([found[k] for k in range(len(rows))])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    total = sum(((points[segment == k] - points[segment == k].mean(axis=0)) ** 2).sum() for k in range(1, 6))
    assert total <= least_total(points, random) / 0.95
    spend = [np.mean([r[6] for k, r in enumerate(rows) if found[k] == s]) for s in range(1, 6)]
    assert spend == sorted(spend, reverse=True)


def test_few_distinct_users_make_few_segments(spark):
    rows = [(1, 1, 5, 0, 0, 0, 0.0), (1, 1, 5, 0, 0, 2, 90.0), (1, 1, 5, 0, 0, 0, 0.0), (1, 1, 7, 0, 0, 1, 40.0)]
    assert segments_of(spark, rows)[1] == {0: 3, 1: 1, 2: 3, 3: 2}
    assert segments_of(spark, rows[:1] * 3)[1] == {0: 1, 1: 1, 2: 1}
    assert segments_of(spark, [])[1] == {}
