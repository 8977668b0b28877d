"""Values of the analytics tables and catalog reports on small made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows
from tidewater.plans import analytics, catalog_store, reports, sales
from tidewater.plans.catalog import CatalogTables
from tidewater.sources.tables import API_RESPONSES, PRODUCT_CATALOG, SHOP_TRANSACTIONS

JUNE, JULY = dt.date(2025, 6, 30), dt.date(2025, 7, 1)


def at(text):
    return dt.datetime.fromisoformat(f"2025-06-{text}+00:00")


@pytest.fixture(scope="module")
def products(spark):
    rows = [("p1", 1, "Lamp", "Kitchen", Decimal("9.50")), ("p2", 2, "Atlas", "Books", None), ("p3", 2, "Atlas copy", "Toys", None), ("p4", None, "Radio", None, None), ("p5", 5, "Phone", "Electronics", None)]
    return spark.createDataFrame(rows, "sku string, product_id long, product_name string, category string, list_price decimal(18,2)")


@pytest.fixture(scope="module")
def fct(spark, products):
    rows = [
        (1, JUNE, 7, 1, 2, "10.00"), (2, JUNE, 7, 1, 3, None), (3, JUNE, 8, 1, -1, "10.00"), (4, JULY, 8, 1, 1, "4.00"),
        (5, JULY, None, 2, 1, "-5.00"), (6, JULY, 9, 77, 4, "1.25"), (7, JULY, 9, None, 0, "3.00"), (8, JULY, 7, 2, 2, "0.00"),
    ]
    staged = spark.createDataFrame([(*r[:5], r[5] and Decimal(r[5])) for r in rows], "transaction_id long, transaction_day date, user_id long, product_id long, quantity long, price decimal(18,2)")
    return analytics.fct_sales(staged, products).cache()


def test_sales_meet_the_smallest_sku_of_their_product(fct):
    assert_same_rows(fct.select("transaction_id", "sku", "category", "line_value", "is_priced", "is_positive", "known_product"), [
        (1, "p1", "Kitchen", Decimal(20), True, True, True), (2, "p1", "Kitchen", None, None, True, True),
        (3, "p1", "Kitchen", Decimal(-10), True, False, True), (4, "p1", "Kitchen", Decimal(4), True, True, True),
        (5, "p2", "Books", Decimal(-5), False, True, True), (6, None, None, Decimal(5), True, True, False),
        (7, None, None, Decimal(0), True, False, False), (8, "p2", "Books", Decimal(0), False, True, True),
    ])


def test_monthly_sales(fct):
    assert_same_rows(analytics.sales_by_period(fct), [
        (dt.date(2025, 6, 1), "Kitchen", 5, 20.0, 10.0), (JULY, "Kitchen", 1, 4.0, 4.0), (JULY, "Books", 3, 0.0, 0.0), (JULY, None, 4, 5.0, 1.25),
    ])
    weeks = {(r.period_start, r.category) for r in analytics.sales_by_period(fct, "week").collect()}
    assert weeks == {(JUNE, "Kitchen"), (JUNE, "Books"), (JUNE, None)}


def test_products_with_department_tier_and_performance(spark, products, fct):
    tree = spark.createDataFrame([("Kitchen", "Home"), ("Books", "Media"), ("Electronics", "Technology"), ("Toys", "Leisure")], "category string, department string")
    dim = analytics.dim_products(products, tree)
    assert_same_rows(dim.select("sku", "department", "category_importance"), [
        ("p1", "Home", None), ("p2", "Media", "Medium"), ("p3", "Leisure", "Low"), ("p4", None, None), ("p5", "Technology", "High"),
    ])
    performance = analytics.product_performance(fct, dim)
    assert_same_rows(performance.drop("product_name", "category"), [
        ("p1", 3, 6, 24.0, 8.0, 2), ("p2", 2, 3, 0.0, None, 1), ("p3", 0, 0, 0.0, None, 0), ("p4", 0, 0, 0.0, None, 0), ("p5", 0, 0, 0.0, None, 0),
    ])


def test_users_from_visits_and_sales(spark, fct):
    first, second = at("03 23:50:00"), at("05 08:00:00")
    rows = [(7, first, first, "view"), (7, at("04 00:05:00"), first, "click"), (7, second, second, "purchase"), (5, second, second, "error"), (None, second, second, "view")]
    users = analytics.dim_users(spark.createDataFrame(rows, "user_id long, ts timestamp, session_start timestamp, event_type string"), fct)
    names = ["user_id", "sessions", "active_days", "views", "clicks", "purchases", "signups", "errors", "orders", "spend"]
    assert_same_rows(users.select(*names), [(7, 2, 3, 1, 1, 1, 0, 0, 3, 20.0), (5, 1, 1, 0, 0, 0, 0, 1, 0, 0.0), (8, 0, 0, 0, 0, 0, 0, 0, 1, 4.0), (9, 0, 0, 0, 0, 0, 0, 0, 1, 5.0)])


def test_funnel_needs_the_steps_in_order(spark):
    events = [
        (1, "03 10:00", "view"), (1, "03 10:01", "click"), (1, "03 10:02", "purchase"), (2, "03 10:00", "click"), (2, "03 11:00", "view"), (2, "03 12:00", "purchase"),
        (3, "03 10:00", "view"), (3, "03 10:00", "click"), (4, "03 09:00", "purchase"), (4, "03 10:00", "view"), (4, "03 10:05", "click"), (1, "04 10:00", "click"), (None, "05 10:00", "view"),
    ]
    rows = spark.createDataFrame([(u, at(t), kind) for u, t, kind in events], "user_id long, ts timestamp, event_type string")
    assert_same_rows(analytics.conversion_funnel(rows), [(dt.date(2025, 6, 3), 4, 2, 1, 0.5, 0.5), (dt.date(2025, 6, 4), 0, 0, 0, None, None)])


def test_known_defects_are_counted(spark):
    categories = ["Books", "Books ", " books", "TOYS", "Bokks", "Bokks\t", "", "  ", None]
    catalog = spark.createDataFrame([(k, f"s{k}", "x", c, None) for k, c in enumerate(categories)], PRODUCT_CATALOG)
    amounts = [(0, "1"), (0, "0"), (2, "0"), (None, None), (1, "2")]
    sold = spark.createDataFrame([(k, 1, 1, "2025-06-01", q, p and Decimal(p), at("01"), JUNE) for k, (q, p) in enumerate(amounts)], SHOP_TRANSACTIONS)
    tree = spark.createDataFrame([("Books",), ("Toys",)], "category string")
    found = {r.defect: r.rows for r in sales.profile_sales_inputs(sold, catalog, tree).collect()}
    assert found == {"padded_category": 4, "wrong_case_category": 2, "misspelt_category": 2, "zero_price": 2, "zero_quantity": 2}


def test_catalog_reports_keep_values_and_order(spark):
    frame = spark.createDataFrame
    tables = dict.fromkeys(CatalogTables.__dataclass_fields__)
    tables["entities"] = frame([(2, "ivy", 64, 7, 69, "gen-i"), (1, "bud", None, 10, None, None), (3, "oak", 1, 2, 3, "gen-ii")], "id long, name string, base_experience int, height int, weight int, generation string")
    tables["entity_types"] = frame([(2, 11, "poison", 2), (2, 10, "grass", 1), (1, 10, "grass", None)], "entity_id long, type_id long, type_name string, slot int")
    tables["entity_abilities"] = frame([(2, 5, "climb", True, 3), (2, 6, "bloom", False, 1)], "entity_id long, ability_id long, ability_name string, is_hidden boolean, slot int")
    tables["stats"] = frame([(2, "speed", 45, 0), (2, "hp", 60, 1), (1, "hp", 60, 0)], "entity_id long, stat_name string, base_stat int, effort int")
    tables["entity_moves"] = frame([(1, "cut", "machine"), (2, "cut", "machine"), (2, "dig", "machine"), (2, "cut", "tutor"), (2, "fly", None)], "entity_id long, move_name string, learn_method string")
    loaded = CatalogTables(**tables)
    values = lambda report: [tuple(r) for r in report(loaded).collect()]
    assert values(reports.entity_overview) == [(1, "bud", None, 10, None, None), (2, "ivy", "gen-i", 7, 69, 64), (3, "oak", "gen-ii", 2, 3, 1)]
    assert values(reports.entities_with_types) == [(1, "bud", "grass", None), (2, "ivy", "grass", 1), (2, "ivy", "poison", 2)]
    assert values(reports.entities_with_abilities) == [(2, "ivy", "bloom", False, 1), (2, "ivy", "climb", True, 3)]
    assert values(reports.entities_with_stats) == [(1, "bud", "hp", 60, 0), (2, "ivy", "hp", 60, 1), (2, "ivy", "speed", 45, 0)]
    assert values(reports.top_entities_by_stat) == [(1, "bud", None, 60), (2, "ivy", "gen-i", 60)]
    assert values(reports.moves_per_method) == [("machine", 2), ("tutor", 1), (None, 1)]


def test_api_answers_become_flat_rows(spark):
    full = {"id": 4, "name": "ivy", "base_experience": 64, "height": 7, "weight": 69, "species": {"url": "u/4/"}, "types": [{}, {}], "abilities": [], "moves": None, "stats": [{}]}
    answers = [("entity", 200, json.dumps(full)), ("entity", 200, '{"id": 5}'), ("entity", 200, "[1]"), ("entity", 200, '{"id": 6'), ("entity", 500, None), ("species", 200, '{"id": 7}')]
    rows = spark.createDataFrame([(f"u{k}", kind, status, body, None, 1, at("01"), JUNE) for k, (kind, status, body) in enumerate(answers)], API_RESPONSES)
    found = {r.url: tuple(r)[3:] for r in catalog_store.stg_api(rows).collect()}
    assert set(found) == {"u0", "u1"}
    assert found["u0"][:6] == (4, "ivy", 64, 7, 69, "u/4/") and found["u0"][6:8] == (2, 0) and found["u0"][9] == 1
    assert found["u1"][:6] == (5, None, None, None, None, None)
