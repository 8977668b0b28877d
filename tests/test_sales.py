from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tidewater.plans import sales
from tidewater.sources.tables import PRODUCT_CATALOG, SHOP_TRANSACTIONS


def _tx(spark, rows):
    full = [(r[0], None, r[1], r[2], r[3], None if r[4] is None else Decimal(str(r[4])),
             dt.datetime(2025, 8, 1), dt.date(2025, 8, 2)) for r in rows]
    return spark.createDataFrame(full, SHOP_TRANSACTIONS)


def _products(spark, rows):
    return spark.createDataFrame([(pid, f"SK-{pid}", name, cat, None) for pid, name, cat in rows], PRODUCT_CATALOG)


# The twelve sales and eight products of the original study, with product 6 already repaired.
GOLDEN_TX = [
    (1, 1, "2025-08-01", 1, 2500), (2, 2, "2025-08-01", 2, 200), (3, 3, "2025-08-01", 1, 450),
    (4, 4, "2025-08-02", 5, 10), (5, 1, "2025-08-02", 1, 2500), (6, 2, "2025-08-02", 1, 200),
    (7, 4, "2025-08-02", 10, 10), (8, 3, "2025-08-02", 1, 450), (9, 5, "2025-08-03", 3, 0),
    (10, 6, "2025-08-03", 2, 50), (11, 7, "2025-08-03", 0, 120), (12, 8, "2025-08-03", 1, 100),
]
GOLDEN_PRODUCTS = [
    (1, "Laptop", "Electronics "), (2, "Headphones", "Electronics"), (3, "Office Chair", "Furniture"),
    (4, "Notebook", "Stationery"), (5, "Book", "Books"), (6, "T-Shirt", "Clothing"),
    (7, "Action Figure", "Toys"), (8, "Gift Card", " Electronics"),
]


def d(s):
    return dt.date.fromisoformat(s)


def test_daily_product_sales_golden(spark):
    out = sales.daily_product_sales(_tx(spark, GOLDEN_TX), _products(spark, GOLDEN_PRODUCTS))
    assert out.columns == sales.SALES_COLUMNS
    assert_same_rows(out, [
        ("Headphones", d("2025-08-01"), "High", 2, 400.0, 200.0),
        ("Laptop", d("2025-08-01"), "High", 1, 2500.0, 2500.0),
        ("Office Chair", d("2025-08-01"), "Low", 1, 450.0, 450.0),
        ("Headphones", d("2025-08-02"), "High", 1, 200.0, 200.0),
        ("Laptop", d("2025-08-02"), "High", 1, 2500.0, 2500.0),
        ("Notebook", d("2025-08-02"), "Low", 15, 150.0, 10.0),
        ("Office Chair", d("2025-08-02"), "Low", 1, 450.0, 450.0),
        ("Gift Card", d("2025-08-03"), "High", 1, 100.0, 100.0),
        ("T-Shirt", d("2025-08-03"), "Low", 2, 100.0, 50.0),
        ("Book", d("2025-08-03"), "Medium", 3, 0.0, 0.0),
    ])


def test_sales_by_transaction_golden_and_audit(spark):
    original = sales.sales_by_transaction(_tx(spark, GOLDEN_TX), _products(spark, GOLDEN_PRODUCTS))
    assert original.count() == 12
    findings = sales.audit_sales_rows(original)
    issues = sorted(r["issue"] for r in findings.collect())
    assert issues.count("null_tier") == 6
    assert issues.count("zero_value") == 2
    assert issues.count("zero_quantity") == 1
    ticket = {r["product_name"]: r["avg_ticket"] for r in original.collect()}
    assert ticket["Action Figure"] is None


def test_daily_product_sales_edge_cases(spark):
    tx = _tx(spark, [
        (1, 1, "2025-08-01T10:00:00Z", 2, 10),       # priced
        (2, 1, "2025-08-01 12:00:00", 3, 0),         # unpriced in the same group
        (3, 1, "2025-08-01T23:30:00-03:00", 1, 5),   # next UTC day
        (4, 99, "2025-08-01", 1, 7),                 # no product
        (5, None, "2025-08-01", 1, 8),               # NULL product
        (6, 2, "31/07/2025", 1, 4),                  # unparseable day
        (7, 2, "2025-08-01", -1, 4),                 # return, dropped
        (8, 2, "2025-08-01", None, 4),               # NULL quantity, dropped
        (9, 3, "2025-08-01", 2, -5),                 # negative price counts as unpriced
        (10, 4, "2025-08-01", 1, None),              # NULL price
        (11, 5, "2025-08-01", 1, 3),                 # same name as product 1
    ])
    products = _products(spark, [(1, "Lamp", "Toys"), (2, "Pen", "toys"), (3, "Sofa", "Furniture\t"),
                                 (4, "Mug", None), (5, "Lamp", "Toys ")])
    out = sales.daily_product_sales(tx, products)
    assert_same_rows(out, [
        ("Lamp", d("2025-08-01"), "Low", 6, 23.0, 23.0 / 3),
        ("Lamp", d("2025-08-02"), "Low", 1, 5.0, 5.0),
        (None, d("2025-08-01"), None, 2, 15.0, 7.5),
        ("Pen", None, None, 1, 4.0, 4.0),
        ("Sofa", d("2025-08-01"), None, 2, 0.0, 0.0),
        ("Mug", d("2025-08-01"), None, 1, 0.0, 0.0),
    ])
    empty = sales.daily_product_sales(tx.limit(0), products)
    assert empty.count() == 0


def test_compare_is_multiset_difference(spark):
    left = spark.createDataFrame([("a", None, None, 1, 1.0, None)] * 3 + [("b", None, "High", 2, 2.0, 1.0)],
                                 sales.SALES_SCHEMA)
    right = spark.createDataFrame([("a", None, None, 1, 1.0, None), ("c", None, None, 0, 0.0, 0.0)],
                                  sales.SALES_SCHEMA)
    out = sales.compare_sales_results(left, right)
    assert_same_rows(out, [
        ("original_only", "a", None, None, 1, 1.0, None),
        ("original_only", "a", None, None, 1, 1.0, None),
        ("original_only", "b", None, "High", 2, 2.0, 1.0),
        ("corrected_only", "c", None, None, 0, 0.0, 0.0),
    ])
    assert sales.report_row_counts(left, right) == (4, 2)
