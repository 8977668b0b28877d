"""The JSON export of sales: every form of a value gives one result, and a day can be taken in again."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.helpers import as_multiset
from tidewater.plans import sales_export, staging
from tidewater.sources.tables import read_table

DAY = dt.date(2025, 9, 2)
LINES = "file_name string, ingest_date date, line string"


def read(spark, lines):
    return {r.line: r for r in sales_export.read_export(spark.createDataFrame([("f", DAY, line) for line in lines], LINES)).collect()}


def document(price="1", quantity="2", number="7", date='{"$date": "2025-09-02T10:00:00.250Z"}'):
    return f'{{"price": {price}, "transaction_id": {number}, "shipping": {{"price": 9}}, "quantity": {quantity}, "transaction_date": "n/a", "updated_at": {date}}}'


# Made-up documents in all forms of a value.
def test_the_form_never_changes_the_value(spark):
    wrap = lambda kind, text: f'{{"$number{kind}": "{text}"}}'
    same = [document(p, q, n, d) for p, q, n, d in zip(
        ["12.345", wrap("Double", "12.345"), wrap("Decimal", "12.3450"), "1.2345e1", wrap("Decimal", "1.2345E+1")],
        ["2", "2.0", wrap("Int", "2"), wrap("Long", "2"), wrap("Double", "2.0")],
        ["7", wrap("Long", "7"), wrap("Int", "7"), "7.0", "7e0"],
        ['{"$date": "2025-09-02T10:00:00.250Z"}', '{"$date": {"$numberLong": "1756807200250"}}', '{"$date": "2025-09-02T07:00:00.250-03:00"}'] * 2)]
    found = {tuple(r)[3:] for r in read(spark, same).values()}
    assert len(found) == 1
    row = next(iter(read(spark, same[:1]).values()))
    assert (row.transaction_id, row.quantity, row.price, row.transaction_date, row.reason) == (7, 2, Decimal("12.35"), "n/a", None)


def test_other_values_are_null(spark):
    odd = ['"N/A"', "NaN", '{"$numberDecimal": "NaN"}', "null", "true", "[1]", '{"$numberInt": 2}', '{"$numberInt": "2", "x": 1}', '"2"', "2.5", "1e30"]
    rows = read(spark, [document(quantity=value) for value in odd])
    assert len(rows) == len(odd)
    assert all(r.quantity is None for r in rows.values())
    assert read(spark, [document(price="-0.005")])[document(price="-0.005")].price == Decimal("-0.01")


def test_unusable_lines_are_rejected(spark):
    good = document()
    reasons = {
        "": "not_json", "[": "not_json", "null": "not_json", "[]": "not_json", good[:-5]: "not_json", good + "]": "not_json", good + "}": "not_json",
        good + " " + good: "not_json", good + "," + good: "not_json", "{}": "no_transaction_id", document(number="7.5"): "no_transaction_id",
        document(date='"2025-09-02"'): "no_updated_at", document(date='{"$date": {"$numberLong": "9999999999999999"}}'): "no_updated_at", f" \t{good}\t ": None,
    }
    assert {line: row.reason for line, row in read(spark, list(reasons)).items()} == reasons


def plain(value, whole=True):
    """A value of the given tables in plain Python."""
    if isinstance(value, dict):
        value = next(iter(value.values()))
        value = value if isinstance(value, str) else None
    elif isinstance(value, (str, bool)):
        value = None
    if value is None or not re.fullmatch(r"-?[\d.]+", str(value)):
        return None
    number = Decimal(str(value))
    return (int(number) if number == int(number) else None) if whole else number.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_are_taken_in_once(spark, data_root, scratch, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "sales_export_lines")
    sales, rejects = sales_export.ingest_export(lines, scratch)
    expected = []
    for row in lines.collect():
        try:
            doc = json.loads(row.line)
        except ValueError:
            continue
        if isinstance(doc, dict) and plain(doc.get("transaction_id")) is not None and isinstance(doc.get("updated_at"), dict):
            numbers = [plain(doc.get(c)) for c in ("transaction_id", "user_id", "product_id", "quantity")]
            expected.append((*numbers, doc.get("transaction_date"), plain(doc.get("price"), False), row.ingest_date))
    columns = ["transaction_id", "user_id", "product_id", "quantity", "transaction_date", "price", "ingest_date"]
    found = as_multiset(tuple(r) for r in sales.select(*columns).collect())
    assert found == as_multiset(expected) and expected
    assert rejects.count() == lines.count() - len(expected)
    day = lines.agg({"ingest_date": "min"}).first()[0]
    again, _ = sales_export.ingest_export(lines.filter(lines.ingest_date == day), scratch)
    assert as_multiset(tuple(r) for r in again.select(*columns).collect()) == found
    assert staging.stg_transactions(again).count() > 0
