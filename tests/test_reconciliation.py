"""The sales reconciliation on made-up rows, and its alarm when a table has lost one."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.plans import analytics, reconciliation, staging
from tidewater.sources.tables import PRODUCT_FEED, SHOP_TRANSACTIONS


def test_every_row_has_an_outcome_and_lost_rows_raise_an_alarm(spark):
    def row(key, quantity=1, price="2.50", version=1, product=7, day=1, date="2025-06-01"):
        at = dt.datetime(2025, 6, version, tzinfo=dt.timezone.utc)
        return key, 1, product, date, quantity, price, at, dt.date(2025, 6, day)

    rows = [row(1), row(1), row(1), row(1, quantity=9, version=2, day=2), row(2, quantity=0), row(3, price=None), row(4, price="0.00"),
            row(5, product=8), row(6, quantity=4), row(None), row(7, quantity=None), row(8, date="soon"), row(6, quantity=4)]
    raw = spark.createDataFrame(rows, SHOP_TRANSACTIONS.simpleString().replace("price:decimal(18,2)", "price:string"))
    raw = raw.withColumn("price", raw.price.cast("decimal(18,2)"))
    feed = spark.createDataFrame([("SK", 7, "Lamp", "Toys", "1", "f", dt.date(2025, 6, 1))], PRODUCT_FEED)
    rejects, staged = staging.stg_transactions_rejects(raw), staging.stg_transactions(raw)
    fct = analytics.fct_sales(staged, staging.stg_products(feed))
    accounts = reconciliation.sales_row_reconciliation(raw, staged, fct)
    found = {(r.ingest_date.day, r.outcome): (r.rows, r.units, float(r.value)) for r in accounts.collect()}
    assert found == {
        (1, "superseded"): (3, 3, 7.5), (2, "complete"): (1, 9, 22.5), (1, "not_positive"): (1, 0, 0), (1, "unpriced"): (2, 2, 0),
        (1, "unknown_product"): (1, 1, 2.5), (1, "complete"): (1, 4, 10), (1, "copy"): (1, 4, 10), (1, "rejected"): (3, 2, 5),
    }
    by_period = analytics.sales_by_period(fct)
    reconciliation.check_totals(accounts, raw, rejects, staged, fct, by_period)
    with pytest.raises(ValueError, match="rows of the fact.*"):
        reconciliation.check_totals(accounts, raw, rejects, staged, fct.filter("transaction_id <> 6"), by_period)
    with pytest.raises(ValueError, match="missing sales: 2 accounted for"):
        partly = staged.filter("transaction_id <> 6")
        reconciliation.check_totals(reconciliation.sales_row_reconciliation(raw, partly, fct), raw, rejects, partly, fct, by_period)
