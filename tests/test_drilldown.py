"""Sales at all levels against sums, buyers and prices taken from the sales fact row by row."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tidewater import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_level_equals_its_own_sales(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    products = {r.sku: (r.department, r.category) for r in jobs.dim_products(spark, root).collect()}
    groups = defaultdict(list)
    for sale in jobs.fct_sales(spark, root).filter("is_positive").collect():
        department, category = products.get(sale.sku, (None, None))
        for time in (("day", sale.transaction_day), ("month", sale.transaction_day.replace(day=1)), ("all", None)):
            for product in (("category", department, category), ("department", department, None), ("all", None, None)):
                groups[*time, *product].append(sale)
    found = {(r.time_level, r.period_start, r.product_level, r.department, r.category): r for r in jobs.sales_drilldown(spark, root).collect()}
    assert found.keys() == groups.keys()
    for key, sales in groups.items():
        row, priced = found[key], [s for s in sales if s.price is not None and s.price > 0]
        assert row.units == sum(s.quantity for s in sales)
        assert row.revenue == sum(s.line_value for s in priced)
        buyers = len({s.user_id for s in sales} - {None})
        assert abs(row.buyers - buyers) <= 0.05 * buyers
        if priced:
            assert sum(float(s.price) <= row.median_price for s in priced) >= 0.48 * len(priced)
            assert sum(float(s.price) >= row.median_price for s in priced) >= 0.48 * len(priced)
        else:
            assert row.median_price is None
