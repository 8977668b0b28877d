"""Plan shape: Python stays out of the plans (except REST I/O), scans are pruned and filtered, and
first-row-per-key is limited before its shuffle."""

from __future__ import annotations

import pytest

from tidewater import jobs
from tidewater.plans import staging
from tidewater.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

PURE_JOBS = ["daily_product_sales", "sales_by_transaction", "audit_sales_rows", "compare_sales_results",
             "profile_sales_inputs", "orphan_sales", "sales_data_quality_daily", "stg_transactions_rejects",
             "log_parse_rejects", "user_sessions", "late_log_events", "sales_by_period", "product_performance",
             "top_products_per_category", "daily_visitors_approx", "catalog_entities", "catalog_entity_moves",
             "catalog_name_dimensions", "entities_with_stats", "moves_per_method", "api_fetch_health",
             "catalog_load_summary", "stg_api", "product_price_history"]


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", PURE_JOBS)
def test_no_python_in_plan(spark, sf001, job, capsys):
    text = plan_text(getattr(jobs, job)(spark, sf001), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_flagship_scan_is_pruned_and_filtered(spark, sf001, capsys):
    text = plan_text(jobs.daily_product_sales(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)]" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "user_id" not in scan and "updated_at" not in scan


def test_first_row_per_key_is_limited_before_the_shuffle(spark, sf001, capsys):
    tx = read_table(spark, sf001, "shop_transactions")
    text = plan_text(staging.stg_transactions(tx), capsys)
    assert text.count("WindowGroupLimit") >= 2
