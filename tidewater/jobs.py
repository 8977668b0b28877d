"""Runnable jobs: each takes a session and the folder holding the raw tables (one Parquet file per
table) and returns the job's result as a DataFrame. Jobs that write tables write them under the
session's shared work folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans import (
    analytics,
    api_schema,
    catalog,
    catalog_diff,
    catalog_store,
    categories,
    crawl,
    daily,
    layers,
    marketing,
    product_merge,
    reconciliation,
    reports,
    sales,
    sales_export,
    staging,
)
from tidewater.session import run_dir
from tidewater.sources import raw_zone, writes
from tidewater.sources.tables import SCHEMAS, read_table, table_path
from tidewater.streaming import collect, sessions

log = logging.getLogger(__name__)


def _sales_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "shop_transactions"), read_table(spark, root, "product_catalog")


# ---------------------------------------------------------------- sales study

def daily_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_product_sales(*_sales_inputs(spark, root))


def sales_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_transaction(*_sales_inputs(spark, root))


def category_tier(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_tier(read_table(spark, root, "product_catalog"))


def trim_product_fields(spark: SparkSession, root: str) -> DataFrame:
    repaired = sales.trim_product_fields(read_table(spark, root, "product_catalog"))
    return sales.write_product_table(spark, repaired, run_dir(spark, "trim_product_fields"))


def repair_categories(spark: SparkSession, root: str) -> DataFrame:
    repaired = sales.repair_categories(read_table(spark, root, "product_catalog"))
    return sales.write_product_table(spark, repaired, run_dir(spark, "repair_categories"))


def audit_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    return sales.audit_sales_rows(sales.sales_by_transaction(*_sales_inputs(spark, root)))


def compare_sales_results(spark: SparkSession, root: str) -> DataFrame:
    (tx, products), keep = _sales_inputs(spark, root), _keep(spark, "compare_sales_results")
    original = keep(sales.sales_by_transaction(tx, products))
    corrected = keep(sales.daily_product_sales(tx, products))
    sales.report_row_counts(original, corrected)
    return sales.compare_sales_results(original, corrected)


def profile_sales_inputs(spark: SparkSession, root: str) -> DataFrame:
    tx, products = _sales_inputs(spark, root)
    return sales.profile_sales_inputs(tx, products, read_table(spark, root, "category_tree"))


def category_repair_impact(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_repair_impact(*_sales_inputs(spark, root))


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.orphan_sales(*_sales_inputs(spark, root))


def sales_csv_export(spark: SparkSession, root: str) -> DataFrame:
    corrected = sales.daily_product_sales(*_sales_inputs(spark, root))
    return sales.sales_csv_export(spark, corrected, run_dir(spark, "sales_csv_export"))


def sales_query_comparison(spark: SparkSession, root: str) -> DataFrame:
    tx, products = _sales_inputs(spark, root)
    return sales.sales_query_comparison(spark, tx, products, run_dir(spark, "sales_query_comparison")).summary


# ---------------------------------------------------------------- staging

MERGE_DAY = dt.date(2025, 7, 15)


def _stage_transactions(spark: SparkSession, root: str, out: str) -> DataFrame:
    tx = read_table(spark, root, "shop_transactions")
    writes.run_concurrently({
        "rejects": lambda: staging.stg_transactions_rejects(tx).write.mode("overwrite").parquet(f"{out}/stg_transactions_rejects"),
        "staged": lambda: staging.stg_transactions(tx).write.mode("overwrite").parquet(f"{out}/stg_transactions"),
    })
    return spark.read.parquet(f"{out}/stg_transactions")


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _stage_transactions(spark, root, run_dir(spark, "stg_transactions"))


def stg_transactions_rejects(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_transactions_rejects(read_table(spark, root, "shop_transactions"))


def _merged(spark: SparkSession, root: str, job: str, table: str, merge: str, stored: str) -> DataFrame:
    """A staged table after its rows before ``MERGE_DAY`` and then all later ones were merged into it."""
    store = daily.DailyLayers(spark, run_dir(spark, job), read_table(spark, root, "category_tree"))
    rows, day = read_table(spark, root, table), F.col("ingest_date")
    for part in (day < F.lit(MERGE_DAY), day >= F.lit(MERGE_DAY)):
        getattr(store, merge)(rows.filter(part))
    return store.read(stored)


def stg_transactions_merge(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root, "stg_transactions_merge", "shop_transactions", "merge_sales", "stg_transactions")


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stg_products")
    return staging.write_table(spark, staging.stg_products(read_table(spark, root, "product_feed")), f"{out}/stg_products")


def stg_products_merge(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root, "stg_products_merge", "product_feed", "merge_products", "stg_products")


def log_parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    return staging.log_parse_rejects(read_table(spark, root, "nav_log_lines"))


def _keep(spark: SparkSession, job: str):
    return layers.materializer(spark, f"{run_dir(spark, job)}/_work")


def stg_logs(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stg_logs")
    keep = layers.materializer(spark, f"{out}/_work")
    lines = read_table(spark, root, "nav_log_lines")
    parsed = keep(staging.parse_log_lines(lines))
    writes.run_concurrently({
        "rejects": lambda: staging.log_parse_rejects(lines, parsed).write.mode("overwrite").parquet(f"{out}/log_parse_rejects"),
        "staged": lambda: staging.stg_logs(lines, keep, parsed).write.mode("overwrite").parquet(f"{out}/stg_logs"),
    })
    return spark.read.parquet(f"{out}/stg_logs")


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return staging.user_sessions(staging.stg_logs(read_table(spark, root, "nav_log_lines"), _keep(spark, "user_sessions")))


def late_log_events(spark: SparkSession, root: str) -> DataFrame:
    return staging.late_log_events(staging.unique_events(read_table(spark, root, "nav_log_lines")))


def sales_data_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    return staging.sales_data_quality_daily(*_sales_inputs(spark, root))


# ---------------------------------------------------------------- analytics

def _fct(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fct_sales(staging.stg_transactions(read_table(spark, root, "shop_transactions")),
                               staging.stg_products(read_table(spark, root, "product_feed")))


def _dim(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dim_products(staging.stg_products(read_table(spark, root, "product_feed")),
                                  read_table(spark, root, "category_tree"))


def _logs(spark: SparkSession, root: str, job: str) -> DataFrame:
    return staging.stg_logs(read_table(spark, root, "nav_log_lines"), _keep(spark, job))


def fct_sales(spark: SparkSession, root: str) -> DataFrame:
    return staging.write_table(spark, _fct(spark, root), f"{run_dir(spark, 'fct_sales')}/fct_sales")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.write_table(spark, _dim(spark, root), f"{run_dir(spark, 'dim_products')}/dim_products")


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    users = analytics.dim_users(_logs(spark, root, "dim_users"), _fct(spark, root))
    return staging.write_table(spark, users, f"{run_dir(spark, 'dim_users')}/dim_users")


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    funnel = analytics.conversion_funnel(staging.unique_events(read_table(spark, root, "nav_log_lines")))
    return staging.write_table(spark, funnel, f"{run_dir(spark, 'conversion_funnel')}/conversion_funnel")


def sales_by_period(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sales_by_period(_fct(spark, root), "month")


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_performance(_fct(spark, root), _dim(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_per_category(analytics.product_performance(_fct(spark, root), _dim(spark, root)))


def daily_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_visitors_approx(staging.unique_events(read_table(spark, root, "nav_log_lines")))


def product_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_reach_approx(staging.unique_events(read_table(spark, root, "nav_log_lines")))


# ---------------------------------------------------------------- catalog

def _catalog(spark: SparkSession, root: str) -> catalog.CatalogTables:
    return catalog.build_tables(read_table(spark, root, "api_responses"))


def catalog_entities(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root).entities


def catalog_entity_types(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root).entity_types


def catalog_entity_abilities(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root).entity_abilities


def catalog_entity_moves(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root).entity_moves


def catalog_entity_stats(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root).stats


def catalog_name_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return catalog.name_dimensions(_catalog(spark, root))


def species_generation_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _catalog(spark, root).lookup


def rejected_documents(spark: SparkSession, root: str) -> DataFrame:
    rejects = _catalog(spark, root).rejected
    return staging.write_table(spark, rejects, f"{run_dir(spark, 'rejected_documents')}/rejected_documents")


def entity_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.entity_overview(_catalog(spark, root))


def entities_with_types(spark: SparkSession, root: str) -> DataFrame:
    return reports.entities_with_types(_catalog(spark, root))


def entities_with_abilities(spark: SparkSession, root: str) -> DataFrame:
    return reports.entities_with_abilities(_catalog(spark, root))


def entities_with_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.entities_with_stats(_catalog(spark, root))


def top_entities_by_stat(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_entities_by_stat(_catalog(spark, root), "hp", 10)


def entities_per_generation(spark: SparkSession, root: str) -> DataFrame:
    return reports.entities_per_generation(_catalog(spark, root))


def most_common_types(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_common_types(_catalog(spark, root))


def moves_per_method(spark: SparkSession, root: str) -> DataFrame:
    return reports.moves_per_method(_catalog(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _catalog(spark, root)
    return reports.table_row_counts({n: t.table(n) for n in catalog.TABLE_ORDER})


def catalog_report_export(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "catalog_report_export")
    built = catalog.build_tables(read_table(spark, root, "api_responses"), materialize=layers.materializer(spark, f"{out}/_work"))
    written = catalog.written_tables(spark, built, f"{out}/tables")
    return reports.catalog_report_export(spark, written, f"{out}/reports")


# ---------------------------------------------------------------- catalog load, listing and health

SKIP_CUTOFF = dt.date(2025, 6, 11)


def _loaded_store(spark: SparkSession, root: str, job: str, out: str | None = None) -> catalog_store.CatalogStore:
    store = catalog_store.CatalogStore(spark, f"{out or run_dir(spark, job)}/store")
    store.load(read_table(spark, root, "api_responses"), batch="initial")
    return store


def catalog_extract_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the catalog from landed responses; a run stopped half-way is finished by another one with the same ``out``."""
    catalog_store.require_listing(read_table(spark, root, "api_responses"))
    return _loaded_store(spark, root, "catalog_extract_load", out).row_counts()


def skip_loaded_entities(spark: SparkSession, root: str) -> DataFrame:
    responses = read_table(spark, root, "api_responses")
    day = F.col("ingest_date")
    stored = catalog.build_tables(responses.filter(day < F.lit(SKIP_CUTOFF))).entities.select("id")
    return catalog_store.skip_loaded_entities(responses.filter(day >= F.lit(SKIP_CUTOFF)), stored)


def catalog_load_summary(spark: SparkSession, root: str) -> DataFrame:
    summary = catalog_store.catalog_load_summary(read_table(spark, root, "api_responses"))
    written = staging.write_table(spark, summary, f"{run_dir(spark, 'catalog_load_summary')}/summary")
    for row in written.collect():
        log.info("catalog load: %s %d documents of %d entities", *row)
    return written


def catalog_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    store = _loaded_store(spark, root, "catalog_constraint_check")
    return catalog_store.constraint_violations(store.tables())


def cascade_delete_entities(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "cascade_delete_entities")
    store = catalog_store.CatalogStore(spark, f"{out}/store")
    store.load(read_table(spark, root, "api_responses"), batch="initial")
    tables = store.tables()
    reduced = catalog_store.cascade_delete(
        tables, tables["entities"].filter(F.col("generation") == "unknown").select("id"),
        tables["types"].filter(F.col("name") == "myth").select("id"))
    writes.run_concurrently({n: (lambda n=n, df=df: df.write.mode("overwrite").parquet(f"{out}/reduced/{n}"))
                             for n, df in reduced.items()})
    written = {n: spark.read.schema(catalog.TABLE_SCHEMAS[n]).parquet(f"{out}/reduced/{n}") for n in reduced}
    return reports.table_row_counts(written)


def catalog_refresh_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the newest documents would add to the loaded catalog, or remove from it."""
    out = run_dir(spark, "catalog_refresh_diff")
    with layers.scratch(spark, out) as keep:
        return staging.write_table(spark, catalog_diff.catalog_refresh_diff(read_table(spark, root, "api_responses"), keep), f"{out}/diff")


def rest_page_listing(spark: SparkSession, root: str) -> DataFrame:
    return catalog_store.rest_page_listing(read_table(spark, root, "api_responses"))


def listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    responses = read_table(spark, root, "api_responses")
    return catalog_store.listing_coverage(responses, catalog.build_tables(responses).entities)


def api_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return catalog_store.api_fetch_health(read_table(spark, root, "api_responses"))


def stg_api(spark: SparkSession, root: str) -> DataFrame:
    staged = catalog_store.stg_api(read_table(spark, root, "api_responses"))
    return staging.write_table(spark, staged, f"{run_dir(spark, 'stg_api')}/stg_api")


# ---------------------------------------------------------------- raw zone and streams

INGEST_DAY = dt.date(2025, 7, 1)


def raw_zone_landing(spark: SparkSession, root: str) -> DataFrame:
    zone = f"{run_dir(spark, 'raw_zone_landing')}/raw"
    writes.run_concurrently({source: (lambda s=source, t=table: raw_zone.land(read_table(spark, root, t), zone, s))
                             for source, table in raw_zone.RAW_SOURCES.items()})
    return raw_zone.landed_counts(spark, zone, {s: SCHEMAS[t] for s, t in raw_zone.RAW_SOURCES.items()})


def transactions_daily_ingest(spark: SparkSession, root: str) -> DataFrame:
    zone = f"{run_dir(spark, 'transactions_daily_ingest')}/raw"
    export = read_table(spark, root, "shop_transactions").filter(F.col("ingest_date") == F.lit(INGEST_DAY))
    raw_zone.land(export, zone, "transactions")
    return raw_zone.read_day(spark, zone, "transactions", SCHEMAS["shop_transactions"], INGEST_DAY)


#: Matches the log table whether it is one file or a folder of part files; a stream takes no plain file.
LOG_LINES = "nav_log_lines.{parquet}"


def log_stream_collect(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land raw log lines as a stream; with the folder ``out`` of an earlier run it goes on where that one stopped."""
    out = out or run_dir(spark, "log_stream_collect")
    collect.collect_logs(spark, f"{root}/{LOG_LINES}", f"{out}/raw_logs", f"{out}/checkpoint")
    return collect.read_sink(spark, f"{out}/raw_logs", T.StructType(
        [f for f in SCHEMAS["nav_log_lines"].fields if f.name != "user_id"])).select("received_at", "ingest_date", "line")


def stream_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sessions of the whole log as a stream; with the folder ``out`` of an earlier run it goes on where that one stopped."""
    return sessions.close_sessions(spark, f"{root}/{LOG_LINES}", out or run_dir(spark, "stream_sessions"))


# ---------------------------------------------------------------- layer entry points

def _staging_refresh(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    return layers.refresh_staging(
        spark, read_table(spark, root, "shop_transactions"), read_table(spark, root, "product_feed"),
        read_table(spark, root, "nav_log_lines"), read_table(spark, root, "api_responses"), f"{out}/staging")


def staging_refresh(spark: SparkSession, root: str) -> DataFrame:
    return layers.row_counts(_staging_refresh(spark, root, run_dir(spark, "staging_refresh")))


def analytics_refresh(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "analytics_refresh")
    stg = _staging_refresh(spark, root, out)
    return layers.row_counts(layers.refresh_analytics(
        spark, stg, read_table(spark, root, "category_tree"), f"{out}/analytics"))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "dashboard_refresh")
    stg = _staging_refresh(spark, root, out)
    fct = staging.write_table(spark, analytics.fct_sales(stg["stg_transactions"], stg["stg_products"]),
                              f"{out}/analytics/fct_sales")
    dim = staging.write_table(spark, analytics.dim_products(stg["stg_products"], read_table(spark, root, "category_tree")),
                              f"{out}/analytics/dim_products")
    return layers.row_counts(layers.refresh_dashboards(spark, fct, dim, stg["stg_logs"], f"{out}/dashboards"))


def sales_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Sales read from the document store's JSON export; unusable lines are quarantined beside them."""
    return sales_export.ingest_export(read_table(spark, root, "sales_export_lines"), run_dir(spark, "sales_export_ingest"))[0]


#: The nightly run reported by ``daily_layers_run``; all earlier days are applied before it.
NIGHTLY_DAY = dt.date(2025, 7, 15)


def daily_layers_run(spark: SparkSession, root: str) -> DataFrame:
    """Bring all layers up to date with one day's rows; returns the sales figures that the day restated."""
    store = daily.DailyLayers(spark, run_dir(spark, "daily_layers_run"), read_table(spark, root, "category_tree"))
    sources = {source: read_table(spark, root, table) for source, table in raw_zone.RAW_SOURCES.items()}
    day = F.col("ingest_date")
    store.apply({source: rows.filter(day < F.lit(NIGHTLY_DAY)) for source, rows in sources.items()})
    return store.apply({source: rows.filter(day == F.lit(NIGHTLY_DAY)) for source, rows in sources.items()})


def catalog_live_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Crawl and load the catalog, with recorded responses in place of the API; returns what became of each listed document.

    A run stopped half-way goes on if it is given the same folder ``out``.
    """
    responses = read_table(spark, root, "api_responses")
    first = responses.filter("endpoint = 'page'").agg(F.min("url")).first()[0]
    out = out or run_dir(spark, "catalog_live_load")
    outcomes = crawl.CatalogCrawl(spark, out, crawl.recorded_answers(responses), crawl.RECORDED_BATCH).run(first.split("?")[0])
    return staging.write_table(spark, outcomes, f"{out}/outcomes")


def rest_document_fetch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fetch and land the listed entity documents that were never fetched, from the live API.

    Given the folder ``out`` of an earlier run, only documents without an answer there are asked for.
    """
    responses = read_table(spark, root, "api_responses")
    listed = catalog_store.rest_page_listing(responses, check=False).select("url").distinct()
    fetched = crawl.CatalogCrawl(spark, out or run_dir(spark, "rest_document_fetch"))
    fetched.ask(listed.join(responses.select("url"), "url", "left_anti"), "entity")
    return fetched.responses().select("url", "status", "body", "error", "attempts", "fetched_at")


def sales_drilldown(spark: SparkSession, root: str) -> DataFrame:
    levels = analytics.sales_drilldown(_fct(spark, root), _dim(spark, root))
    return staging.write_table(spark, levels, f"{run_dir(spark, 'sales_drilldown')}/sales_drilldown")


def unified_catalog(spark: SparkSession, root: str) -> DataFrame:
    merged = product_merge.unified_catalog(read_table(spark, root, "product_catalog"), staging.stg_products(read_table(spark, root, "product_feed")))
    return staging.write_table(spark, merged, f"{run_dir(spark, 'unified_catalog')}/unified_catalog")


# ---------------------------------------------------------------- watch over the sources

def sales_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Writes the tables between export and dashboard, and fails if a total of theirs disagrees with the rows' outcomes."""
    out, exported = run_dir(spark, "sales_row_reconciliation"), read_table(spark, root, "shop_transactions")

    def keep(frame: DataFrame, name: str) -> DataFrame:
        return staging.write_table(spark, frame, f"{out}/{name}")

    rejects = keep(staging.stg_transactions_rejects(exported), "stg_transactions_rejects")
    staged = keep(staging.stg_transactions(exported), "stg_transactions")
    fct = keep(analytics.fct_sales(staged, staging.stg_products(read_table(spark, root, "product_feed"))), "fct_sales")
    by_period = keep(analytics.sales_by_period(fct), "sales_by_period")
    accounts = keep(reconciliation.sales_row_reconciliation(exported, staged, fct), "accounts")
    reconciliation.check_totals(accounts, exported, rejects, staged, fct, by_period)
    return accounts


def category_spelling_fixes(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_spelling_fixes(*(read_table(spark, root, t) for t in ("product_catalog", "product_feed", "category_tree")))


def api_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return api_schema.api_schema_drift(read_table(spark, root, "api_responses"))


# ---------------------------------------------------------------- marketing

def repeat_purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    return marketing.repeat_purchase_intervals(staging.stg_transactions(read_table(spark, root, "shop_transactions")))


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    sales = staging.stg_transactions(read_table(spark, root, "shop_transactions"))
    return marketing.revenue_by_channel(sales, _keep(spark, "revenue_by_channel")(staging.unique_events(read_table(spark, root, "nav_log_lines"))))


def sales_vs_list_price(spark: SparkSession, root: str) -> DataFrame:
    # Written first, the price periods let Spark split the best sellers' partitions of the join.
    periods = _keep(spark, "sales_vs_list_price")(marketing.list_price_periods(staging.drop_prices(read_table(spark, root, "product_feed"))))
    return marketing.sales_vs_list_price(_fct(spark, root), periods)


def related_products(spark: SparkSession, root: str) -> DataFrame:
    return marketing.related_products(_keep(spark, "related_products")(marketing.product_buyers(_fct(spark, root))))


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    keep = _keep(spark, "user_segments")
    users = keep(analytics.dim_users(_logs(spark, root, "user_segments"), _fct(spark, root)))
    return marketing.user_segments(keep(marketing.user_profiles_scaled(users)))


# ---------------------------------------------------------------- further reports

def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return staging.product_price_history(read_table(spark, root, "product_feed"))


def moves_per_version_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.moves_per_version_group(_catalog(spark, root))
