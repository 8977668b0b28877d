"""Staging layer: clean, type and deduplicate the raw sources, with quarantines for what cannot be used.

* sales export  -> ``stg_transactions`` (+ ``stg_transactions_rejects``), latest version per id
* product drops -> ``stg_products``, latest drop per SKU, with a version log for idempotent merges
* log lines     -> ``stg_logs`` (+ ``log_parse_rejects``), one event per id, 30-minute sessions

Deduplication keeps the first row of each key through ``row_number`` windows, which Spark limits per
map task before the shuffle; per-key counts come from aggregations with map-side combining.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import capitalize_first, strip_whitespace
from tidewater.functions.tiers import repair_category
from tidewater.functions.timeparse import iso_instant, utc_date
from tidewater.operators.dedup import first_per_key, latest_per_key
from tidewater.operators.once import with_computed
from tidewater.operators.sessions import sessionize

SESSION_GAP_SECONDS = 30 * 60

STG_TRANSACTION_COLUMNS = ["transaction_id", "user_id", "product_id", "transaction_ts", "transaction_day",
                           "quantity", "price", "updated_at", "ingest_date"]
STG_PRODUCT_COLUMNS = ["sku", "product_id", "product_name", "category", "list_price", "ingest_date", "versions"]
STG_LOG_COLUMNS = ["event_id", "ts", "user_id", "event_type", "product_id", "value", "props",
                   "received_at", "ingest_date", "session_id", "session_start"]


# ------------------------------------------------------------------ transactions

def transaction_reject_reason(df: DataFrame) -> Column:
    """Why a sales row cannot be staged, the first that applies; NULL when it can."""
    return (F.when(F.col("transaction_id").isNull(), F.lit("null_id"))
            .when(F.col("quantity").isNull(), F.lit("null_quantity"))
            .when(iso_instant("transaction_date").isNull(), F.lit("bad_date")))


def stg_transactions_rejects(transactions: DataFrame) -> DataFrame:
    """Sales rows staging cannot use, repeats included, with the reason."""
    return (transactions.withColumn("reason", transaction_reject_reason(transactions))
            .filter(F.col("reason").isNotNull())
            .select("transaction_id", "transaction_date", "ingest_date", "reason"))


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Accepted sales rows with the typed sale time, before version deduplication."""
    ts = iso_instant("transaction_date")
    return (transactions.filter(transaction_reject_reason(transactions).isNull())
            .withColumn("transaction_ts", ts)
            .withColumn("transaction_day", utc_date("transaction_ts"))
            .select(*STG_TRANSACTION_COLUMNS))


def latest_transactions(rows: DataFrame) -> DataFrame:
    """One row per transaction id: latest ``updated_at``, then latest ``ingest_date``."""
    return latest_per_key(rows, ["transaction_id"], ["updated_at", "ingest_date"]).select(*STG_TRANSACTION_COLUMNS)


def stg_transactions(transactions: DataFrame) -> DataFrame:
    """Staged sales: accepted rows, typed, latest version of each transaction."""
    return latest_transactions(clean_transactions(transactions))


def merge_transactions(stored: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Upsert new export rows into a staged table by transaction id, keeping the latest version.

    Rejected new rows change nothing; merging the same rows again yields the same table.
    """
    return latest_transactions(stored.select(*STG_TRANSACTION_COLUMNS).unionByName(clean_transactions(new_raw)))


# ------------------------------------------------------------------ products

_PRICE_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def normalise_category(raw: Column) -> Column:
    """Strip white space, capitalise, repair known misspellings; empty becomes NULL."""
    stripped = strip_whitespace(raw)
    fixed = repair_category(capitalize_first(stripped))
    return F.when(stripped != "", fixed)


def parse_price(raw: Column) -> Column:
    """Price text with a decimal point to decimal(18,2); other text (``12,50``, ``N/A``, empty) NULL."""
    s = strip_whitespace(raw)
    return F.when(s.rlike(_PRICE_TEXT), s.try_cast(T.DecimalType(18, 2)))


def normalise_products(feed: DataFrame) -> DataFrame:
    """Product drop rows with normalised category and price."""
    return feed.select("sku", "product_id", "product_name",
                       normalise_category(F.col("category")).alias("category"),
                       parse_price(F.col("list_price")).alias("list_price"), "ingest_date")


def product_versions(feed: DataFrame) -> DataFrame:
    """Distinct (sku, ingest_date) pairs: the version log of the product table."""
    return feed.select("sku", "ingest_date").distinct()


def _latest_products(rows: DataFrame, versions: DataFrame) -> DataFrame:
    latest = latest_per_key(rows, ["sku"], ["ingest_date"]).drop("versions")
    counts = versions.groupBy("sku").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    return latest.join(counts, "sku", "inner").select(*STG_PRODUCT_COLUMNS)


def stg_products(feed: DataFrame) -> DataFrame:
    """Staged products: one row per SKU from its latest drop, with the number of drops seen."""
    return _latest_products(normalise_products(feed), product_versions(feed))


def merge_products(stored: DataFrame, stored_versions: DataFrame, new_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert new drops into a staged product table; returns (table, version log).

    A later drop replaces the stored row; the version log makes re-merging the same drops a no-op.
    """
    versions = stored_versions.select("sku", "ingest_date").unionByName(product_versions(new_feed)).distinct()
    rows = stored.select("sku", "product_id", "product_name", "category", "list_price", "ingest_date") \
        .unionByName(normalise_products(new_feed))
    return _latest_products(rows, versions), versions


# ------------------------------------------------------------------ navigation logs

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("DOUBLE", "FLOAT")


def _vtype(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once as a variant; add every typed field once, and the reject reason.

    The parse and the typed fields are computed through one-row generators, so the reject filters
    applied later are not pushed down into (and do not repeat) the parse.
    """
    v = with_computed(lines, _v=F.expr("try_parse_json(line)"))
    fields = with_computed(
        v.select("received_at", "ingest_date", "line", "_v"),
        _is_object=F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False)),
        _event_id=F.when(_vtype("$.event_id").isin(*_INTEGER_TYPES), F.expr("variant_get(_v, '$.event_id', 'bigint')")),
        _ts_text=F.when(_vtype("$.ts") == "STRING", F.expr("variant_get(_v, '$.ts', 'string')")),
        _type_text=F.when(_vtype("$.event_type") == "STRING", F.expr("variant_get(_v, '$.event_type', 'string')")),
        _user=F.when(_vtype("$.user_id").isin(*_INTEGER_TYPES), F.expr("try_variant_get(_v, '$.user_id', 'bigint')")),
        _product=F.when(_vtype("$.product_id").isin(*_INTEGER_TYPES),
                        F.expr("try_variant_get(_v, '$.product_id', 'bigint')")),
        _value=F.when(_vtype("$.value").isin(*_NUMBER_TYPES) | _vtype("$.value").startswith("DECIMAL"),
                      F.expr("try_variant_get(_v, '$.value', 'double')")),
        _props=F.when(_vtype("$.props") != "VOID", F.expr("to_json(variant_get(_v, '$.props'))")),
    ).drop("_v")
    stamped = fields.select("*", iso_instant(F.col("_ts_text"), allow_bare_date=False).alias("_ts"),
                            strip_whitespace(F.col("_type_text")).alias("_type"))
    reason = (F.when(~F.col("_is_object"), F.lit("not_json"))
              .when(F.col("_event_id").isNull() | F.col("_ts_text").isNull() | F.col("_type_text").isNull(),
                    F.lit("missing_field"))
              .when(F.col("_ts").isNull(), F.lit("bad_ts"))
              .when(F.col("_type") == "", F.lit("bad_type")))
    return stamped.withColumn("reason", reason)


def log_parse_rejects(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Log lines that cannot become events, repeats included, with the first reason that applies.

    ``parsed`` may be given as an already materialised :func:`parse_log_lines` result.
    """
    parsed = parse_log_lines(lines) if parsed is None else parsed
    return parsed.filter(F.col("reason").isNotNull()).select("received_at", "ingest_date", "line", "reason")


def log_events(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Accepted log lines as typed events, before removal of re-sent copies."""
    parsed = (parse_log_lines(lines) if parsed is None else parsed).filter(F.col("reason").isNull())
    return parsed.select(
        F.col("_event_id").alias("event_id"), F.col("_ts").alias("ts"), F.col("_user").alias("user_id"),
        F.lower(F.col("_type")).alias("event_type"), F.col("_product").alias("product_id"),
        F.col("_value").alias("value"), F.col("_props").alias("props"),
        "received_at", "ingest_date", F.col("line").alias("_line"),
    )


def unique_events(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One event per event id: the copy received first (ties: smaller line)."""
    return first_per_key(log_events(lines, parsed), ["event_id"], [F.col("received_at"), F.col("_line")]).drop("_line")


def add_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``session_start`` and ``session_id`` (user, '-', start in epoch ms); NULL for anonymous events."""
    known = events.filter(F.col("user_id").isNotNull())
    anonymous = events.filter(F.col("user_id").isNull()).withColumn("session_start", F.lit(None).cast("timestamp"))
    sessioned = sessionize(known, "user_id", "ts", "event_id", gap_seconds)
    return with_session_ids(sessioned.unionByName(anonymous))


def with_session_ids(events: DataFrame) -> DataFrame:
    """Staged event columns, with the session id that follows from user and ``session_start``."""
    sid = F.when(F.col("session_start").isNotNull(),
                 F.concat(F.col("user_id").cast("string"), F.lit("-"), F.unix_millis("session_start").cast("string")))
    return events.withColumn("session_id", sid).select(*STG_LOG_COLUMNS)


def stg_logs(lines: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None,
             parsed: DataFrame | None = None) -> DataFrame:
    """Staged navigation events: parsed, one per event id, with 30-minute-gap sessions.

    Sessionisation reads the events twice (per event and per time bucket); ``materialize`` (a write
    and read-back) keeps the JSON parsing and deduplication from running twice.
    """
    events = unique_events(lines, parsed)
    return add_sessions(events if materialize is None else materialize(events))


def user_sessions(staged_logs: DataFrame) -> DataFrame:
    """One summary row per session: span, length and activity counts."""
    et = F.col("event_type")
    return (staged_logs.filter(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.first("user_id").alias("user_id"),
                 F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(et == "view").alias("views"), F.count_if(et == "click").alias("clicks"),
                 F.count_if(et == "purchase").alias("purchases"),
                 F.coalesce(F.sum(F.when(et == "purchase", F.col("value"))), F.lit(0.0)).alias("purchase_value"))
            .select("session_id", "user_id", "session_start", "session_end",
                    ((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)).alias("duration_seconds"),
                    *[F.col(c).cast("bigint").alias(c) for c in ["events", "views", "clicks", "purchases"]],
                    F.col("purchase_value").cast("double").alias("purchase_value")))


def late_log_events(staged_logs: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per landing day: events, those received over an hour after they happened, worst delay, and the
    number of distinct event days the late ones belong to."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    late = delay_us > F.lit(late_after_seconds * 1_000_000)
    return (staged_logs.select("ingest_date", delay_us.alias("_d"), late.alias("_late"), utc_date("ts").alias("_day"))
            .groupBy("ingest_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
                 F.count_if("_late").cast("bigint").alias("late_events"),
                 (F.max("_d") / F.lit(3.6e9)).cast("double").alias("max_delay_hours"),
                 F.count_distinct(F.when(F.col("_late"), F.col("_day"))).cast("bigint").alias("affected_days")))


# ------------------------------------------------------------------ monitors

def sales_data_quality_daily(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Defects of the raw sales export per export day.

    Repeats are counted without a window over transaction ids: each id has exactly one earliest row,
    found with a ``min(struct(updated_at, ingest_date))`` aggregation, so repeats per day are the
    day's rows minus the earliest rows landing on that day. Orphans are counted on a per
    (day, product) pre-aggregate anti-joined to the catalogue.
    """
    q, p = F.col("quantity"), F.col("price")
    per_day = transactions.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(transaction_reject_reason(transactions) == "bad_date").alias("bad_dates"),
        F.count_if(q.isNull()).alias("null_quantity"), F.count_if(q == 0).alias("zero_quantity"),
        F.count_if(q < 0).alias("negative_quantity"), F.count_if(p.isNull()).alias("null_price"),
        F.count_if(p == 0).alias("zero_price"), F.count_if(p < 0).alias("negative_price"))
    earliest = (transactions.groupBy("transaction_id")
                .agg(F.min(F.struct("updated_at", "ingest_date")).alias("_first"))
                .groupBy(F.col("_first.ingest_date").alias("ingest_date"))
                .agg(F.count(F.lit(1)).alias("_earliest")))
    per_product = transactions.groupBy("ingest_date", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    orphans = (per_product.join(products.select("product_id"), "product_id", "left_anti")
               .groupBy("ingest_date").agg(F.sum("_n").alias("orphan_product")))
    out = per_day.join(earliest, "ingest_date", "left").join(orphans, "ingest_date", "left")
    cols = ["rows", "bad_dates", "null_quantity", "zero_quantity", "negative_quantity", "null_price",
            "zero_price", "negative_price"]
    return out.select(
        "ingest_date", F.col("rows").cast("bigint"),
        (F.col("rows") - F.coalesce("_earliest", F.lit(0))).cast("bigint").alias("repeat_rows"),
        *[F.col(c).cast("bigint") for c in cols[1:]],
        F.coalesce("orphan_product", F.lit(0)).cast("bigint").alias("orphan_product"))


def write_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (overwrite) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def drop_prices(feed: DataFrame) -> DataFrame:
    """One readable list price for each SKU and drop day; rows of one SKU and day are copies."""
    return (normalise_products(feed).groupBy("sku", "ingest_date")
            .agg(F.first("list_price", ignorenulls=True).alias("list_price"))
            .filter("list_price is not null"))


def product_price_history(feed: DataFrame) -> DataFrame:
    """Every change of a SKU's list price between consecutive drops.

    Drops are first reduced to one price per (sku, drop day) - rows of one sku and day are identical
    copies - so the per-SKU window sees at most one row per day, however many copies were dropped.
    One row per drop whose parsed price differs from the last one known before it:
    sku, ingest_date, previous_price, list_price and change_pct (percent of the previous price).
    """
    from pyspark.sql import Window

    prices = drop_prices(feed)
    w = Window.partitionBy("sku").orderBy("ingest_date")
    with_prev = prices.withColumn("previous_price", F.lag("list_price").over(w))
    changed = with_prev.filter(F.col("list_price") != F.col("previous_price"))
    return changed.select(
        "sku", "ingest_date", "previous_price", "list_price",
        F.when(F.col("previous_price") != 0,
               (F.col("list_price") - F.col("previous_price")).cast("double") * 100.0
               / F.col("previous_price").cast("double")).alias("change_pct"))
