"""Insert-only, resumable storage of the eight catalog tables on plain Parquet.

Parquet has no multi-table transaction, so each load writes every table's new rows under
``<store>/<table>/batch=<b>/attempt=<a>/`` and then writes a commit record under
``<store>/_commits/``. Readers see only committed attempts, so a load that stops half-way leaves
nothing visible, and rerunning it (a new attempt) equals a clean run. Ids already stored are skipped
before validation; dimension ids, once written, never change. One writer at a time is assumed.

Species may land after the entities that cite them. So entities are stored with their species url, the
species' generations in a table of their own, and the two are joined when entities are read.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tidewater.plans.catalog import (ENTITY_FACTS_SCHEMA, LANDING_ORDER, REJECTS_SCHEMA, SPECIES_SCHEMA, TABLE_ORDER, TABLE_SCHEMAS,
                                     build_tables, select_documents, with_generations)
from tidewater.operators.once import with_computed
from tidewater.operators.surrogate import id_collisions
from tidewater.plans.reports import table_row_counts
from tidewater.sources.writes import run_concurrently

log = logging.getLogger(__name__)

STORED_SCHEMAS = TABLE_SCHEMAS | {
    "entities": ENTITY_FACTS_SCHEMA, "species": SPECIES_SCHEMA, "rejected_documents": REJECTS_SCHEMA,
}
COMMIT_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType()),
    T.StructField("loaded", T.LongType()), T.StructField("rejected", T.LongType()),
])


@dataclass
class LoadResult:
    batch: str
    attempt: str | None
    loaded: int
    rejected: int
    already_committed: bool


class CatalogStore:
    """The catalog tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -------------------------------------------------------------- reading
    def commits(self) -> list[tuple[str, str]]:
        """Committed (batch, attempt) pairs; a small metadata table."""
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/_commits").select("batch", "attempt").collect()
        except AnalysisException:
            return []
        return sorted((r["batch"], r["attempt"]) for r in rows)

    def _read(self, table: str, commits: list[tuple[str, str]]) -> DataFrame:
        """Committed rows as stored."""
        paths = [f"{self.path}/{table}/batch={b}/attempt={a}" for b, a in commits]
        if not paths:
            return self.spark.createDataFrame([], STORED_SCHEMAS[table])
        return self.spark.read.schema(STORED_SCHEMAS[table]).parquet(*paths)

    def table(self, name: str) -> DataFrame:
        """Committed rows of one of the eight tables."""
        return self.tables()[name]

    def tables(self) -> dict[str, DataFrame]:
        commits = self.commits()
        stored = {n: self._read(n, commits) for n in TABLE_ORDER}
        earliest = F.min_by(F.struct("generation"), "fetched_at").alias("first")
        species = self._read("species", commits).groupBy("species_url").agg(earliest).select("species_url", "first.generation")
        return stored | {"entities": with_generations(stored["entities"], species)}

    def rejects(self) -> DataFrame:
        return self._read("rejected_documents", self.commits())

    def exists(self) -> bool:
        return bool(self.commits())

    # -------------------------------------------------------------- writing
    def create_tables(self) -> None:
        """Create the eight (empty) tables if the store has none yet."""
        if self.exists():
            return
        attempt = uuid.uuid4().hex

        def create(name: str):
            return lambda: self.spark.createDataFrame([], STORED_SCHEMAS[name]).write.mode("overwrite") \
                .parquet(f"{self.path}/{name}/batch=setup/attempt={attempt}")

        run_concurrently({name: create(name) for name in STORED_SCHEMAS})
        self._commit("setup", attempt, 0, 0)

    def _commit(self, batch: str, attempt: str, loaded: int, rejected: int) -> None:
        record = self.spark.createDataFrame([(batch, attempt, loaded, rejected)], COMMIT_SCHEMA)
        record.write.mode("overwrite").parquet(f"{self.path}/_commits/batch={batch}")

    def load(self, responses: DataFrame, batch: str, fail_before_commit: bool = False, order: Sequence[str] = LANDING_ORDER) -> LoadResult:
        """Load the entity documents of ``responses`` not yet stored, as batch ``batch``; the first by ``order`` of each id.

        All eight tables of the batch become visible together when the commit record is written.
        ``fail_before_commit`` stops right before that point, as a crash would.
        """
        self.create_tables()
        if any(b == batch for b, _ in self.commits()):
            log.info("catalog load: batch %s already committed, nothing to do", batch)
            return LoadResult(batch, None, 0, 0, True)
        commits = self.commits()
        stored = {n: self._read(n, commits) for n in TABLE_ORDER}
        attempt = uuid.uuid4().hex
        work = f"{self.path}/_work/batch={batch}/attempt={attempt}"

        def materialize(df: DataFrame) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{work}/loading_documents")
            return self.spark.read.parquet(f"{work}/loading_documents")

        built = build_tables(responses, stored, materialize, order)
        new_rows = {
            "entities": built.facts, "entity_types": built.entity_types,
            "entity_abilities": built.entity_abilities, "entity_moves": built.entity_moves, "stats": built.stats,
        }
        for dim in ("types", "abilities", "moves"):
            new_rows[dim] = built.table(dim).join(stored[dim].select("name"), "name", "left_anti")
        known_rejects = self.rejects().select("url", "fetched_at", "reason")
        new_rows["rejected_documents"] = built.rejected.join(known_rejects, ["url", "fetched_at", "reason"], "left_anti")
        known = self._read("species", commits).select(F.col("species_url").alias("_url"), F.col("fetched_at").alias("_at"))
        new_rows["species"] = built.generations.join(
            known, (F.col("species_url") == F.col("_url")) & (F.col("fetched_at") >= F.col("_at")), "left_anti")

        def write(name: str):
            return lambda: new_rows[name].select(*STORED_SCHEMAS[name].fieldNames()).write.mode("overwrite") \
                .parquet(f"{self.path}/{name}/batch={batch}/attempt={attempt}")

        run_concurrently({name: write(name) for name in STORED_SCHEMAS})
        base = f"{self.path}/{{}}/batch={batch}/attempt={attempt}"
        loaded = self.spark.read.schema(ENTITY_FACTS_SCHEMA).parquet(base.format("entities")).count()
        rejected = self.spark.read.schema(REJECTS_SCHEMA).parquet(base.format("rejected_documents")).count()
        merged = reduce(DataFrame.unionByName, [
            stored[dim].unionByName(self.spark.read.schema(TABLE_SCHEMAS[dim]).parquet(base.format(dim)))
            .select(F.lit(dim).alias("dimension"), F.concat_ws(":", F.lit(dim), F.col("id").cast("string")).alias("id"), "name")
            for dim in ("types", "abilities", "moves")])
        clash = id_collisions(merged).limit(1).collect()
        if clash:
            raise RuntimeError(f"two names share the id {clash[0]['id']}; batch {batch} not committed")
        if fail_before_commit:
            raise RuntimeError(f"load of batch {batch} stopped before commit")
        self._commit(batch, attempt, loaded, rejected)
        answered = F.coalesce((F.col("status") == 200) & F.col("body").isNotNull(), F.lit(False))
        fetched, failed = responses.filter(F.col("endpoint") == "entity").agg(F.count_if(answered), F.count_if(~answered)).first()
        log.info("catalog load: batch %s loaded %d, skipped %d, rejected %d, failed %d documents",
                 batch, loaded, fetched - loaded - rejected, rejected, failed)
        return LoadResult(batch, attempt, loaded, rejected, False)

    def row_counts(self) -> DataFrame:
        return table_row_counts(self.tables())


# ---------------------------------------------------------------- summaries and checks

_URL_ID = r"/creature/(\d+)/?$"


def url_entity_id(url_col: str = "url"):
    """The entity id in a ``.../creature/<id>/`` url; NULL when there is none."""
    raw = F.regexp_extract(F.col(url_col), _URL_ID, 1)
    return F.when(raw != "", raw.cast("bigint"))


def skip_loaded_entities(batch: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Entity responses of a new batch (any status) whose url id is not stored; repeats kept."""
    rows = batch.filter(F.col("endpoint") == "entity").select("url", "fetched_at", url_entity_id().alias("entity_id"))
    return rows.join(stored_ids.select(F.col("id").alias("entity_id")), "entity_id", "left_anti") \
        .select("url", "fetched_at", "entity_id")


def listing_pages(responses: DataFrame) -> DataFrame:
    """Latest successful listing page per url, parsed: (page_url, page_offset, count, results)."""
    ok = (with_computed(responses.filter((F.col("endpoint") == "page") & (F.col("status") == 200) & F.col("body").isNotNull())
                        .select("url", "fetched_at", "body"), _p=F.expr("try_parse_json(body)"))
          .filter(F.expr("schema_of_variant(variant_get(_p, '$.results')) LIKE 'ARRAY%'")))
    latest = ok.groupBy("url").agg(F.max_by("_p", "fetched_at").alias("_p"))
    return latest.select(
        F.col("url").alias("page_url"),
        F.regexp_extract("url", r"[?&]offset=(\d+)", 1).try_cast("bigint").alias("page_offset"),
        F.expr("try_variant_get(_p, '$.count', 'bigint')").alias("count_advertised"),
        F.expr("try_variant_get(_p, '$.results', 'array<struct<name:string,url:string>>')").alias("results"))


def failed_listing_pages(responses: DataFrame) -> DataFrame:
    """Listing page urls without any readable answer."""
    pages = responses.filter(F.col("endpoint") == "page").select("url").distinct()
    return pages.join(listing_pages(responses), F.col("url") == F.col("page_url"), "left_anti")


def require_listing(responses: DataFrame) -> None:
    """Fail when a listing page was never read, as a listing with a hole is unusable."""
    bad = failed_listing_pages(responses).limit(1).collect()
    if bad:
        raise RuntimeError(f"listing page never succeeded: {bad[0]['url']}")


def rest_page_listing(responses: DataFrame, check: bool = True) -> DataFrame:
    """One row per listed entity: page offset, 1-based position, name, url and the advertised count.

    Unless ``check`` is off, fails when a listing page url has only failed responses.
    """
    if check:
        require_listing(responses)
    pages = listing_pages(responses)
    return pages.select("page_offset", "count_advertised", F.posexplode("results").alias("_pos", "_r")).select(
        "page_offset", (F.col("_pos") + 1).cast("int").alias("position"), F.col("_r.name").alias("name"),
        F.col("_r.url").alias("url"), "count_advertised")


def advertised_total(responses: DataFrame) -> DataFrame:
    """Largest advertised count among the listing pages (0 when there is none), as column ``advertised``."""
    return listing_pages(responses).agg(F.coalesce(F.max("count_advertised"), F.lit(0)).cast("bigint").alias("advertised"))


def listing_coverage(responses: DataFrame, entities: DataFrame) -> DataFrame:
    """Advertised size against listed, fetched, never fetched and loaded entities, in one row."""
    listed = rest_page_listing(responses, check=False).select("url").distinct()
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    seen = responses.groupBy("url").agg(
        F.max(F.when(ok & (F.col("endpoint") == "entity"), 1).otherwise(0)).alias("_fetched"))
    ids = entities.select(F.col("id").alias("_id")).distinct()
    per_url = (listed.join(seen, "url", "left")
               .withColumn("_lid", url_entity_id())
               .join(ids.withColumn("_loaded", F.lit(1)), F.col("_lid") == F.col("_id"), "left"))
    counts = per_url.agg(
        F.count(F.lit(1)).cast("bigint").alias("listed"),
        F.count_if(F.col("_fetched") == 1).cast("bigint").alias("fetched"),
        F.count_if(F.col("_fetched").isNull()).cast("bigint").alias("never_fetched"),
        F.count_if(F.col("_loaded") == 1).cast("bigint").alias("loaded"))
    listed_ids = listed.select(url_entity_id().alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    unlisted = ids.join(listed_ids, "_id", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("unlisted_loaded"))
    return advertised_total(responses).crossJoin(counts).crossJoin(unlisted).select(
        "advertised", "listed", "fetched", "never_fetched", "loaded", "unlisted_loaded")


def catalog_load_summary(responses: DataFrame) -> DataFrame:
    """Entity documents per status (loaded, skipped, rejected, failed) plus the advertised total.

    The loaded document of an id is counted once even when identical copies of it were landed; the
    other copies count as skipped. Everything is derived from per-id aggregates, never from a window.
    """
    entity_rows = responses.filter(F.col("endpoint") == "entity")
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    failed = entity_rows.filter(~F.coalesce(ok, F.lit(False))).agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct(url_entity_id()).alias("entities")) \
        .select(F.lit("failed").alias("status"), "documents", "entities")
    sel = select_documents(responses)
    firsts = sel.loaded.select("entity_id", "_first")
    cands = sel.candidates.join(firsts, "entity_id", "left")
    valid_copy = F.col("_first").isNotNull() & (F.col("_key") == F.col("_first"))
    after = F.col("_first").isNotNull() & (F.col("_key") > F.col("_first"))
    per_id = cands.filter(F.col("_first").isNotNull()).groupBy("entity_id").agg(
        F.count_if(valid_copy).alias("_at"), F.count_if(after).alias("_after"))
    loaded = per_id.agg(F.count(F.lit(1)).alias("documents")).select(
        F.lit("loaded").alias("status"), "documents", F.col("documents").alias("entities"))
    skipped = per_id.agg(
        F.coalesce(F.sum(F.col("_at") - 1 + F.col("_after")), F.lit(0)).alias("documents"),
        F.count_if((F.col("_at") > 1) | (F.col("_after") > 0)).alias("entities")) \
        .select(F.lit("skipped").alias("status"), "documents", "entities")
    rejected = sel.rejected.agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("entity_id").alias("entities")) \
        .select(F.lit("rejected").alias("status"), "documents", "entities")
    adv = advertised_total(responses).select(F.lit("advertised").alias("status"), F.col("advertised").alias("documents"),
                                             F.col("advertised").alias("entities"))
    out = failed.unionByName(loaded).unionByName(skipped).unionByName(rejected).unionByName(adv)
    return out.select("status", F.col("documents").cast("bigint"), F.col("entities").cast("bigint"))


# Table definitions checked after a load: not-null columns, maximum lengths, keys, unique names and
# foreign keys of the eight catalog tables.
TABLE_SETUP = {
    "entities": {"not_null": ["id", "name"], "max_length": {"name": 100, "generation": 50}, "key": ["id"]},
    "types": {"not_null": ["id", "name"], "max_length": {"name": 50}, "key": ["id"], "unique": ["name"]},
    "entity_types": {"not_null": ["entity_id", "type_id"], "max_length": {}, "key": ["entity_id", "type_id"]},
    "abilities": {"not_null": ["id", "name"], "max_length": {"name": 100}, "key": ["id"], "unique": ["name"]},
    "entity_abilities": {"not_null": ["entity_id", "ability_id", "is_hidden"], "max_length": {},
                         "key": ["entity_id", "ability_id"]},
    "moves": {"not_null": ["id", "name"], "max_length": {"name": 100}, "key": ["id"], "unique": ["name"]},
    "entity_moves": {"not_null": ["row_id", "entity_id", "move_id"],
                     "max_length": {"learn_method": 50, "version_group": 100}, "key": ["row_id"]},
    "stats": {"not_null": ["entity_id", "stat_name", "base_stat", "effort"], "max_length": {"stat_name": 50},
              "key": ["entity_id", "stat_name"]},
}
FOREIGN_KEYS = [
    ("entity_types", "entity_id", "entities"), ("entity_types", "type_id", "types"),
    ("entity_abilities", "entity_id", "entities"), ("entity_abilities", "ability_id", "abilities"),
    ("entity_moves", "entity_id", "entities"), ("entity_moves", "move_id", "moves"),
    ("stats", "entity_id", "entities"),
]


def _key_text(cols: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of the catalog table definitions: not_null, max_length, duplicate_key and
    orphan_reference, as (table_name, rule, column_name, key_value). Empty for a correct load."""
    parts: list[DataFrame] = []
    for name, spec in TABLE_SETUP.items():
        df = tables[name]
        key = spec["key"]
        rules = [(F.col(c).isNull(), "not_null", c, _key_text(key)) for c in spec["not_null"]]
        rules += [(F.length(c) > limit, "max_length", c, F.col(c)) for c, limit in spec["max_length"].items()]
        broken = F.array_compact(F.array(*(
            F.when(is_broken, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), value.alias("key_value")))
            for is_broken, rule, c, value in rules)))
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(broken).alias("_b")).select("table_name", "_b.*"))
        for cols in [key] + [[u] for u in spec.get("unique", [])]:
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            dup = df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            parts.append(dup.select(
                F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                F.lit(",".join(cols)).alias("column_name"), _key_text(cols).alias("key_value")))
    for child, col, parent in FOREIGN_KEYS:
        parent_ids = tables[parent].select(F.col("id").alias(col)).filter(F.col(col).isNotNull()).distinct()
        orphans = tables[child].filter(F.col(col).isNotNull()).join(parent_ids, col, "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit("orphan_reference").alias("rule"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(tables: dict[str, DataFrame], entity_ids: DataFrame, type_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove entities (with all their dependent rows) and types (with their bridge rows).

    Other dimension rows stay even when no longer used.
    """
    ents = entity_ids.select(F.col("id").alias("entity_id")).distinct()
    types = type_ids.select(F.col("id").alias("type_id")).distinct()
    out = dict(tables)
    out["entities"] = tables["entities"].join(ents.select(F.col("entity_id").alias("id")), "id", "left_anti")
    out["types"] = tables["types"].join(types.select(F.col("type_id").alias("id")), "id", "left_anti")
    for child in ("entity_types", "entity_abilities", "entity_moves", "stats"):
        out[child] = tables[child].join(ents, "entity_id", "left_anti")
    out["entity_types"] = out["entity_types"].join(types, "type_id", "left_anti")
    return out


# ---------------------------------------------------------------- health and staging of API responses

def api_fetch_health(responses: DataFrame) -> DataFrame:
    """Per landing day and endpoint: calls, successes, failures, timeouts, retries, distinct urls."""
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    return responses.groupBy("ingest_date", "endpoint").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.count_if(ok).cast("bigint").alias("succeeded"),
        (F.count(F.lit(1)) - F.count_if(ok)).cast("bigint").alias("failed"),
        F.count_if(F.col("status").isNull()).cast("bigint").alias("timeouts"),
        F.count_if(F.col("attempts") > 1).cast("bigint").alias("retried"),
        F.count_distinct("url").cast("bigint").alias("distinct_urls"))


def _array_length(path: str):
    t = F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")
    return (F.when(t.isNull(), F.lit(0))
            .when(t.startswith("ARRAY"), F.expr(f"size(try_variant_get(_v, '{path}', 'array<variant>'))"))
            .cast("int"))


def stg_api(responses: DataFrame) -> DataFrame:
    """One flat row per successful entity response whose body is a JSON object; repeats kept."""
    from tidewater.functions.jsonpaths import int_at, string_at

    ok = responses.filter((F.col("endpoint") == "entity") & (F.col("status") == 200) & F.col("body").isNotNull())
    parsed = with_computed(ok.select("url", "fetched_at", "ingest_date", "body"), _v=F.expr("try_parse_json(body)")) \
        .drop("body").filter(F.expr("schema_of_variant(_v) LIKE 'OBJECT%'"))
    return parsed.select(
        "url", "fetched_at", "ingest_date",
        F.expr(int_at("_v", "$.id", "bigint")).alias("entity_id"),
        F.expr(string_at("_v", "$.name")).alias("name"),
        F.expr(int_at("_v", "$.base_experience")).alias("base_experience"),
        F.expr(int_at("_v", "$.height")).alias("height"),
        F.expr(int_at("_v", "$.weight")).alias("weight"),
        F.expr(string_at("_v", "$.species.url")).alias("species_url"),
        _array_length("$.types").alias("n_types"), _array_length("$.abilities").alias("n_abilities"),
        _array_length("$.moves").alias("n_moves"), _array_length("$.stats").alias("n_stats"))
