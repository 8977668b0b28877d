"""Crawls the catalog API into a folder and loads what it found, in a way that can stop and go on.

Every answer is landed in small batches as it arrives, failures included. What to ask for next follows from the landed answers: the
listing pages, the documents they list, the species of the documents that will be loaded. So a crawl that was stopped asks only for
what is missing, and its load equals that of a crawl without a stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.jsonpaths import string_at
from tidewater.functions.timeparse import utc_date
from tidewater.plans import catalog
from tidewater.plans.catalog_store import CatalogStore
from tidewater.sources import rest
from tidewater.sources.parts import PartedTable

#: Answers (url, status, body, error, attempts, fetched_at) to the urls of a table.
Fetch = Callable[[DataFrame], DataFrame]

RESPONSES = "url string, endpoint string, status int, body string, error string, attempts int, fetched_at timestamp, ingest_date date"
NO_RESULTS = '{"status": 200, "body": "{\\"results\\": []}"}'
TRIES = len(rest.RETRY_WAITS) + 1
#: Recorded answers landed at a time. They cost no waiting, while every batch reads the whole record.
RECORDED_BATCH = 200_000


def recorded_answers(responses: DataFrame) -> Fetch:
    """Plays back recorded calls instead of asking the API: each try for a url gets its next answer, and fails after the last.

    A listing page that was never recorded is empty.
    """
    calls = responses.select("url", "status", "body", "error", "fetched_at").dropDuplicates(["url", "fetched_at"])
    calls = calls.withColumn("n", F.row_number().over(Window.partitionBy("url").orderBy("fetched_at"))).filter(F.col("n") <= TRIES)
    tries = calls.groupBy("url").agg(F.sort_array(F.collect_list(F.struct("n", F.to_json(F.struct("status", "body", "error")).alias("answer")))).alias("tries"))
    played = tries.select("url", F.col("tries.answer").alias("answers"))
    empty = F.when(F.col("endpoint") == "page", F.array(F.lit(NO_RESULTS))).otherwise(F.array().cast("array<string>"))
    tasks = responses.sparkSession.sparkContext.defaultParallelism
    return lambda urls: rest.fetch_documents(
        urls.join(played, "url", "left").withColumn("answers", F.coalesce("answers", empty)), partitions=tasks, recorded_col="answers").drop("answers")


class CatalogCrawl:
    """The landed answers and the catalog tables of one crawl under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, fetch: Fetch = rest.fetch_documents, batch_size: int = 1000):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fetch = fetch
        self.batch_size = batch_size
        self.landed = PartedTable(spark, f"{self.folder}/responses", RESPONSES, "ingest_date", "date")
        self.store = CatalogStore(spark, f"{self.folder}/store")

    def responses(self) -> DataFrame:
        return self.landed.read()

    def ask(self, urls: DataFrame, endpoint: str) -> None:
        """Fetch and land the distinct ``urls`` that have no answer yet, some ``batch_size`` of them at a time."""
        asked = urls.select("url").filter("url is not null").distinct().withColumn("endpoint", F.lit(endpoint))
        missing = lambda: asked.join(self.responses().select("url"), "url", "left_anti")
        batches = missing().count() // self.batch_size + 1
        for batch in range(batches):
            answers = self.fetch(missing().filter(F.pmod(F.hash("url"), F.lit(batches)) == batch))
            self.landed.append(answers.withColumn("ingest_date", utc_date("fetched_at")))

    def list_documents(self, base_url: str, page_size: int = 100) -> DataFrame:
        """(url, listed): every listed url with its first place (page offset, position), once all listing pages are landed.

        The first page tells how many pages to expect; further ones follow one by one until the collection ends. A page that
        failed all its tries stops the crawl.
        """
        offset, until = 0, page_size
        while True:
            wanted = self.spark.range(offset, until, page_size).select(F.col("id").alias("offset"), F.concat(
                F.lit(f"{base_url}{'&' if '?' in base_url else '?'}limit={page_size}&offset="), F.col("id").cast("string")).alias("url"))
            self.ask(wanted, "page")
            pages = wanted.join(self.responses(), "url").withColumn("page", F.expr("try_parse_json(body)")).select(
                "offset", "url", F.col("body").isNull().alias("failed"),
                F.expr("coalesce(size(try_variant_get(page, '$.results', 'array<variant>')), 0)").alias("listed"),
                F.expr(string_at("page", "$.next")).isNotNull().alias("more"), F.expr("try_variant_get(page, '$.count', 'bigint')").alias("total"))
            for page in pages.orderBy("offset").collect():
                if page.failed:
                    raise RuntimeError(f"listing page never succeeded: {page.url}")
                if not page.listed or not page.more:
                    return self._listed(base_url, page_size, page.offset)
            offset, until = until, max(until + page_size, page.total or 0 if offset == 0 else 0)

    def _listed(self, base_url: str, page_size: int, last: int) -> DataFrame:
        offset = F.regexp_extract("url", r"[?&]offset=(\d+)$", 1).try_cast("bigint")
        pages = self.responses().filter((F.col("endpoint") == "page") & (offset <= last)).select(offset.alias("offset"), F.expr("try_parse_json(body)").alias("page"))
        items = pages.select("offset", F.posexplode(F.expr("try_variant_get(page, '$.results', 'array<struct<url:string>>')")).alias("position", "item"))
        return items.filter("item.url is not null").groupBy(F.col("item.url").alias("url")).agg(F.min(F.struct("offset", "position")).alias("listed"))

    def run(self, base_url: str) -> DataFrame:
        """List, fetch, look up species and load; returns what became of each listed url.

        One row per url: tries made, outcome (failed, rejected, skipped because its id was loaded before, or loaded), id of the
        document and, if loaded, the generation of its species. Documents are loaded in listing order.
        """
        listing = self.list_documents(base_url)
        self.ask(listing, "entity")
        listed = self.responses().join(listing, "url")
        chosen = catalog.select_documents(listed, order=("listed",))
        species = F.expr(string_at("_v", "$.species.url"))
        self.ask(chosen.loaded.select(species.alias("url")), "species")
        answers = self.responses().filter("endpoint = 'species'").unionByName(listed, allowMissingColumns=True)
        self.store.load(answers, "crawl", order=("listed",))

        loaded = chosen.loaded.select("url", F.lit("loaded").alias("outcome"), species.alias("species_url"))
        rejected = chosen.rejected.select("url", F.lit("rejected").alias("outcome"), F.lit(None).cast("string").alias("species_url"))
        generations = catalog.species_generations(answers).select("species_url", "generation")
        outcome = F.coalesce("outcome", F.when(F.col("body").isNull(), "failed").otherwise("skipped"))
        return (listed.join(loaded.unionByName(rejected), "url", "left").join(generations, "species_url", "left")
                .select("url", "attempts", outcome.alias("outcome"), F.expr("try_variant_get(try_parse_json(body), '$.id', 'bigint')").alias("entity_id"),
                        F.when(F.col("outcome") == "loaded", F.coalesce("generation", F.lit(catalog.UNKNOWN_GENERATION))).alias("generation")))
