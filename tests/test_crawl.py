"""The catalog crawl against plain Python, and a crawl that stops and goes on."""

from __future__ import annotations

import json
import pathlib
import re

import pytest
from pyspark.sql import functions as F

from tests import catalog_bruteforce
from tidewater import jobs
from tidewater.plans import crawl
from tidewater.sources.tables import SCHEMAS, read_table

BASE = "https://api.example.invalid/v2/creature"


def expected_outcomes(rows, base):
    """What becomes of each listed url, by doing one request after another."""
    recorded = {}
    for row in sorted({(r["url"], r["fetched_at"], r["status"], r["body"]) for r in rows}, key=lambda r: r[:2]):
        recorded.setdefault(row[0], []).append(row[2:])

    def request(url):
        for attempt, (status, body) in enumerate(recorded.get(url, [])[:3], 1):
            try:
                if status == 200:
                    return json.loads(body), body, attempt
            except (TypeError, ValueError):
                pass
        return None, None, 3

    urls, offset = {}, 0
    while True:
        url = f"{base}?limit=100&offset={offset}"
        page = request(url)[0] if url in recorded else {"results": []}
        assert page is not None
        urls |= dict.fromkeys(item["url"] for item in page["results"])
        if not page["results"] or not page.get("next"):
            break
        offset += 100
    found, loaded = {}, set()
    for url in urls:
        document, body, attempts = request(url)
        if body is None:
            found[url] = (attempts, "failed", None, None)
            continue
        reason, entity = catalog_bruteforce.reason(body)
        outcome = "skipped" if entity in loaded else "rejected" if reason else "loaded"
        generation = None
        if outcome == "loaded":
            loaded.add(entity)
            species = request(document["species"]["url"])[0] or {}
            generation = (species.get("generation") or {}).get("name") or "unknown"
        found[url] = (attempts, outcome, entity, generation)
    return found


def outcomes(table):
    return {r.url: (r.attempts, r.outcome, r.entity_id, r.generation) for r in table.collect()}


# A made-up API: three pages, an id listed under two urls, invalid and failing documents, one without species.
@pytest.fixture(scope="module")
def responses(spark):
    import datetime as dt

    rows, moments = [], iter(dt.datetime(2025, 6, 1) + dt.timedelta(minutes=m) for m in range(10_000))

    def answer(url, endpoint, *tries):
        for body in tries:
            at = next(moments)
            rows.append((url, endpoint, 503 if body is None else 200, body if body is None else json.dumps(body), None, 1, at, at.date()))

    def document(k, **changes):
        return {"id": k, "name": f"n{k}", "species": {"url": f"s{k % 5}"}, "types": [{"slot": 1, "type": {"name": "t"}}]} | changes

    numbers = [*range(205), 7]
    for offset in (200, 100, 0):
        items = [{"name": f"n{k}", "url": f"{BASE}/{k}/"} for k in numbers[offset : offset + 100]]
        answer(f"{BASE}?limit=100&offset={offset}", "page", None, {"count": 150, "next": "more" if offset < 200 else None, "results": items})
    for k in range(204, -1, -1):
        odd = {3: [None, None, None, document(3)], 4: [None, document(4)], 5: [document(5, name=None)], 9: [document(8)], 10: [document(8, types=None)]}
        answer(f"{BASE}/{k}/", "entity", *odd.get(k, [document(k)]))
    for k in range(4):
        answer(f"s{k}", "species", {"generation": {"name": f"g{k}"}} if k else {})
    return spark.createDataFrame(rows, SCHEMAS["api_responses"]).repartition(3)


def test_outcomes_equal_one_request_after_another(spark, responses, scratch):
    found = outcomes(crawl.CatalogCrawl(spark, scratch, crawl.recorded_answers(responses)).run(BASE))
    expected = expected_outcomes([r.asDict() for r in responses.collect()], BASE)
    assert found == expected
    assert {o[1] for o in found.values()} == {"failed", "rejected", "skipped", "loaded"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_on_recorded_calls(spark, data_root, scratch, folder):
    recorded = read_table(spark, f"{data_root}/{folder}", "api_responses")
    base = recorded.filter("endpoint = 'page'").first().url.split("?")[0]
    done = crawl.CatalogCrawl(spark, scratch, crawl.recorded_answers(recorded))
    found = outcomes(done.run(base))
    assert found == expected_outcomes([r.asDict() for r in recorded.collect()], base)
    assert done.store.table("entities").count() == sum(o[1] == "loaded" for o in found.values())


def test_a_stopped_crawl_asks_only_for_what_is_missing(spark, responses, scratch):
    play, asked = crawl.recorded_answers(responses), []

    def stopping(urls):
        if len(asked) == 4:
            raise ConnectionError("stopped")
        return counting(urls)

    def counting(urls):
        asked.append([r.url for r in urls.select("url").collect()])
        return play(urls)

    with pytest.raises(ConnectionError):
        crawl.CatalogCrawl(spark, f"{scratch}/stopped", stopping, batch_size=60).run(BASE)
    resumed = crawl.CatalogCrawl(spark, f"{scratch}/stopped", counting, batch_size=60)
    found = outcomes(resumed.run(BASE))
    urls = [url for batch in asked for url in batch]
    assert len(urls) == len(set(urls)) == resumed.responses().count()
    clean = crawl.CatalogCrawl(spark, f"{scratch}/clean", play)
    assert found == outcomes(clean.run(BASE))
    for name, table in clean.store.tables().items():
        assert sorted(map(str, resumed.store.table(name).collect())) == sorted(map(str, table.collect()))


def test_a_failed_listing_page_stops_the_crawl(spark, responses, scratch):
    broken = responses.filter((F.col("endpoint") != "page") | (F.col("status") != 200))
    with pytest.raises(RuntimeError, match="offset=0"):
        crawl.CatalogCrawl(spark, scratch, crawl.recorded_answers(broken)).run(BASE)


def test_recorded_answers_land_at_once(spark, scratch):
    """A made-up page lists 2,500 documents that were never recorded: one write for the page, one for them."""
    page = json.dumps({"count": 1, "next": None, "results": [{"url": f"d{k}"} for k in range(2500)]})
    recorded = spark.createDataFrame([(f"{BASE}?limit=100&offset=0", "page", 200, page)], "url string, endpoint string, status int, body string")
    moment = F.lit("2025-06-01 00:00:00").cast("timestamp")
    recorded = recorded.withColumns({"fetched_at": moment, "ingest_date": moment.cast("date")})
    recorded.write.parquet(f"{scratch}/api_responses.parquet")
    assert jobs.catalog_live_load(spark, scratch, f"{scratch}/out").filter("outcome = 'failed' and attempts = 3").count() == 2500
    writes = {re.search(r"part-\d+-([0-9a-f-]{36})", name.name)[1] for name in pathlib.Path(f"{scratch}/out/responses").rglob("part-*.parquet")}
    assert len(writes) == 2
