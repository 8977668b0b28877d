from __future__ import annotations

from tidewater.sources import rest


class FakeApi:
    """Made-up API for the test: fails a url a given number of times before answering."""

    def __init__(self, failures):
        self.failures = dict(failures)
        self.calls = []

    def __call__(self, url, timeout):
        self.calls.append(url)
        if self.failures.get(url, 0) > 0:
            self.failures[url] -= 1
            return 503, None, "HTTP 503"
        return 200, '{"id": 1}', None


def test_two_failures_then_success_waits_two_then_four_seconds():
    api, waits = FakeApi({"u": 2}), []
    status, body, error, attempts = rest.fetch_one("u", api, waits.append, 15)
    assert (status, error, attempts) == (200, None, 3) and body == '{"id": 1}'
    assert waits == [2.0, 4.0]


def test_three_failures_give_up_without_a_final_wait():
    api, waits = FakeApi({"u": 5}), []
    status, body, error, attempts = rest.fetch_one("u", api, waits.append, 15)
    assert body is None and error == "HTTP 503" and attempts == 3 and waits == [2.0, 4.0]


def test_fetch_documents_in_parallel_tasks_with_pacing(spark):
    urls = spark.createDataFrame([(f"https://api.example.invalid/creature/{i}/",) for i in range(12)], "url string")
    out = rest.fetch_documents(urls, partitions=3, delay=0.0, transport=FakeApi({}), sleep=lambda s: None)
    got = out.collect()
    assert len(got) == 12 and all(r["status"] == 200 and r["attempts"] == 1 for r in got)
    assert {r["url"] for r in got} == {r["url"] for r in urls.collect()}


def listing_api(url, timeout):
    """Made-up listing of 250 entities, pages of 100; the page at offset 100 fails once."""
    import json
    import re

    offset = int(re.search(r"offset=(\d+)", url).group(1))
    if offset == 100 and not listing_api.failed:
        listing_api.failed = True
        return 503, None, "HTTP 503"
    items = [{"name": f"c{i}", "url": f"https://api.example.invalid/creature/{i + 1}/"}
             for i in range(offset, min(offset + 100, 250))]
    nxt = None if offset + 100 >= 250 else f"next-{offset + 100}"
    return 200, json.dumps({"count": 250, "next": nxt, "results": items}), None


listing_api.failed = False


class FakeListing(rest.RestListing):
    transport = staticmethod(listing_api)
    sleep = staticmethod(lambda s: None)

    @classmethod
    def name(cls):
        return "fake_rest_listing"


def test_listing_data_source_pages_in_parallel(spark):
    df = rest.read_pages(spark, "https://api.example.invalid/creature", 100, FakeListing)
    rows = df.collect()
    assert len(rows) == 250
    assert {r["url"] for r in rows} == {f"https://api.example.invalid/creature/{i}/" for i in range(1, 251)}
    assert {(r["page_offset"], r["position"]) for r in rows if r["name"] == "c100"} == {(100, 1)}
