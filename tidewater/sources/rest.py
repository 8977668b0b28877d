"""Fetching JSON documents from a REST API as a distributed, rate-limited Spark job.

``fetch_documents`` adds ``status``, ``body``, ``error``, ``attempts`` and ``fetched_at`` to a
DataFrame of URLs. Requests run inside ``mapInPandas`` tasks; each request error (4xx included) is
retried after 2 s and then 4 s, and calls are paced so that all tasks together stay under one call
per ``delay`` seconds (each of ``partitions`` tasks waits ``partitions * delay`` between its calls).
Fetched bodies should be landed (raw zone) before parsing: a lazy plan that is evaluated twice, or a
retried task, fetches again.

``transport`` and ``sleep`` are injectable so the retry and pacing rules can be tested without a
network; the default transport uses the standard library with a User-Agent header.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

USER_AGENT = "tidewater-catalog-loader/0.1"
RETRY_WAITS = (2.0, 4.0)

Transport = Callable[[str, float], tuple[int | None, str | None, str | None]]


def http_transport(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET ``url``: (status, body, error). Non-2xx statuses are errors; a timeout has no status."""
    req = urllib.request.Request(url, headers={"User-Agent": USER_AGENT, "Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code}"
    except TimeoutError:
        return None, None, "timeout"
    except (urllib.error.URLError, OSError) as exc:
        return None, None, str(exc)


def fetch_one(url: str, transport: Transport, sleep: Callable[[float], None], timeout: float,
              waits: tuple[float, ...] = RETRY_WAITS) -> tuple[int | None, str | None, str | None, int]:
    """Fetch with retries: (status, body, error, attempts). A body that is not JSON counts as an error."""
    attempt = 0
    status, body, error = None, None, None
    for attempt in range(1, len(waits) + 2):
        status, body, error = transport(url, timeout)
        if error is None and status is not None and 200 <= status < 300:
            try:
                json.loads(body or "")
                return status, body, None, attempt
            except ValueError:
                error, body = "invalid JSON body", None
        if attempt <= len(waits):
            sleep(waits[attempt - 1])
    return status, None, error, attempt


def recorded_transport(answers: Iterable[str]) -> Transport:
    """Gives recorded ``answers`` (JSON with status, body and error) one after another, then fails."""
    left = iter(answers)

    def send(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
        given = json.loads(next(left, "{}"))
        status, body = given.get("status"), given.get("body")
        return status, body, None if status == 200 and body is not None else given.get("error") or "no answer recorded"

    return send


#: Answers that a task hands over at once.
ROWS_AT_ONCE = 50


def fetch_documents(df: DataFrame, url_col: str = "url", partitions: int = 4, delay: float = 0.3,
                    timeout: float = 15.0, transport: Transport | None = None,
                    sleep: Callable[[float], None] | None = None, recorded_col: str | None = None) -> DataFrame:
    """Fetch one document per row of ``df`` (keyed by ``url_col``), in ``partitions`` parallel tasks.

    With ``recorded_col``, an array of answers as :func:`recorded_transport` takes them, nothing is asked and nothing waits.
    """
    send = transport or http_transport
    pause = (lambda seconds: None) if recorded_col else sleep or time.sleep
    spacing = delay * partitions

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for pdf in (batch.iloc[k : k + ROWS_AT_ONCE] for batch in batches for k in range(0, len(batch), ROWS_AT_ONCE)):
            rows = []
            for url, answers in zip(pdf[url_col], pdf[recorded_col] if recorded_col else repeat(None)):
                if not first:
                    pause(spacing)
                first = False
                status, body, error, attempts = fetch_one(url, send if answers is None else recorded_transport(answers), pause, timeout)
                rows.append((status, body, error, attempts, dt.datetime.now(dt.timezone.utc)))
            out = pdf.copy()
            out["status"] = pd.array([r[0] for r in rows], dtype="Int32")
            out["body"] = [r[1] for r in rows]
            out["error"] = [r[2] for r in rows]
            out["attempts"] = pd.array([r[3] for r in rows], dtype="Int32")
            out["fetched_at"] = pd.to_datetime([r[4] for r in rows], utc=True)
            yield out

    schema = df.schema.simpleString()[len("struct<"):-1]
    out_schema = f"{schema},status int,body string,error string,attempts int,fetched_at timestamp"
    return df.repartition(partitions, url_col).mapInPandas(run, out_schema)


# ---------------------------------------------------------------- paginated listing as a data source


LISTING_SCHEMA = StructType([
    StructField("page_offset", LongType()), StructField("position", IntegerType()),
    StructField("name", StringType()), StructField("url", StringType()),
    StructField("count_advertised", LongType()),
])


class PageRange(InputPartition):
    """Listing pages ``[first, last)`` by offset, fetched by one task; without ``last``, all that follow."""

    def __init__(self, first: int, last: int | None):
        self.first = first
        self.last = last


def _page_url(base: str, limit: int, offset: int) -> str:
    sep = "&" if "?" in base else "?"
    return f"{base}{sep}limit={limit}&offset={offset}"


class RestListingReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport: Transport, sleep: Callable[[float], None]):
        self.url = options["url"]
        self.limit = int(options.get("page_size", "100"))
        self.pages_per_task = int(options.get("pages_per_task", "10"))
        self.timeout = float(options.get("timeout", "15"))
        self.transport = transport
        self.sleep = sleep

    def _page(self, offset: int) -> dict:
        status, body, error, _ = fetch_one(_page_url(self.url, self.limit, offset), self.transport, self.sleep,
                                           self.timeout)
        if error is not None or body is None:
            raise RuntimeError(f"listing page at offset {offset} failed: {error}")
        return json.loads(body)

    def partitions(self):
        count = int(self._page(0).get("count") or 0)
        offsets = list(range(0, max(count, 1), self.limit))
        step = self.pages_per_task * self.limit
        starts = list(range(0, offsets[-1] + 1, step))
        # The advertised count may be too low, so the last task goes on until the collection ends.
        return [PageRange(first, last) for first, last in zip(starts, [*starts[1:], None])]

    def read(self, partition: PageRange):
        offset = partition.first
        while partition.last is None or offset < partition.last:
            page = self._page(offset)
            results = page.get("results") or []
            if not results:
                return
            for i, item in enumerate(results, start=1):
                yield offset, i, item.get("name"), item.get("url"), page.get("count")
            if not page.get("next"):
                return
            offset += self.limit


class RestListing(DataSource):
    """``spark.read.format("rest_listing").option("url", ...).load()``: one row per listed entity.

    The advertised ``count`` is read from the first page, then offset ranges become input partitions
    fetched in parallel; a page that fails all its attempts fails the read. Subclasses may set
    ``transport`` and ``sleep`` (for example to replay recorded responses).
    """

    transport: Transport = staticmethod(http_transport)
    sleep: Callable[[float], None] = staticmethod(time.sleep)

    @classmethod
    def name(cls) -> str:
        return "rest_listing"

    def schema(self):
        return LISTING_SCHEMA

    def reader(self, schema):
        return RestListingReader(self.options, type(self).transport, type(self).sleep)


def read_pages(spark, url: str, page_size: int = 100, source: type[RestListing] = RestListing):
    """List a REST collection by limit/offset as a DataFrame (page_offset, position, name, url, count)."""
    spark.dataSource.register(source)
    return spark.read.format(source.name()).option("url", url).option("page_size", str(page_size)).load()
