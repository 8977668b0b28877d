"""Removal of repeated byte strings: results against plain Python, and how little it shuffles."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tidewater.llm import repeats, rolling, substrings

WINDOWS = repeats.Windows(size=50, anchor=20, words=False, within=False)


def made_up_texts(count):
    """Random syllables with passages that many texts share, some of them changed in one place."""
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdeé ") for _ in range(rng.randrange(30, 200))) for _ in range(6)]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            at = rng.randrange(len(passage))
            parts += [passage if rng.random() < 0.5 else passage[:at] + "X" + passage[at + 1 :], "".join(rng.choice("xyz") for _ in range(rng.randrange(40)))]
        texts.append("".join(parts))
    return [*texts, "ab" * 200, "ab" * 150, texts[0], None]


@pytest.fixture
def small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, before)


def test_each_window_of_an_earlier_document_goes(spark, small_batches):
    rows = [(10**12 * (k % 3) - k * k, text) for k, text in enumerate(made_up_texts(150))]
    seen, expected = set(), {}
    for number, text in sorted(rows):
        data = (text or "").encode()
        at = [k for k in range(len(data) - 49) if data[k : k + 50] in seen]
        gone = {place for k in at for place in range(k, k + 50)}
        seen |= {data[k : k + 50] for k in range(len(data) - 49)}
        expected[number] = bytes(b for place, b in enumerate(data) if place not in gone)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: bytes(r.text) for r in substrings.drop_repeated_substrings(docs).collect()} == expected


def test_runs_are_sent_in_few_bytes():
    rng = random.Random(4)
    texts = pa.array(["".join(rng.choice("abcdefgh") for _ in range(2000)) for _ in range(3000)])
    runs = sum(len(repeats.runs_of(*WINDOWS.symbols(part), WINDOWS)[0]) for _, part in rolling.slices(texts))
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000), pa.int64()), texts], names=["id", "text"])
    packed = list(substrings.pack_runs(WINDOWS)(iter([batch])))
    assert sum(p.nbytes for p in packed) < 13 * runs
