"""Periodic runs of words against a search of every period, on made-up texts."""

from __future__ import annotations

import random

import pytest

from tidewater.llm import runs


def every_run(words, least_repeats, least_words):
    """(start, length, period) found by comparing each word with the one a period before it, for all periods."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - start >= max(least_words, least_repeats * period):
                found.setdefault((start, at - start), period)
            at += 1
    return sorted(((*span, period) for span, period in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text(rng):
    words = []
    while len(words) < rng.randrange(200):
        piece = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
        words += (piece * rng.randrange(1, 9))[: rng.randrange(1, 90)]
    return words


@pytest.mark.parametrize(("least_repeats", "least_words"), [(4, 6), (3, 1), (2, 2)])
def test_runs_equal_those_of_every_period(least_repeats, least_words):
    rng = random.Random(least_repeats)
    for _ in range(150):
        texts = [periodic_text(rng) for _ in range(rng.randrange(1, 6))]
        found, _ = runs.runs_of_texts([" ".join(t).encode() for t in texts], least_repeats, least_words)
        assert [[tuple(r.values()) for r in f] for f in found] == [every_run(t, least_repeats, least_words) for t in texts]


def test_runs_are_collapsed_to_their_first_period(spark):
    long = [str(k) for k in range(3000)]
    texts = ["a b c d", "x a b a b a b a b y", " ha\tha ha\nha ha ha ", "ha ha ha ha ha", " ".join(long * 5), "", None, "x a b a b a b a b y"]
    rows = [(k % 7 or 1, text, "old", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, `a.b` int")
    found = {r.text: ([tuple(x) for x in r.runs], r.collapsed, r["a.b"]) for r in runs.collapse_runs(docs).collect()}
    assert [found[text] for text in texts] == [
        ([], "a b c d", 1),
        ([(1, 8, 2)], "x a b y", 1),
        ([(0, 6, 1)], "ha", 1),
        ([], "ha ha ha ha ha", 1),
        ([(0, 15000, 3000)], " ".join(long), 1),
        ([], "", 1),
        ([], "", 1),
        ([(1, 8, 2)], "x a b y", 1),
    ]
    assert runs.collapse_runs(docs).count() == len(texts)
    assert runs.collapse_runs(docs.limit(0)).count() == 0
