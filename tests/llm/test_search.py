"""Ranked search against the scores of all documents, on made-up texts."""

from __future__ import annotations

import math
import random
import re

import pytest

from tidewater.llm import search


def every_score(texts, item):
    """Score of each text for one item, from its definition."""
    split = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in [*texts, item]]
    wanted, split = split[-1], split[:-1]
    documents, total = sum(map(bool, split)), sum(map(len, split))
    holders = {term: sum(term in t for t in split) for term in wanted}
    scores = []
    for terms in split:
        score = 0
        for term in wanted:
            if term in terms:
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
                often = terms.count(term)
                score += weight * (1_000_000_000 * often // (1000 * often + 12 * (75 + 25 * len(terms) * documents // total)))
        scores.append(score)
    return scores


@pytest.mark.parametrize("block", [1, 1 << 21])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", block)
    rng = random.Random(3)
    words = [f"{rng.choice('abÄ')}{k}" for k in range(60)]
    sentence = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), 59)] + rng.choice(["", ".", "!"]) for _ in range(n))
    texts = [sentence(rng.randrange(1, 60)) for _ in range(300)]
    texts += [*texts[:40], "", None, "...", "A1 " * 5000]
    items = [sentence(12) for _ in range(15)] + [texts[0].upper(), "unheard of", "?", None]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(k, t) for k, t in enumerate(items)] + [(0, items[0])], "item_id long, text string")
    found = {}
    for row in search.rank_documents(docs, asked, k=7).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.id, row.score))
    for number, item in enumerate(items):
        ranked = sorted((-score, k) for k, score in enumerate(every_score(texts, item or "")) if score > 0)[:7]
        assert found.get(number, []) == [(place, k, -score) for place, (score, k) in enumerate(ranked, 1)]


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "one text"), (None, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
    assert [r.id for r in search.rank_documents(docs, items).collect()] == [1]


def test_items_are_searched_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"w{k} common") for k in range(20)], "doc_id long, text string")
    items = spark.createDataFrame([(f"i{k}", f"w{k}") for k in range(20)], "item_id string, text string")
    whole = search.rank_documents(docs, items).collect()
    monkeypatch.setattr(search, "ITEM_BYTES", 20)
    assert sorted(search.rank_documents(docs, items).collect()) == sorted(whole) and len(whole) == 20
