"""Fingerprints against plain restatements of their rules, and groups against exact similarities."""

from __future__ import annotations

import hashlib
import random
import zlib

import pandas as pd
import pytest

from tidewater.llm import fingerprints, jobs

DOCS = "doc_id long, text string, range int, lent int"


def frame(spark, texts):
    """Documents with columns whose names the operator uses inside."""
    return spark.createDataFrame([(k, t, 0, 0) for k, t in texts], DOCS)


@pytest.mark.parametrize("partitions", [8, 1500])
def test_documents_meet_the_next_one_in_any_number_of_ranges(spark, partitions):
    rng = random.Random(3)
    texts = {k * 7 - 500: " ".join(rng.choices("abcdefgé", k=rng.randint(0, 40))) for k in range(300)}
    texts |= {-500: None, 5000: "", 6000: "long " * 30_000, 6001: "long " * 30_000, 6002: "x"}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.id: r for r in fingerprints.compare_with_next(frame(spark, texts.items())).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    for own, following in zip(order, order[1:] + order[:1]):
        text, borrowed, row = texts[own] or "", texts[following] or "", found[own]
        third = len(text) // 3
        edited = text[: len(text) - third] + borrowed[:third]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if text == borrowed:
            assert row.near_next == 1 and row.fingerprint == found[following].fingerprint
        if edited == text:
            assert row.near_edited == 1 and row.edited_fingerprint == row.fingerprint


def test_one_document_and_none(spark):
    row = fingerprints.compare_with_next(frame(spark, [(4, "a b c d e f"), (None, "x")])).collect()
    assert [(r.id, r.near_next) for r in row] == [(4, 1.0)]
    assert fingerprints.compare_with_next(frame(spark, [])).count() == 0


def test_groups_hold_the_documents_of_similar_shingles(spark):
    """Copies with a few changed words join their original; unlike texts, empty and null ones stay alone."""
    rng = random.Random(9)
    texts, groups = [(900, None), (901, ""), (902, "")], {900: 900, 901: 901, 902: 902}
    for base in range(0, 200, 4):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for copy in range(4):
            changed = list(words)
            changed[10 * copy] = "changed"
            texts.append((base + copy, " ".join(changed)))
            groups[base + copy] = base
    found = {r.id: r.component_id for r in fingerprints.group_by_fingerprints(frame(spark, texts)).collect()}
    assert found == groups


def test_comparison_of_a_table_tells_the_groups(spark, sf001):
    """Nearly all documents that the exact join links are in one group here too, and no others are."""
    found = {r.doc_id: r.component_id for r in jobs.fingerprint_comparison(spark, sf001).collect()}
    exact = {r.doc_id: r.component_id for r in jobs.near_duplicate_groups(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    linked = [k for k, group in exact.items() if group != k]
    assert linked and sum(found[k] == exact[k] for k in linked) >= 0.99 * len(linked)
    assert all(exact[k] == exact[group] for k, group in found.items())


def test_texts_travel_in_less_than_half_their_bytes():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9))) for _ in range(300)]
    texts = ["", "é\0 \n", *(" ".join(rng.choices(words, k=600)) for _ in range(50))]
    sent = fingerprints.packed(pd.Series(texts))
    assert 2 * sum(map(len, sent)) < sum(len(t.encode()) for t in texts)
    assert [zlib.decompress(x).decode() for x in sent] == texts


def test_rows_that_repeat_an_id_follow_each_other_by_text(spark):
    texts = [(5, "x y z é x y z"), (5, "a b c d e f g"), (5, "é b c d e f"), (1, "k l m n o p"), (5, "a b c d e f g")]
    found = sorted((r.id, r.edited_sha256) for r in fingerprints.compare_with_next(frame(spark, texts)).collect())
    order = sorted(texts, key=lambda row: (-row[0], row[1].encode()))
    copies = [(k, fingerprints.edited(t, after)) for (k, t), (_, after) in zip(order, order[1:] + order[:1])]
    assert found == sorted((k, hashlib.sha256(c.encode()).hexdigest()) for k, c in copies)
