"""The pipeline's stages on made-up documents with null and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_stages_take_null_and_repeated_ids(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    one, two, three = prose(80), prose(300), prose(120)
    rows = [(5, one, "a"), (5, two, "a"), (None, three, "b"), (None, one, "b"), (6, two, "b"), (7, None, None), (8, "", "a"), (9, three, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert Counter(r.text for r in kept.collect() if r.text) == Counter([one, two, three])
    assert kept.columns == docs.columns
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert max(mixed.values()) <= 2 and set(mixed) <= {r[:2] for r in rows}
    words = sum(len((text or "").split()) * n for (_, text), n in mixed.items())
    assert abs(words - 1.5 * sum(len((r[1] or "").split()) for r in rows)) <= 300


def test_the_pipeline_encodes_what_the_stages_keep(spark, sf001):
    found = corpus_pipeline.run(spark, sf001)
    kept = spark.read.parquet(f"{sf001}/documents.parquet")
    assert "text" not in found.columns and 0 < found.count() < 2 * kept.count()
    assert found.join(kept, "doc_id", "left_anti").count() == 0
