"""Votes of labelled neighbours: accuracy on held-out documents, and the vote itself restated in plain numpy."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import neighbours


def test_held_out_documents_are_told_apart(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    voters = neighbours.learn_voters(docs, labels.filter(~held_out))
    found = neighbours.score_by_neighbours(docs.filter(held_out), voters).join(labels, "doc_id").select("score", "label").toPandas()
    agree = (found["score"] >= 0.3) == (found["label"] == 1)
    assert len(found) > 100 and agree.mean() > 0.95 and agree[found["label"] == 0].mean() > 0.85


@pytest.fixture(scope="module")
def voters():
    rng = random.Random(2)
    words = [f"w{k}" for k in range(50)]
    texts = [" ".join(rng.choice(words) + ("" if k % 3 else "!!") for _ in range(30)) for k in range(90)]
    labels = np.array([k % 3 > 0 for k in range(90)], dtype=np.float64)
    return neighbours.Voters.learn(np.ones(neighbours.TERMS, dtype=np.float32), np.log1p(neighbours.term_counts(pa.array(texts))), labels)


def test_the_nearest_vote_by_their_cosine(voters):
    texts = ["w1 w2 w3 w4!!", "W1 w2\nw3 w4", "w5!! w6!! w7!!"]
    found = voters.scores(pa.array(texts))
    for text, score in zip(texts, found):
        vector = np.log1p(neighbours.term_counts(pa.array([text])))[0] @ voters.directions
        cosine = voters.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-cosine)[: neighbours.NEIGHBOURS]
        weights = np.maximum(cosine[nearest], 0) ** neighbours.SHARPNESS
        assert score == pytest.approx(weights @ voters.labels[nearest] / weights.sum(), abs=1e-4)
    assert found[1] > 0.5 > found[2]


def test_odd_rows_get_defined_scores(spark, voters):
    rows = [(1, "w1 w2", "x"), (1, "w1 w2", "x"), (2, "", "x"), (3, None, None), (None, "w1!! " * 60_000, "x"), (4, "w1 w2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {(r.doc_id, r.text): r.score for r in neighbours.score_by_neighbours(docs, voters).collect()}
    assert found[2, ""] == found[3, None] == pytest.approx(2 / 3)
    assert found[1, "w1 w2"] == found[4, "w1 w2"] and len(found) == 5
    assert neighbours.score_by_neighbours(docs.limit(0), voters).count() == 0


def test_without_labels_all_scores_are_even(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, label int")
    for known in (docs, docs.limit(0)):
        voters = neighbours.learn_voters(known, labels)
        assert [r.score for r in neighbours.score_by_neighbours(docs, voters).collect()] == [0.5, 0.5]
