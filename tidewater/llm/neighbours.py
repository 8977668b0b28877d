"""Quality of texts by the votes of their nearest labelled neighbours in a latent-semantic space.

A text's terms are its words, the shapes that its letters, digits and signs form, and words said twice in a row. Their counts,
weighted by how few documents hold them, are projected on the main directions of a sample of labelled texts. Each document
meets all labelled vectors in one matrix product; the nearest ones vote with weights that grow with their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import rolling
from tidewater.llm.tables import add_text_columns

#: About how many labelled documents are learned from; a hash of their ids picks them if there are more.
SAMPLE = 4096
DIMENSIONS = 64
NEIGHBOURS = 8
#: A neighbour's vote weighs its cosine to this power.
SHARPNESS = 4

#: Numbers of terms of each kind, shapes and words; hashes deal terms to them. The last word term is a repeated word.
HALF = 1024
TERMS = 2 * HALF
SHAPE = 4
#: Texts whose terms are held at once.
ROWS = 1024


def _shapes() -> np.ndarray:
    """Each byte as it counts in shapes: one for small letters and all beyond ASCII, for capitals, digits, blanks; signs as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = table[128:] = ord("a")
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("0") : ord("9") + 1] = ord("0")
    table[list(rolling.BLANKS)] = ord(" ")
    return table


SHAPES = _shapes()
_JOINED = np.isin(np.arange(256), [ord(c) for c in "aA0 "])


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each text holds each term, a row for each text."""
    flat, offsets = rolling.flat_bytes(texts)
    shapes = SHAPES[flat]
    # A row of letters, digits or blanks is one symbol, however long; signs count each.
    kept = np.ones(len(shapes), dtype=bool)
    kept[1:] = (shapes[1:] != shapes[:-1]) | ~_JOINED[shapes[1:]]
    kept[offsets[:-1][offsets[:-1] < len(flat)]] = True
    at = np.flatnonzero(kept)
    firsts = np.searchsorted(at, offsets)
    grams = rolling.mix(rolling.grams(rolling.byte_symbols(shapes[at]), SHAPE))
    inside = rolling.inside(firsts, SHAPE)[: len(grams)]
    rows = np.arange(len(texts))
    shape_rows = np.repeat(rows, np.diff(firsts))[: len(grams)][inside]
    words, first_words = rolling.words_of(texts, fold_case=True)
    word_rows = np.repeat(rows, np.diff(first_words))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1])
    places = [
        shape_rows * TERMS + (grams[inside] % np.uint64(HALF)).astype(np.int64),
        word_rows * TERMS + HALF + (words % np.uint64(HALF - 1)).astype(np.int64),
        word_rows[again] * TERMS + TERMS - 1,
    ]
    return np.bincount(np.concatenate(places), minlength=len(texts) * TERMS).reshape(-1, TERMS)


def count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that counts its documents, as term -1, and those that hold each term."""
    holders, documents = np.zeros(TERMS, dtype=np.int64), 0
    for batch in batches:
        documents += batch.num_rows
        for _, texts in rolling.slices(batch.column("text")):
            for begin in range(0, len(texts), ROWS):
                holders += (term_counts(texts.slice(begin, ROWS)) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, TERMS, dtype=np.int32)), pa.array(np.append(documents, holders))], names=["term", "number"])


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def main_directions(rows: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` directions along which ``rows`` vary most, as columns, by subspace iteration."""
    space = np.random.default_rng(17).normal(size=(rows.shape[1], wanted + 8)).astype(np.float32)
    for _ in range(5):
        space = np.linalg.qr(rows.T @ (rows @ space))[0]
    _, _, turned = np.linalg.svd(rows @ space, full_matrices=False)
    return (space @ turned.T)[:, :wanted]


@dataclass
class Voters:
    """Labelled vectors, and what turns a text into one."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def learn(cls, weights: np.ndarray, logs: np.ndarray, labels: np.ndarray) -> Voters:
        """From the logarithms of the term counts of labelled texts, a row each."""
        rows = unit_rows(logs.astype(np.float32) * weights)
        directions = main_directions(rows, DIMENSIONS)
        return cls(weights, directions, unit_rows(rows @ directions), labels)

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        rows = np.log1p(term_counts(texts)).astype(np.float32) * self.weights
        cosines = unit_rows(rows @ self.directions) @ self.vectors.T
        least = np.partition(cosines, -min(NEIGHBOURS, len(self.labels)), axis=1)[:, [-min(NEIGHBOURS, len(self.labels))]]
        # Neighbours as near as the last one vote too, so the order of the labelled texts doesn't matter.
        votes = np.where(cosines >= least - 1e-6, np.maximum(cosines, 0), 0).astype(np.float64) ** SHARPNESS
        total = votes.sum(axis=1)
        return np.where(total > 0, votes @ self.labels / np.where(total > 0, total, 1), self.labels.mean())


def log_counts(texts: pa.Array) -> list[pa.Array]:
    rows = (np.log1p(term_counts(texts.slice(begin, ROWS))).astype(np.float16) for begin in range(0, len(texts), ROWS))
    return [pa.array([row.tobytes() for part in rows for row in part], pa.binary())]


def learn_voters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "label") -> Voters:
    """Voters from about ``SAMPLE`` of the ``labels`` (id, 0 or 1); term weights come from all of ``docs``.

    Rows without an id or label teach nothing; documents and labels that repeat an id count each for itself.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    counted = texts.mapInArrow(count_holders, "term int, number long").groupBy("term").agg(F.sum("number")).collect()
    numbers = np.zeros(TERMS + 1)
    for term, number in counted:
        numbers[term] = number
    weights = np.log((numbers[-1] + 1) / (numbers[:-1] + 1)).astype(np.float32)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
    share = SAMPLE / max(known.count(), SAMPLE)
    sample = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    labelled = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "id").select("label", "text")
    learned = add_text_columns(labelled, "text", {"logs": "binary"}, log_counts).select("label", "logs").toArrow()
    logs = np.frombuffer(b"".join(learned["logs"].to_pylist()), dtype=np.float16).reshape(-1, TERMS)
    return Voters.learn(weights, logs, learned["label"].to_numpy())


def score_by_neighbours(docs: DataFrame, voters: Voters, text_column: str = "text") -> DataFrame:
    """``docs`` with score, which replaces a column of that name: the weighted share of label 1 among the neighbours.

    A text without terms, such as an empty or null one, gets the share of label 1 among all voters; without voters every score
    is 0.5. Equal texts get equal scores.
    """
    model = docs.sparkSession.sparkContext.broadcast(voters)

    def scores(texts: pa.Array) -> list[pa.Array]:
        parts = [model.value.scores(texts.slice(begin, ROWS)) for begin in range(0, len(texts), ROWS)]
        return [pa.array(np.concatenate(parts))]

    return add_text_columns(docs, text_column, {"score": "double"}, scores)
