"""Ranked lexical search of a corpus for each of a set of items, by accumulator-limited term-at-a-time scoring.

Each task holds the postings of a block of documents. For an item it takes the rarest term first and adds up scores in
accumulators, one for each document met. Once all remaining terms together cannot lift a new document to the k-th best
partial score, no accumulator is created any more; those that exist go on to their exact scores. The best of earlier blocks
of a task raise that bar from the start.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import rolling
from tidewater.llm.tables import written

#: Bytes of item texts searched for at once. Their terms are sent to all tasks, at most this many bytes of them.
ITEM_BYTES = 1 << 22
#: Postings that a task gathers before it ranks their documents.
BLOCK_POSTINGS = 1 << 21
#: Groups in which the finds of all tasks are first reduced to the best.
GROUPS = 32

POSTINGS = "id long, n_terms long, terms array<int>, counts array<int>"
FOUND = "item int, id long, score long"

#: Each byte as it counts in terms: ASCII letters without case, digits, all bytes beyond ASCII; blank for the rest.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Longest pieces of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def post_texts(vocabulary: dict[bytes, int], texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of terms of each text, and which terms of the vocabulary it holds how often."""
    split = [terms_of(text) for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]
    sizes = np.array([len(s) for s in split], dtype=np.int64)
    known = np.fromiter((n for s in split for n in map(vocabulary.get, s, repeat(-1))), np.int64, int(sizes.sum()))
    of = np.repeat(np.arange(len(split)), sizes)[known >= 0]
    pairs, counts = np.unique(of * len(vocabulary) + known[known >= 0], return_counts=True)
    offsets = np.searchsorted(pairs, np.arange(len(split) + 1) * len(vocabulary)).astype(np.int32)
    terms = (pairs % max(len(vocabulary), 1)).astype(np.int32)
    return sizes, pa.ListArray.from_arrays(offsets, terms), pa.ListArray.from_arrays(offsets, counts.astype(np.int32))


class Block:
    """Postings of some documents, by term, with what each adds to a score per unit of its term's weight."""

    def __init__(self, batches: list[pa.RecordBatch], documents: int, terms: int, vocabulary_size: int):
        columns = {name: pa.chunked_array([b.column(name) for b in batches]).combine_chunks() for name in ("id", "n_terms", "terms", "counts")}
        self.ids = columns["id"].to_numpy()
        held, counts = columns["terms"].flatten().to_numpy(), columns["counts"].flatten().to_numpy().astype(np.int64)
        sizes = np.diff(columns["terms"].offsets.to_numpy())
        # Whole numbers of any size, since the product can pass 64 bits in a large corpus.
        length = np.array([75 + 25 * n * documents // terms for n in columns["n_terms"].to_pylist()], dtype=np.int64)
        order = np.argsort(held, kind="stable")
        self.rows = np.repeat(np.arange(len(self.ids)), sizes)[order]
        counts = counts[order]
        self.gains = 1_000_000_000 * counts // (1000 * counts + 12 * length[self.rows])
        self.bounds = np.searchsorted(held[order], np.arange(vocabulary_size + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.bounds[term], self.bounds[term + 1])
        return self.rows[part], self.gains[part]

    def best(self, item: list[tuple[int, int]], k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the k best, with their scores; ``item`` holds (term, weight), the rarest first.

        ``bar`` is a score that k documents elsewhere reach.
        """
        lists = [(*self.postings(term), weight) for term, weight in item]
        highest = [int(gains.max()) * weight if len(gains) else 0 for _, gains, weight in lists]
        remaining = np.cumsum([0, *highest[::-1]])[::-1]
        scores = np.zeros(len(self.ids), dtype=np.int64)
        survivors = None
        for (rows, gains, weight), possible in zip(lists, remaining):
            if survivors is None and possible < bar:
                survivors = np.flatnonzero(scores)
            if survivors is None:
                scores[rows] += gains * weight
                partial = scores[scores > 0]
                if len(partial) >= k:
                    bar = max(bar, int(np.partition(partial, -k)[-k]))
            elif len(rows) and len(survivors):
                place = np.minimum(np.searchsorted(rows, survivors), len(rows) - 1)
                met = rows[place] == survivors
                scores[survivors[met]] += gains[place[met]] * weight
        found = np.flatnonzero(scores >= max(bar, 1))
        return self.ids[found], scores[found]


def rank_postings(items: list[list[tuple[int, int]]], k: int, documents: int, terms: int, vocabulary_size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that finds the k best documents of its postings for each item."""
    best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in items]

    def rank(part: list[pa.RecordBatch]) -> None:
        block = Block(part, documents, terms, vocabulary_size)
        for number, item in enumerate(items):
            ids, scores = best[number]
            more, new = block.best(item, k, int(scores[-1]) if len(scores) == k else 0)
            ids, scores = np.concatenate([ids, more]), np.concatenate([scores, new])
            order = np.lexsort((ids, -scores))[:k]
            best[number] = ids[order], scores[order]

    part, size = [], 0
    for batch in batches:
        part.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= BLOCK_POSTINGS:
            rank(part)
            part, size = [], 0
    if part:
        rank(part)
    for number, (ids, scores) in enumerate(best):
        yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)], names=["item", "id", "score"])


def search_for(docs: DataFrame, items: list[str], k: int) -> DataFrame:
    """(item, id, score, rank) of the k best of ``docs`` (id, text) for each of ``items``, known by its place."""
    wanted = [terms_of(text.encode()) for text in items]
    vocabulary = {term: number for number, term in enumerate(sorted({t for terms in wanted for t in terms}))}

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in rolling.slices(batch.column("text")):
                sizes, terms, counts = post_texts(vocabulary, texts)
                ids = batch.column("id").slice(begin, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), terms, counts], names=["id", "n_terms", "terms", "counts"])

    postings = written(docs.mapInArrow(post, POSTINGS), "postings")
    documents, total = postings.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    # One row for each term of the items.
    holders = {term: number for term, number in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * number + 1))) for term, number in holders.items()}
    weighed = []
    for terms in wanted:
        times = Counter(vocabulary[t] for t in terms)
        weighed.append([(term, weights[term] * times[term]) for term in sorted(times.keys() & holders.keys(), key=lambda t: (holders[t], t))])
    size = len(vocabulary)
    found = postings.filter("size(terms) > 0").mapInArrow(lambda batches: rank_postings(weighed, k, documents, total, size, batches), FOUND)
    for group in ([F.pmod("id", F.lit(GROUPS))], []):
        place = F.row_number().over(Window.partitionBy("item", *group).orderBy(F.desc("score"), "id"))
        found = found.withColumn("rank", place).filter(F.col("rank") <= k)
    return found


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(item_id, rank, id, score) of the ``k`` highest-scoring documents of each item, from rank 1; equal scores by id.

    A term that few documents hold weighs more, its further occurrences in a document add less, and long documents
    score lower. Only scores above 0 count, so an item without terms, or with none that a document holds, has no rows.
    Rows of ``items`` that repeat an id and text are one item; those with another text are ranked each for itself.
    Documents without an id are left out; rows that repeat an id are ranked each for itself. Null texts have no terms.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    items = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).filter("text is not null").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    named = T.StructType([T.StructField("item", T.IntegerType()), items.schema["item_id"]])
    results = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        names = docs.sparkSession.createDataFrame([(place, row.item_id) for place, row in enumerate(part)], named)
        results.append(search_for(texts, [row.text for row in part], k).join(F.broadcast(names), "item").select("item_id", "rank", "id", "score"))
    return reduce(DataFrame.union, results)
