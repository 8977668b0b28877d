"""Log-probabilities of texts under a smoothed word-pair model of a corpus, as a weighted backoff automaton.

The model grows with the corpus, so it is never sent whole to a task. Documents are dealt into blocks; Spark
adds up the n-grams of all blocks by name and returns to each block the totals of its own, without the names, which
the block finds again in its texts. It scores them with the part of the automaton that they can reach. A state is the
last word. It has an arc for each known successor, and a
failure arc to the state without context, which knows every word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import rolling
from tidewater.llm.ranges import range_of_ids

START, END = np.uint64(0x5BF0363546A1C0DE), np.uint64(0x1F3D5B79A2C4E6F8)
#: Share of the probability that goes by the word before, where that word is known.
CONTEXT_WEIGHT = 0.2
#: Bytes of text whose n-grams a task counts together before it sends them on.
COUNTED_BYTES = 1 << 24
#: Bytes of text in a block on average. A task holds the texts and n-grams of one block at a time, however large the corpus is.
BLOCK_BYTES = 1 << 23

GRAMS = "part int, block int, grams binary, numbers binary"
TOTALS = "block int, part int, numbers binary, tokens long, kinds long, single long"
SCORES = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """START, the words and END of every text in one array of even names, and where each text begins."""
    words, firsts = rolling.words_of(texts, fold_case=True)
    begins = firsts + 2 * np.arange(len(firsts))
    flat = np.empty(begins[-1], dtype=np.uint64)
    flat[begins[:-1]], flat[begins[1:] - 1] = START, END
    flat[np.arange(len(words)) + 1 + 2 * np.repeat(np.arange(len(texts)), np.diff(firsts))] = words & ~np.uint64(1)
    return flat, begins


def pairs_of(flat: np.ndarray) -> np.ndarray:
    """An odd name for each word with the one before it; the first has none."""
    return rolling.mix(rolling.grams(flat, 2)) | np.uint64(1)


def packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Pieces of ``values`` from each edge to the next, as binary values.

    A piece holds the first bytes of all its values, then the second ones and so on: those of sorted or small values
    repeat and take little room once compressed.
    """
    bytes_of = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return pa.array([bytes_of[a:b].T.tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    pieces = [np.frombuffer(piece, dtype=np.uint8).reshape(size, -1).T for piece in column.to_pylist()]
    return np.concatenate([np.zeros((0, size), dtype=np.uint8), *pieces]).reshape(-1).view(kind)


def first_of_equals(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def grams_of(texts: pa.Array, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words and word pairs of ``texts`` in order, and how often those that aren't held out have each."""
    found = []
    for at, part in rolling.slices(texts):
        flat, begins = sequences(part)
        learned = np.repeat(~held[at : at + len(part)], np.diff(begins))
        inner = np.ones(len(flat), dtype=bool)
        inner[begins[:-1]] = False
        found += [(flat, learned), (pairs_of(flat)[inner[1:]], learned[1:][inner[1:]])]
    grams, learned = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(grams)
    grams, learned = grams[order], learned[order]
    starts = first_of_equals(grams)
    return grams[starts], np.add.reduceat(learned, starts, dtype=np.int32)


def count_grams(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that counts words and word pairs of each block, and deals them into parts of the range of names.

    Held-out texts have theirs with number 0.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, most in rolling.slices(batch.column("text"), COUNTED_BYTES):
                held = batch.column("held_out").slice(begin, len(most)).to_numpy(zero_copy_only=False).astype(bool)
                blocks = batch.column("block").slice(begin, len(most)).to_numpy()
                for block in np.unique(blocks):
                    rows = np.flatnonzero(blocks == block)
                    grams, numbers = grams_of(most.take(pa.array(rows)), held[rows])
                    part = (((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)
                    heads = first_of_equals(part)
                    edges = np.append(heads, len(part))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[heads]), pa.array(np.full(len(heads), block, np.int32)), packed(grams, edges), packed(numbers, edges)],
                        names=["part", "block", "grams", "numbers"],
                    )

    return task


def total_grams(blocks: int) -> Callable[[pa.Table], pa.Table]:
    """Function of one part's grams that returns to each block the numbers that its own ones have in the corpus.

    They are in the order of the grams' names.
    Every block also gets the part's share of all tokens, distinct tokens and tokens seen once, so that the shares
    add up to those of the corpus.
    """

    def total(part: pa.Table) -> pa.Table:
        grams, numbers = unpacked(part.column("grams"), np.uint64), unpacked(part.column("numbers"), np.int32)
        lengths = np.concatenate([np.diff(rolling.flat_bytes(c)[1]) for c in part.column("grams").chunks]) // 8
        block = np.repeat(part.column("block").to_numpy(), lengths)
        order = np.lexsort((block, grams))
        grams, numbers, block = grams[order], numbers[order], block[order]
        starts = first_of_equals(grams)
        totals = np.add.reduceat(numbers, starts, dtype=np.int64)
        words = totals[(grams[starts] & np.uint64(1) == 0) & (grams[starts] != START)]
        shares = [int(words.sum()), int(np.count_nonzero(words)), int(np.count_nonzero(words == 1))]
        totals = np.repeat(totals, np.diff(np.append(starts, len(grams))))
        firsts = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (block[1:] != block[:-1])))
        totals, block = totals[firsts], block[firsts]
        order = np.argsort(block, kind="stable")
        edges = np.searchsorted(block[order], np.arange(blocks + 1))
        return pa.table(
            [pa.array(np.arange(blocks, dtype=np.int32)), pa.array(np.full(blocks, part.column("part")[0].as_py(), np.int32)), packed(totals[order], edges)]
            + [pa.array(np.full(blocks, share)) for share in shares],
            names=["block", "part", "numbers", "tokens", "kinds", "single"],
        )

    return total


class BackoffAutomaton:
    """The part of the model that some texts need: sorted names of words and word pairs with their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, tokens: int, kinds: int, single: int) -> None:
        self.grams, self.counts = np.append(grams, np.uint64(2**64 - 1)), np.append(counts, 0)
        self.tokens, self.whole = max(tokens, 1), tokens + 0.5 * (kinds + 1)
        # As likely as words were new in the corpus itself (Good and Turing).
        self.unknown = (single + 0.5) / (tokens + 1) if tokens else 1.0

    def count(self, grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.grams, grams)
        at = np.minimum(at, len(self.grams) - 1)
        return np.where(self.grams[at] == grams, self.counts[at], 0)

    def walk(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each step from one word to the next: count of the word, and log10 of its plain and its full probability.

        Plain is the count with 0.5 added. A step takes the state's own arc if it has one, besides what the
        failure arc leads to: the word's share of the corpus, or that of all unknown words together.
        """
        counts = self.count(flat)
        before, word = counts[:-1], counts[1:]
        alone = np.where(word > 0, (1 - self.unknown) * word / self.tokens, self.unknown)
        weight = np.where(before > 0, CONTEXT_WEIGHT, 0.0)
        arcs = weight * self.count(pairs_of(flat)) / np.maximum(before, 1)
        return word, np.log10((word + 0.5) / self.whole), np.log10(arcs + (1 - weight) * alone)


def score_block(texts: pa.Table, grams: pa.Table) -> pa.Table:
    """Scores of one block's texts."""
    out = []
    if len(texts):
        corpus = [int(grams.column(c).to_numpy().sum()) for c in ("tokens", "kinds", "single")]
        found = []
        for batch in texts.to_batches():
            for _, part in rolling.slices(batch.column("text")):
                found.append(grams_of(part, np.zeros(len(part), dtype=bool))[0])
        names = np.concatenate(found)
        names.sort()
        names = names[first_of_equals(names)]
        totals = unpacked(grams.sort_by("part").column("numbers"), np.int64)
        if len(names) != len(totals):
            raise ValueError("the texts changed while they were counted")
        model = BackoffAutomaton(names, totals, *corpus)
        for batch in texts.to_batches():
            for begin, part in rolling.slices(batch.column("text")):
                flat, begins = sequences(part)
                known, alone, score = model.walk(flat)
                # The step into START joins two texts and doesn't count.
                sums = []
                for values in ((known > 0).astype(np.float64), alone, score):
                    values = np.append(0.0, values)
                    values[begins[:-1]] = 0
                    sums.append(np.add.reduceat(values, begins[:-1]))
                rows = batch.slice(begin, len(part))
                out.append(pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("held_out"), pa.array(np.diff(begins) - 1), pa.array(sums[0].astype(np.int64)),
                     pa.array(np.full(len(part), corpus[0])), pa.array(sums[1]), pa.array(sums[2])],
                    names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                ))
    kinds = [("id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
    return pa.Table.from_batches(out, schema=pa.schema(kinds))


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", held_out_column: str = "held_out") -> DataFrame:
    """Scores of all ``docs`` under a model of those that aren't held out.

    base_score sums log10 probabilities of the words alone, with 0.5 added to each count; score is the model's and
    takes the word before into account. Each text ends with one end token. Null texts count as empty and a null mark as held out.
    Rows without an id are left out; rows that repeat an id are scored each for itself.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
        F.coalesce(held_out_column, F.lit(True)).alias("held_out"),
    ).filter("id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    texts = texts.withColumn("block", range_of_ids(texts, "id", blocks))
    grams = texts.select("text", "held_out", "block").mapInArrow(count_grams(blocks), GRAMS)
    totals = grams.groupBy("part").applyInArrow(total_grams(blocks), TOTALS)
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score_block, SCORES)
