"""Exact search for passages that repeat across a corpus, by content-defined runs of windows.

Every window of W symbols (words or bytes) has an anchor: the leftmost smallest m-gram inside it. Neighbouring
windows mostly share it, so a text falls into few runs of windows with one anchor each, and equal windows
always lie in runs with equal anchors. Three steps find every window that also starts earlier in the corpus:

1. runs are grouped by content; all windows of a run that an earlier run equals are repeats;
2. runs that share an anchor but differ as a whole are compared window by window (by the caller's method);
3. what was found returns to its document as a list of (start, length) spans.

Nothing is sampled: each window belongs to exactly one run. Copies inside one Arrow batch are settled before
the shuffle, so a group of copies sends one run a batch and not one a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import rolling

RUNS = "anchor long, run long, id long, start int, windows int, repeated boolean"


@dataclass(frozen=True)
class Windows:
    """Which windows count: their length, the anchor's length, and whether symbols are words or bytes.

    ``within`` also counts an earlier start in the same document.
    """

    size: int
    anchor: int
    words: bool
    within: bool

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words:
            return rolling.words_of(texts)
        flat, offsets = rolling.flat_bytes(texts)
        return rolling.byte_symbols(flat), offsets


def runs_of(symbols: np.ndarray, firsts: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, text number, start in the text and number of windows of every run."""
    size, short = windows.size, windows.anchor
    fits = rolling.inside(firsts, size)
    if not fits.any():
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    names = rolling.grams(symbols, short)
    anchors = rolling.leftmost_minima(names, size - short + 1)
    changes = anchors[1:] != anchors[:-1]
    begins = np.flatnonzero(fits & np.append(True, changes | ~fits[:-1]))
    ends = np.flatnonzero(fits & np.append(changes | ~fits[1:], True))
    back = size - short
    # A window is covered by its m-grams at steps of m, so their names tell its content.
    steps = [*range(0, back, short), back]
    content = (ends - begins).astype(np.uint64)
    for at in (begins, ends):
        for step in steps:
            content = rolling.mix(content * np.uint64(0x9FB21C651E98DF25) + names[at + step])
    text = np.searchsorted(firsts, begins, side="right") - 1
    return rolling.mix(names[anchors[begins]]).view(np.int64), content.view(np.int64), text, begins - firsts[text], ends - begins + 1


def _settle(columns: list[np.ndarray], within: bool) -> pa.RecordBatch:
    """Mark runs that an earlier run of the same batch equals; they get keys of their own and so spread out."""
    anchor, run, ids, start, count = columns
    order = np.lexsort((start, ids, run))
    anchor, run, ids, start, count = (c[order] for c in (anchor, run, ids, start, count))
    leads = np.append(True, run[1:] != run[:-1])[: len(run)]
    first = np.flatnonzero(leads)[np.cumsum(leads) - 1] if len(run) else np.zeros(0, dtype=np.int64)
    repeated = ids > ids[first]
    if within:
        repeated |= (ids == ids[first]) & (start > start[first])
    own = rolling.mix(ids.astype(np.uint64) * np.uint64(31) + start.astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(repeated, own, anchor)), pa.array(np.where(repeated, own, run)), pa.array(ids),
         pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(repeated)],
        names=["anchor", "run", "id", "start", "windows", "repeated"],
    )


def find_runs(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = []
            for begin, texts in rolling.slices(batch.column(1)):
                anchor, run, text, start, count = runs_of(*windows.symbols(texts), windows)
                found.append((anchor, run, ids[begin + text], start, count))
            if found:
                yield _settle([np.concatenate(c) for c in zip(*found)], windows.within)

    return task


def compare_runs(docs: DataFrame, windows: Windows, crowd: int = 0) -> DataFrame:
    """Runs of ``docs`` (id, text) that repeat an earlier run, or share an anchor with a different run.

    Columns: id, start, windows, anchor and repeated; a run that isn't repeated still has to be compared by
    windows. With ``crowd``, the column crowded tells whether more than so many of those share the anchor.
    """
    runs = docs.mapInArrow(find_runs(windows), RUNS).repartition("anchor")
    same = Window.partitionBy("anchor", "run").orderBy("id", "start")
    near = Window.partitionBy("anchor")
    later = F.col("id") > F.col("first.id")
    if windows.within:
        later |= (F.col("id") == F.col("first.id")) & (F.col("start") > F.col("first.start"))
    columns = ["id", "start", "windows", "anchor", "repeated"]
    marked = (
        runs.withColumn("first", F.first(F.struct("id", "start")).over(same))
        .withColumn("repeated", F.col("repeated") | later)
        .withColumn("mixed", F.min("run").over(near) != F.max("run").over(near))
    )
    if crowd:
        marked = marked.withColumn("crowded", ~F.col("repeated") & (F.count_if(~F.col("repeated")).over(near) > crowd))
        columns.append("crowded")
    return marked.filter("repeated or mixed").select(*columns)


def spans_by_document(runs: DataFrame) -> DataFrame:
    """All (start, windows) spans of a document in one row; a document bounds its list."""
    return runs.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def covered(length: int, starts: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``length`` symbols lie in any of the windows of these spans."""
    edges = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + counts + size - 1, length), -1)
    return np.cumsum(edges[:-1]) > 0


def list_fields(column: pa.Array, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Offsets and flat values of a column of lists of structs; a null list counts as empty."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    values = column.flatten()
    return np.append(0, np.cumsum(lengths)), [values.field(n).to_numpy(zero_copy_only=False) for n in names]


def with_spans(docs: DataFrame, spans: DataFrame, id_column: str) -> DataFrame:
    """``docs`` with the column __spans of each document's spans; null where there are none.

    A search joins its documents twice, once to compare spans and once to cut them. Both joins take the same
    columns and rows, so that Spark shuffles the texts once.
    """
    found = spans.withColumnsRenamed({"id": "__id", "spans": "__spans"})
    return docs.join(found, docs[id_column] == found["__id"], "left").drop("__id")


def cut_spans(windows: Windows, names: tuple[str, str, str], schema_names: list[str], text_column: str) -> Callable:
    """Task that cuts the spans in __spans out of each text; ``names`` are the three counts it adds.

    The counts: symbols, removed symbols, and maximal removed runs. The cut text replaces ``text_column``
    (binary for bytes, as a cut may split a character). Around cut words the remaining blanks stay.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in rolling.slices(batch.column(text_column)):
                part = batch.slice(begin, len(texts))
                flat, offsets = rolling.flat_bytes(texts)
                starts, firsts = rolling.word_starts(flat, offsets) if windows.words else (np.arange(len(flat)), offsets)
                lists, (at, count) = list_fields(part.column("__spans"), "start", "windows")
                at = at + np.repeat(firsts[:-1], np.diff(lists))
                gone = covered(len(starts), at, count, windows.size)
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                edges = firsts[:-1][firsts[:-1] < len(gone)]
                heads[edges] = gone[edges]
                drop = gone
                if windows.words:
                    lengths = np.diff(np.append(starts, len(flat)))
                    text_end = np.searchsorted(offsets, starts, side="right")
                    lengths = np.minimum(lengths, offsets[np.minimum(text_end, len(offsets) - 1)] - starts)
                    drop = np.zeros(len(flat) + 1, dtype=np.int64)
                    np.add.at(drop, starts[gone], 1)
                    np.add.at(drop, (starts + lengths)[gone], -1)
                    drop = np.cumsum(drop[:-1]) > 0
                kept_offsets = np.append(0, np.cumsum(~drop))[offsets].astype(np.int64)
                kept = pa.Array.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(kept_offsets.tobytes()), pa.py_buffer(flat[~drop].tobytes())]
                )
                counts = [np.append(0, np.cumsum(x))[firsts[1:]] - np.append(0, np.cumsum(x))[firsts[:-1]] for x in (gone, heads)]
                columns = {n: part.column(n) for n in part.schema.names if n != "__spans"}
                columns[text_column] = kept.cast(pa.string() if windows.words else pa.binary())
                columns |= {n: pa.array(c.astype(np.int64)) for n, c in zip(names, (np.diff(firsts), *counts))}
                yield pa.RecordBatch.from_arrays([columns[n] for n in schema_names], names=schema_names)

    return task


def cut_repeats(docs: DataFrame, spans: DataFrame, windows: Windows, id_column: str, text_column: str, names: tuple[str, str, str]) -> DataFrame:
    """Every row of ``docs`` without the windows in ``spans`` (id, start, windows), with three counts added.

    Counts replace input columns of the same name. A null text becomes an empty one.
    """
    kind = "string" if windows.words else "binary"
    docs = docs.drop(*names)
    fields = [(f.name, kind if f.name == text_column else f.dataType.simpleString()) for f in docs.schema]
    fields += [(n, "bigint") for n in names]
    schema = ", ".join(f"`{n}` {t}" for n, t in fields)
    joined = with_spans(docs, spans_by_document(spans), id_column)
    return joined.mapInArrow(cut_spans(windows, names, [n for n, _ in fields], text_column), schema)
