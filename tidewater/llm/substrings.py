"""Removal of repeated byte strings by distributed prefix doubling.

Names of ever longer strings are made from pairs of names at an offset, as in suffix-array construction by
doubling: equal names mean equal strings. Names are sorted with the documents they come from, and what is unique is
dropped before they grow to the threshold, so only places that repeat so far reach the next sort:

1. runs of windows around shared anchors of two fifths of the length (``repeats``); runs that an earlier one equals
   as a whole are settled here. These are most of the names, so they travel packed, many to a row;
2. what is left of runs with the same anchor, as bytes, dealt by names of seven tenths of the length and compared
   there window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import repeats, rolling

#: Parts that anchors are dealt into, by their highest bits.
PART_BITS = 12
#: Bits of a run's name, which is only compared with those of the same anchor.
RUN_BITS = 48

PACKED = "part int, first long, steps binary, anchors binary, runs binary"
FOUND = "id long, name long"
PIECES = "name long, id long, start int, windows int, bytes binary"
SPANS = "id long, start int, windows int"

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def changes(*keys: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in any of the keys; the first one does."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def run_names(content: np.ndarray) -> np.ndarray:
    return content.view(np.uint64) >> np.uint64(64 - RUN_BITS)


def pack_runs(windows: repeats.Windows) -> Task:
    """Task that gives the names of the runs of a batch (id, text), in one row for each part of the anchors.

    A row is sorted by id and holds the first id and the steps to the next ones, in as few bytes as they need.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = []
            for begin, texts in rolling.slices(batch.column(1)):
                anchor, run, text, _, _ = repeats.runs_of(*windows.symbols(texts), windows)
                found.append((anchor.view(np.uint64), run_names(run), ids[begin + text]))
            if not found:
                continue
            anchor, run, ids = (np.concatenate(c) for c in zip(*found))
            part = (anchor >> np.uint64(64 - PART_BITS)).astype(np.int32)
            order = np.lexsort((run, ids, part))
            part, anchor, run, ids = (c[order] for c in (part, anchor, run, ids))
            new = changes(part, ids, run, anchor)
            part, anchor, run, ids = part[new], anchor[new].astype(np.uint32), run[new], ids[new]
            short = run.view(np.uint16).reshape(-1, 4)[:, : RUN_BITS // 16]
            begins = np.flatnonzero(changes(part))
            rows = []
            for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(part)]):
                steps = np.diff(ids[a:b].view(np.uint64), prepend=ids[a : a + 1].view(np.uint64))
                rows.append((steps.astype(np.min_scalar_type(steps.max())).tobytes(), anchor[a:b].tobytes(), short[a:b].tobytes()))
            packed = [pa.array(c, pa.binary()) for c in zip(*rows)] or [pa.array([], pa.binary())] * 3
            yield pa.RecordBatch.from_arrays([pa.array(part[begins]), pa.array(ids[begins]), *packed], names=["part", "first", "steps", "anchors", "runs"])

    return task


def shared_runs(batch: pa.Table) -> pa.RecordBatch:
    """Runs (id, name) of whole parts that repeat an earlier run, or share an anchor with a different run elsewhere.

    The lowest bit of the name tells whether the run is repeated.
    """
    anchors, runs = (rolling.flat_bytes(batch.column(c).combine_chunks())[0] for c in ("anchors", "runs"))
    anchor = np.frombuffer(anchors.tobytes(), dtype=np.uint32)
    run = np.zeros((len(anchor), 4), dtype=np.uint16)
    run[:, : RUN_BITS // 16] = np.frombuffer(runs.tobytes(), dtype=np.uint16).reshape(len(anchor), -1)
    run = run.view(np.uint64).ravel()
    counts = np.array([len(a) // 4 for a in batch.column("anchors").to_pylist()], dtype=np.int64)
    ids = [
        np.cumsum(np.frombuffer(steps, dtype=f"u{len(steps) // n}"), dtype=np.uint64).view(np.int64) + first
        for steps, first, n in zip(batch.column("steps").to_pylist(), batch.column("first").to_pylist(), counts.tolist())
    ]
    ids = np.concatenate(ids) if ids else np.zeros(0, dtype=np.int64)
    anchor = anchor | (np.repeat(batch.column("part").to_numpy().astype(np.uint64), counts) << np.uint64(32))
    order = np.lexsort((ids, run, anchor))
    anchor, run, ids = anchor[order], run[order], ids[order]
    leads, heads = changes(anchor, run), np.flatnonzero(changes(anchor))
    repeated = ids > ids[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    if len(ids):
        mixed = (np.add.reduceat(leads.astype(np.int64), heads) > 1) & (np.minimum.reduceat(ids, heads) < np.maximum.reduceat(ids, heads))
        wanted = repeated | np.repeat(mixed, np.diff(np.append(heads, len(ids))))
        ids, run, repeated = ids[wanted], run[wanted], repeated[wanted]
    names = (run << np.uint64(1)) | repeated.astype(np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(names.view(np.int64))], names=["id", "name"])


def compare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task over packed runs sorted by part: ``shared_runs`` of each part as a whole."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column("part").to_numpy()
        last = int(np.searchsorted(parts, parts[-1]))
        if waiting and (last or waiting[-1].column("part")[0].as_py() != parts[0]):
            yield shared_runs(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        elif last:
            yield shared_runs(pa.Table.from_batches([batch.slice(0, last)]))
        waiting.append(batch.slice(last))
    if waiting:
        yield shared_runs(pa.Table.from_batches(waiting))


def joined_spans(owner: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans, sorted by owner and start, with those that follow each other without a gap made one."""
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + count[:-1])
    heads = np.flatnonzero(new)
    return owner[heads], start[heads], np.add.reduceat(count, heads) if len(heads) else count


def pieces_of(windows: repeats.Windows, id_column: str, text_column: str) -> Task:
    """Task that gives the bytes of the runs still to be compared, and the spans of repeated runs without bytes.

    A run falls into the windows that reach far enough to the right of the anchor and those that reach to its left;
    all windows of such a piece share a longer string, which names it.
    """
    size, reach = windows.size, (windows.size - windows.anchor) // 2

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("__spans").is_valid())
            ids = batch.column(id_column).cast(pa.int64()).to_numpy(zero_copy_only=False)
            for begin, texts in rolling.slices(batch.column(text_column)):
                flat, firsts = rolling.flat_bytes(texts)
                symbols = rolling.byte_symbols(flat)
                _, run, text, start, count = repeats.runs_of(symbols, firsts, windows)
                lists = batch.column("__spans").slice(begin, len(texts))
                names = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                # Texts with runs have a minimum length, so their numbers in a slice fit beside the names.
                filled, place = np.unique(text, return_inverse=True)
                owner = np.repeat(np.arange(len(texts)), np.asarray(lists.value_lengths()))
                known = np.isin(owner, filled)
                marks = np.sort((np.searchsorted(filled, owner[known]).astype(np.uint64) << np.uint64(RUN_BITS + 1)) | names[known])
                own = (place.astype(np.uint64) << np.uint64(RUN_BITS + 1)) | (run_names(run) << np.uint64(1))
                repeated = np.isin(own | np.uint64(1), marks)
                of, settled, length = joined_spans(text[repeated], start[repeated], count[repeated])
                open_ = np.isin(own, marks) & ~repeated
                text, start, count = text[open_], start[open_], count[open_]
                at = firsts[text] + start
                anchors = rolling.leftmost_minima(rolling.grams(symbols, windows.anchor), size - windows.anchor + 1)[at]
                left = np.clip(anchors - reach - at, 0, count)
                longer = rolling.grams(symbols, windows.anchor + reach)
                columns = []
                for skip, many, name_at, salt in ((0 * left, left, anchors - reach, 1), (left, count - left, anchors, 2)):
                    some = many > 0
                    name = rolling.mix(longer[name_at[some]] + np.uint64(salt)).view(np.int64)
                    columns.append((name, text[some], start[some] + skip[some], many[some], at[some] + skip[some]))
                name, text, start, count, at = (np.concatenate(c) for c in zip(*columns))
                data = flat.tobytes()
                content = [data[a : a + n + size - 1] for a, n in zip(at.tolist(), count.tolist())]
                own_keys = rolling.mix(ids[begin + of].astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(name, own_keys)), pa.array(ids[begin + np.append(text, of)]),
                     pa.array(np.append(start, settled).astype(np.int32)), pa.array(np.append(count, length).astype(np.int32)),
                     pa.array(content + [None] * len(of), pa.binary())],
                    names=["name", "id", "start", "windows", "bytes"],
                )

    return task


def compare_pieces(size: int) -> Task:
    """Task over pieces sorted by name and id: spans of windows that also start in a document with a smaller id."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Windows seen so far of the piece's name that the last batch ended with, and the smallest id of each.
        last, known, known_ids = None, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            settled = batch.filter(batch.column("bytes").is_null()).select(["id", "start", "windows"])
            if settled.num_rows:
                yield settled
            batch = batch.filter(batch.column("bytes").is_valid())
            if not batch.num_rows:
                continue
            keys, ids, start, count = (batch.column(c).to_numpy() for c in ("name", "id", "start", "windows"))
            flat, firsts = rolling.flat_bytes(batch.column("bytes"))
            names = rolling.mix(rolling.grams(rolling.byte_symbols(flat), size))[rolling.inside(firsts, size)]
            row = np.repeat(np.arange(len(ids)), count)
            # Equal windows have pieces of one name, so the first one has the smallest id.
            distinct, first, which = np.unique(names, return_index=True, return_inverse=True)
            least = ids[row[first]]
            if len(known) and keys[0] == last:
                at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
                least = np.where(known[at] == distinct, known_ids[at], least)
            repeated = ids[row] > least[which]
            at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            of, begins, length = joined_spans(row[repeated], at[repeated], np.ones(int(repeated.sum()), dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[of]), pa.array(begins.astype(np.int32)), pa.array(length.astype(np.int32))], names=["id", "start", "windows"]
            )
            ending = keys[row[first]] == keys[-1]
            if keys[0] == last == keys[-1]:
                distinct, least = np.append(known, distinct[ending]), np.append(known_ids, least[ending])
                known, first = np.unique(distinct, return_index=True)
                known_ids = least[first]
            else:
                known, known_ids = distinct[ending], least[ending]
            last = keys[-1]

    return task


def repeated_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 50) -> DataFrame:
    """Spans (id, start, windows) of ``size``-byte strings that also start in a document with a smaller id.

    Documents without an id or text take no part. Rows that repeat an id count as the same document.
    """
    windows = repeats.Windows(size=size, anchor=max(1, size * 2 // 5), words=False, within=False)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null and text is not null")
    packed = texts.mapInArrow(pack_runs(windows), PACKED).repartition("part").sortWithinPartitions("part")
    found = packed.mapInArrow(compare_parts, FOUND).groupBy("id").agg(F.collect_list("name").alias("spans"))
    pieces = repeats.with_spans(docs, found, id_column).mapInArrow(pieces_of(windows, id_column, text_column), PIECES)
    return pieces.repartition("name").sortWithinPartitions("name", "id").mapInArrow(compare_pieces(size), SPANS)


def drop_repeated_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 50) -> DataFrame:
    """``docs`` with repeated byte strings cut out; the text becomes binary; adds n_bytes, n_removed and n_spans.

    A byte goes if any ``size``-byte string around it also starts in a document with a smaller id, judged on the
    input. All rows and columns stay; a null text becomes empty; the added counts replace columns of the same
    name. An empty table gives an empty one.
    """
    windows = repeats.Windows(size=size, anchor=max(1, size * 2 // 5), words=False, within=False)
    spans = repeated_substrings(docs, id_column, text_column, size)
    return repeats.cut_repeats(docs, spans, windows, id_column, text_column, ("n_bytes", "n_removed", "n_spans"))
