"""Removal of repeated passages: words that lie in a long word sequence already seen earlier in the corpus.

Whole passages that repeat are settled by content (``repeats``). Where passages only partly agree, the earlier
ones form small reference shards, one for each anchor they share; a suffix automaton over a shard's words gives,
for each later passage streamed through it, the longest match that ends at each word. Matches of the threshold
or more are repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import repeats, rolling

#: Passages at one anchor beyond which each of their windows gets a shard of its own.
CROWD = 256

PIECES = "shard long, id long, start int, windows int, words binary"
SPANS = "id long, start int, windows int"


class SuffixAutomaton:
    """All substrings of the sequences added so far, as a minimal automaton with suffix links."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        return len(self.length) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The target of ``state`` over ``symbol`` whose longest string is one longer than that of ``state``."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, symbol)
        return new

    def match_lengths(self, sequence: list[int]) -> list[int]:
        """For each symbol, the length of the longest known substring that ends there."""
        state = length = 0
        lengths = []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                length += 1
            lengths.append(length)
        return lengths


def pieces_of(windows: repeats.Windows, id_column: str, text_column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that gives the words of every span still to be compared, and passes settled spans on without words.

    Spans at crowded anchors fall into single windows, each with its content as its shard.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("__spans").is_valid())
            ids = batch.column(id_column).cast(pa.int64()).to_numpy(zero_copy_only=False)
            for begin, texts in rolling.slices(batch.column(text_column)):
                words, firsts = rolling.words_of(texts)
                names = rolling.mix(rolling.grams(words, windows.size)).view(np.int64)
                spans = batch.column("__spans").slice(begin, len(texts))
                lists, (start, count, anchor, crowded, settled) = repeats.list_fields(
                    spans, "start", "windows", "anchor", "crowded", "repeated"
                )
                text = np.repeat(np.arange(len(texts)), np.diff(lists))
                single = np.flatnonzero(crowded.astype(bool))
                each = np.repeat(single, count[single])
                step = np.arange(len(each)) - np.repeat(np.cumsum(count[single]) - count[single], count[single])
                whole = np.flatnonzero(~crowded.astype(bool))
                rows = np.concatenate([whole, each])
                at = start[rows] + np.concatenate([np.zeros(len(whole), dtype=np.int64), step])
                size = np.concatenate([count[whole], np.ones(len(each), dtype=np.int64)])
                begins = firsts[text[rows]] + at
                shard = np.concatenate([anchor[whole], names[begins[len(whole) :]]])
                content = [
                    None if done else words[b : b + n + windows.size - 1].tobytes()
                    for b, n, done in zip(begins.tolist(), size.tolist(), settled[rows].tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(ids[begin + text[rows]]), pa.array(at.astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(content, pa.binary())],
                    names=["shard", "id", "start", "windows", "words"],
                )

    return task


def match_shards(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task over pieces sorted by shard and place: spans of windows that an earlier piece of the shard holds."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, waiting = None, SuffixAutomaton(), None
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for key, doc, start, count, content in zip(*(c.to_pylist() for c in batch.columns)):
                if content is None:
                    found.append((doc, start, count))
                    continue
                sequence = np.frombuffer(content, dtype=np.uint64).tolist()
                if key != shard:
                    shard, automaton, waiting = key, SuffixAutomaton(), sequence
                    continue
                if waiting is not None:
                    automaton.add(waiting)
                matches = [n >= least for n in automaton.match_lengths(sequence)[least - 1 :]]
                found += [(doc, start + k, 1) for k, known in enumerate(matches) if known]
                waiting = None if all(matches) else sequence
            columns = zip(*found) if found else ([], [], [])
            kinds = (pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["id", "start", "windows"])

    return task


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 20) -> DataFrame:
    """Spans (id, start, windows) of windows of ``words`` words whose sequence also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document. Documents without an id or
    text take no part. Rows that repeat an id count as the same document.
    """
    windows = repeats.Windows(size=words, anchor=max(1, words * 2 // 5), words=True, within=True)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null and text is not null")
    runs = repeats.compare_runs(texts, windows, CROWD)
    spans = runs.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "anchor", "crowded", "repeated")).alias("spans"))
    pieces = repeats.with_spans(docs, spans, id_column).mapInArrow(pieces_of(windows, id_column, text_column), PIECES)
    return (
        pieces.repartition("shard").sortWithinPartitions("shard", "id", "start").mapInArrow(match_shards(words), SPANS)
    )


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of the text; adds n_words, n_removed and n_cuts.

    A word goes if any window of ``words`` words around it also starts earlier in the corpus, judged on the
    input. All rows and columns stay; a null text becomes empty; the added counts replace columns of the same
    name. An empty table gives an empty one.
    """
    windows = repeats.Windows(size=words, anchor=max(1, words * 2 // 5), words=True, within=True)
    spans = repeated_passages(docs, id_column, text_column, words)
    return repeats.cut_repeats(docs, spans, windows, id_column, text_column, ("n_words", "n_removed", "n_cuts"))
