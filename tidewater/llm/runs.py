"""Stretches in which words repeat with a fixed period, found by online dyadic square catching.

For each power of two L, every completed block of L words is a catcher. An appended word that ends a piece equal
to the block, 2L - 1 to 4L - 2 words after it, shows a square: two copies of one piece side by side. These distances
cover each period once over all L, and any piece of such a length holds a whole block. So each appended word is compared
with two blocks for each L, and only with words before it. Squares of one period that touch merge into a run.

All words of a part of a batch advance together, one L after another; the comparisons are those of single words.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm import rolling
from tidewater.llm.tables import add_text_columns

#: A run holds its period this many times at least, and this many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def agreement(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal the word one period before them."""
    most = len(words) - at if step > 0 else at - period + 1
    size, done = 16, 0
    while done < most:
        size = min(size * 2, most - done)
        low = at + done if step > 0 else at - done - size + 1
        differ = words[low : low + size] != words[low - period : low - period + size]
        if differ.any():
            return done + int(np.argmax(differ[::step]))
        done += size
    return done


class RunCatcher:
    """Runs of ``words``, an array of numbers in which those between two texts occur only once."""

    def __init__(self, words: np.ndarray, least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS):
        self.words = words
        self.repeats = least_repeats
        self.least = least_words
        self.periods: dict[tuple[int, int], int] = {}

    def catch(self, firsts: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, end, period) of all runs, by start and period; ``firsts`` holds where each text starts."""
        names = rolling.mix(self.words.astype(np.uint64) + np.uint64(1))
        appended = np.arange(len(names))
        within = appended - np.repeat(firsts, np.diff(np.append(firsts, len(names))))
        size = 1
        while True:
            # A text too short for a run of the smallest period of this size has none of the later ones either.
            far = within >= (self.repeats - 1) * (2 * size - 1)
            appended, within = appended[far], within[far]
            if not len(appended):
                return sorted(((start, end, period) for (start, end), period in self.periods.items()), key=lambda r: (r[0], r[2]))
            self.merge(size, *self.squares(names, appended[: np.searchsorted(appended, len(names))], size))
            names = rolling.mix(names[:-size]) + names[size:]
            size *= 2

    def squares(self, names: np.ndarray, appended: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and periods at which the blocks of ``size`` words recur often enough for a run."""
        found = []
        newest = (appended - (2 * size - 1)) // size * size
        for block in (newest, newest - size):
            hit = np.flatnonzero((names[appended] == names[block]) & (block >= 0))
            at, period = appended[hit], (appended - block)[hit]
            for back in range(2, self.repeats):
                earlier = at - back * period
                same = (earlier >= 0) & (names[earlier] == names[at])
                at, period = at[same], period[same]
            found.append((at, period))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def merge(self, size: int, at: np.ndarray, period: np.ndarray) -> None:
        """Add the runs that hold the caught squares."""
        new = ~self.known(at - (self.repeats - 1) * period, at + size, period)
        at, period = at[new], period[new]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        # Squares of one period whose pieces touch belong to one run.
        head = np.ones(len(at), dtype=bool)
        head[1:] = (np.diff(at) > size) | (np.diff(period) != 0)
        reached = (0, 0)
        for where, length in zip(at[head].tolist(), period[head].tolist()):
            if length == reached[0] and where < reached[1]:
                continue
            end = where + agreement(self.words, where, length, 1)
            start = where - agreement(self.words, where - 1, length, -1) - length
            reached = (length, end)
            if end - start >= max(self.least, self.repeats * length):
                self.periods[start, end] = min(length, self.periods.get((start, end), length))

    def known(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Which pieces lie in a run whose period divides theirs, and so add none."""
        if not self.periods or not len(start):
            return np.zeros(len(start), dtype=bool)
        runs = np.array(sorted((*span, length) for span, length in self.periods.items()), dtype=np.int64)
        leads = runs[:, 1] == np.maximum.accumulate(runs[:, 1])
        longest = np.maximum.accumulate(np.where(leads, np.arange(len(runs)), 0))
        place = np.searchsorted(runs[:, 0], start, side="right") - 1
        first, last, length = runs[longest[np.maximum(place, 0)]].T
        return (place >= 0) & (last >= end) & (period % length == 0) & (last - first >= period + length)


def runs_of_texts(texts: list[bytes], least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without those that a run repeats, joined by single spaces."""
    split = [text.split() for text in texts]
    # The number of a text ends it; unlike a word it occurs only once.
    flat = [word for number, words in enumerate(split) for word in (*words, number)]
    numbers = dict(zip(dict.fromkeys(flat), count()))
    lengths = np.array([len(words) + 1 for words in split], dtype=np.int64)
    firsts = np.cumsum(lengths) - lengths
    catcher = RunCatcher(np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat)), least_repeats, least_words)
    runs: list[list[dict]] = [[] for _ in texts]
    repeated: dict[int, np.ndarray] = {}
    for start, end, period in catcher.catch(firsts):
        text = int(np.searchsorted(firsts, start, side="right")) - 1
        begin = start - int(firsts[text])
        runs[text].append({"start": begin, "length": end - start, "period": period})
        repeated.setdefault(text, np.zeros(len(split[text]), dtype=bool))[begin + period : begin + end - start] = True
    for text, gone in repeated.items():
        split[text] = [split[text][k] for k in np.flatnonzero(~gone)]
    return runs, [b" ".join(words) for words in split]


def collapse_runs(docs: DataFrame, text_column: str = "text", least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, which replace columns of these names.

    Words are separated by ASCII blanks and numbered from 0. A run is a longest stretch of words with one smallest
    period, which it holds ``least_repeats`` times (2 at least), of ``least_words`` words or more; runs may overlap.
    They are ordered by start, then period. ``collapsed`` holds the words without those that any run has after its first
    period, joined by single spaces. Null and empty texts have no runs and an empty ``collapsed``. Each row is taken by
    itself, so repeated rows and ids change nothing.
    """

    def columns(texts: pa.Array) -> list[pa.Array]:
        runs, collapsed = runs_of_texts(texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), least_repeats, least_words)
        return [pa.array(runs, _RUNS), pa.array(collapsed, pa.large_binary()).cast(pa.large_string()).cast(pa.string())]

    return add_text_columns(docs, text_column, {"runs": RUNS, "collapsed": "string"}, columns)
