"""Vectorised hashing of words, bytes and their n-grams over whole Arrow batches of text.

All texts of a batch lie in one flat array; per-text results are found by offsets. Hashes are 64-bit and
depend on content alone, so equal word or byte sequences get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Blank characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"

_BYTE = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_WORD_BYTE = _BYTE.copy()
_WORD_BYTE[list(BLANKS)] = 0
_FOLDED = _WORD_BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _WORD_BYTE[ord("a") : ord("z") + 1]
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[list(BLANKS)] = True
#: Odd random multipliers, one for each offset at which names are joined.
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more offset at the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts in ``flat``, and the number of the first word of each text."""
    solid = ~_IS_BLANK[flat]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(flat)]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def hash_words(flat: np.ndarray, starts: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of each word; ``fold_case`` treats A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    powers, inverses = _power_tables(len(flat))
    weighted = (_FOLDED if fold_case else _WORD_BYTE)[flat]
    weighted *= powers[: len(flat)]
    return mix(np.add.reduceat(weighted, starts) * inverses[starts])


def words_of(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in one array, and the offset of each text's first word."""
    flat, offsets = flat_bytes(texts)
    starts, firsts = word_starts(flat, offsets)
    return hash_words(flat, starts, fold_case), firsts


def grams(symbols: np.ndarray, n: int, start_size: int = 1) -> np.ndarray:
    """Hash of the ``n`` symbols from each position on; the last n - 1 positions have none.

    Built by doubling: the name of a long piece comes from the names of two shorter ones at an offset.
    ``symbols`` may already hold names of ``start_size`` symbols each.
    """
    names, size = symbols, start_size
    while size < n:
        step = min(size, n - size)
        if len(names) <= step:
            return np.zeros(0, dtype=np.uint64)
        names = names[:-step] * _MULTIPLIERS[step & 63] + names[step:]
        size += step
    return names


def byte_symbols(flat: np.ndarray) -> np.ndarray:
    return _BYTE[flat]


def inside(firsts: np.ndarray, n: int) -> np.ndarray:
    """Which positions start an n-gram that ends within its own text."""
    total = int(firsts[-1])
    fits = np.ones(max(total - n + 1, 0), dtype=bool)
    for back in range(1, n):
        cut = firsts[1:-1] - back
        fits[cut[(cut >= 0) & (cut < len(fits))]] = False
    return fits


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of ``width`` values from each position on; the leftmost on a tie."""
    if len(values) < width:
        return np.zeros(0, dtype=np.int64)
    keyed = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        keyed = np.minimum(keyed[: len(keyed) - step], keyed[step:])
        size += step
    return (keyed & np.uint64(0xFFFFFFFF)).astype(np.int64)


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` of about ``most_bytes`` each, with the row at which each part begins.

    Texts stay whole, so a longer text makes a longer part.
    """
    _, offsets = flat_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most_bytes, side="right")) - 1)
        yield begin, texts.slice(begin, end - begin)
        begin = end
