"""Byte-pair encoding of whole texts with a public vocabulary file, and decoding of token ids.

The vocabulary is the JSON format of the tokenizers library for BPE with word ends: Unicode composed, lower
case, blanks dropped, words split by a pattern. New words of a batch are encoded together: their symbols lie in
one flat array, and every round finds the lowest-ranked pair of each word by binary search over the sorted pair
keys and merges it in all words at once.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidewater.llm import rolling

WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: Encoded words a task remembers; beyond it starts afresh.
REMEMBERED = 400_000

#: Separators that str.split() counts as blanks, but the property White_Space doesn't have.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACES = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> list[str]:
    """A printable character for each byte: itself where it is one, else the next free one from U+0100 on."""
    own = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class Vocabulary:
    """Symbols and merges of a vocabulary file, as arrays for the merge rounds."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special = special
        self.names = {i: t for t, i in (ids | special).items()}
        pattern = next(p["pattern"]["Regex"] for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(pattern)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], dtype=np.int64)
        self.final = np.array([ids[c + WORD_END] for c in letters], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)

    def _ranks_at(self, symbols: np.ndarray, word: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each place; pairs that don't merge rank last."""
        after = np.minimum(places + 1, len(symbols) - 1)
        pairs = symbols[places] << 32 | symbols[after]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        merges = (self.keys[at] == pairs) & (word[places] == word[after]) & (after > places)
        return np.where(merges, self.ranks[at], len(self.keys))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in one flat array, and how many each word has; words aren't empty."""
        flat = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in words]) - 1
        symbols = self.inner[flat]
        symbols[ends] = self.final[flat[ends]]
        word = np.repeat(np.arange(len(words)), np.diff(np.append(-1, ends)))
        done_symbols, done_words = [], []
        rank = self._ranks_at(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            keep = np.repeat(best < len(self.keys), lengths)
            done_symbols.append(symbols[~keep])
            done_words.append(word[~keep])
            hits = np.flatnonzero((rank == np.repeat(best, lengths)) & keep)
            # In a row of equal symbols pairs overlap; from the left, every other one merges.
            heads = np.append(True, np.diff(hits) != 1)[: len(hits)]
            offset = np.arange(len(hits)) - np.flatnonzero(heads)[np.cumsum(heads) - 1] if len(hits) else hits
            hits = hits[offset % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            # Only pairs with a merged symbol have changed.
            changed = place[hits]
            changed = np.unique(np.concatenate([changed, changed[changed > 0] - 1]))
            rank[changed] = self._ranks_at(symbols, word, changed)
        owners = np.concatenate(done_words)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(owners, minlength=len(words))

    def decode(self, ids: list[int]) -> str:
        """The tokens' own strings, joined by spaces."""
        return " ".join(self.names[i] for i in ids)


class Encoder:
    """Encodes texts word by word and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks without blanks; each falls into words by the vocabulary's pattern."""
        for memory in (self.known, self.words):
            if len(memory) > REMEMBERED:
                memory.clear()
        split, words = self.vocabulary.pattern.findall, self.words
        # Each character for itself: str.lower() would treat a sigma by its place in the word.
        lowered = {c: c.lower() if "Σ" not in c else "".join(map(str.lower, c)) for c in chunks.difference(self.known)}
        new = {w for w in lowered.values() if w.isalpha()}
        parts = {w: split(w) for w in {*lowered.values()} - new if w not in words}
        new.update(w for found in parts.values() for w in found)
        new = [w for w in new if w not in words]
        if new:
            ids, sizes = self.vocabulary.merge([w.encode() for w in new])
            flat, at = ids.astype(np.int32).tobytes(), np.append(0, 4 * np.cumsum(sizes)).tolist()
            words.update({w: flat[a:b] for w, a, b in zip(new, at, at[1:])})
        for whole, found in parts.items():
            words[whole] = b"".join([words[w] for w in found])
        self.known.update({c: words[w] for c, w in lowered.items()})

    def chunks(self, text: str) -> list[str]:
        """Pieces of a text that no token crosses: special tokens, and what lies between blanks."""
        parts = self.vocabulary.special_pattern.split(text) if self.vocabulary.special_pattern and "<" in text else [text]
        found: list[str] = []
        for part in parts:
            if part in self.vocabulary.special:
                found.append(part)
            elif part:
                part = part if part.isascii() else unicodedata.normalize("NFC", part)
                odd = any(c in part for c in _SEPARATORS)
                found += [c for c in _SPACES.split(part) if c] if odd else part.split()
        return found

    def prepare(self, texts: list[str]) -> list[list[str]]:
        """The chunks of each text, all of them known afterwards."""
        # Millions of strings are kept and none is in a cycle; tracing them over and over takes a third of the time.
        tracing = gc.isenabled()
        gc.disable()
        try:
            chunked = [self.chunks(t) for t in texts]
            self._learn({c for chunks in chunked for c in chunks})
        finally:
            if tracing:
                gc.enable()
        self.known |= {t: np.int32(i).tobytes() for t, i in self.vocabulary.special.items()}
        return chunked

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ids_of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, chunks)), dtype=np.int32) for chunks in self.prepare(texts)]


def _with_column(batch: pa.RecordBatch, begin: int, columns: dict[str, pa.Array], names: list[str]) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    own = {n: batch.column(n).slice(begin, rows) for n in batch.schema.names}
    return pa.RecordBatch.from_arrays([(own | columns)[n] for n in names], names=names)


def _added(docs: DataFrame, columns: dict[str, str], task: Callable) -> DataFrame:
    """``docs`` with ``columns`` from a task that maps a list of texts to them; same-named ones are replaced."""
    docs = docs.drop(*columns)
    fields = {f.name: f.dataType.simpleString() for f in docs.schema} | columns
    names = list(fields)
    return docs.mapInArrow(lambda batches: task(batches, names), ", ".join(f"`{n}` {t}" for n, t in fields.items()))


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the array column token_ids of each whole text; null and empty texts have no tokens.

    ``vocabulary`` is the path of the vocabulary file on every machine.
    """

    def task(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(vocabulary))
        for batch in batches:
            for begin, texts in rolling.slices(batch.column(text_column)):
                ids = encoder.encode([t or "" for t in texts.to_pylist()])
                yield _with_column(batch, begin, {"token_ids": pa.array(ids, pa.list_(pa.int32()))}, names)

    return _added(docs, {"token_ids": "array<int>"}, task)


def decode_tokens(docs: DataFrame, vocabulary: str, ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the string column decoded; null ids give an empty string."""

    def task(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(vocabulary)
        for batch in batches:
            decoded = [words.decode(ids or []) for ids in batch.column(ids_column).to_pylist()]
            yield _with_column(batch, 0, {"decoded": pa.array(decoded, pa.string())}, names) if len(batch) else batch

    return _added(docs, {"decoded": "string"}, task)


def digest_tokens(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """``docs`` with n_tokens and the SHA-256 of the ids and of the decoded text, without moving the ids.

    Ids are decimal and joined by spaces. The result equals that of ``encode_texts`` and ``decode_tokens``.
    """

    def task(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(vocabulary))
        numbers: dict[str, str] = {}
        strings: dict[str, str] = {}
        names_of = encoder.vocabulary.names

        def digest(parts: Iterable[str]) -> str:
            return hashlib.sha256("".join(parts)[:-1].encode()).hexdigest()

        for batch in batches:
            for begin, texts in rolling.slices(batch.column(text_column)):
                chunked = encoder.prepare([t or "" for t in texts.to_pylist()])
                if len(numbers) > REMEMBERED:
                    numbers.clear()
                    strings.clear()
                for chunk in {c for chunks in chunked for c in chunks}.difference(numbers):
                    ids = np.frombuffer(encoder.known[chunk], dtype=np.int32).tolist()
                    numbers[chunk] = "".join([f"{i} " for i in ids])
                    strings[chunk] = "".join([names_of[i] + " " for i in ids])
                counts = [sum(map(len, map(encoder.known.__getitem__, chunks))) // 4 for chunks in chunked]
                ids = [digest(map(numbers.__getitem__, chunks)) for chunks in chunked]
                decoded = [digest(map(strings.__getitem__, chunks)) for chunks in chunked]
                yield _with_column(batch, begin, {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids), "decoded_sha256": pa.array(decoded)}, names)

    return _added(docs, {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, task)


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
