"""Language identification by prediction by partial matching over bytes.

For each language, a context tree of depth two holds how often each symbol followed each context. A symbol's code
length comes from the longest context that knows it; each shorter context costs an escape. With the counts
frozen, code lengths are a table, and a text's exact code length under each language is a sum of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import rolling

UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Symbol of each byte: a letter without case, one for all digits, one for all else in ASCII, other bytes as they are."""
    table = np.zeros(256, dtype=np.int32)
    letters = np.arange(26)
    table[ord("a") + letters] = table[ord("A") + letters] = 2 + letters
    table[ord("0") : ord("9") + 1] = 1
    table[128:] = 28 + np.arange(128)
    return table


SYMBOL = _symbols()
SYMBOLS = int(SYMBOL.max()) + 1


def contexts(flat: np.ndarray) -> np.ndarray:
    """Number of each byte's symbol together with the two before it, from the third byte on."""
    symbols = SYMBOL[flat]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def inner(offsets: np.ndarray, size: int) -> np.ndarray:
    """Offsets of each text's contexts, which a text of under three bytes doesn't have."""
    return np.minimum(np.stack([offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1])]), size)


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that counts contexts by language; one sparse result a task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        for number, language in enumerate(languages.dictionary.to_pylist()):
            texts = batch.column("text").filter(pa.array(languages.indices.to_numpy() == number))
            total = counts.setdefault(language, np.zeros(SYMBOLS**3, dtype=np.int64))
            for _, part in rolling.slices(texts):
                flat, offsets = rolling.flat_bytes(part)
                if len(flat) > 2:
                    found = contexts(flat)
                    edges = offsets[1:-1]
                    inside = np.ones(len(found), dtype=bool)
                    for back in (1, 2):
                        inside[edges[(edges >= back) & (edges - back < len(found))] - back] = False
                    total += np.bincount(found[inside], minlength=len(total))
    for language, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["lang", "context", "number"])


def learn_languages(labelled: DataFrame) -> pd.DataFrame:
    """Counts (lang, context, number) over all of ``labelled`` (text, lang).

    There are at most SYMBOLS ** 3 contexts for each language, whatever the size of the corpus.
    """
    known = labelled.filter("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(count_contexts, "lang string, context int, number long").groupBy("lang", "context").agg(F.sum("number").alias("number")).orderBy("lang", "context").toArrow().to_pandas()


def code_lengths(context: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Bits for each symbol in each context, from one language's counts."""
    counts = np.bincount(context, weights=number, minlength=SYMBOLS**3).reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for level in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total, kinds = level.sum(axis=-1, keepdims=True), (level > 0).sum(axis=-1, keepdims=True)
        shorter = np.broadcast_to(chance, level.shape)
        whole = np.maximum(total + kinds, 1)
        chance = np.where(total == 0, shorter, np.where(level > 0, level / whole, kinds / whole * shorter))
    return -np.log2(chance).astype(np.float32).ravel()


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, counts: pd.DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, which replace columns of the same name.

    The language with the shortest code wins, the first by name on a tie. The score is its share of the
    likelihood for each square root of the text's length, from 0 to 1. Texts without a letter, null texts, and all
    texts if nothing was learned, are UNKNOWN with score 0.
    """
    languages = sorted(counts["lang"].unique())
    model = docs.sparkSession.sparkContext.broadcast(
        [tuple(counts.loc[counts["lang"] == x, c].to_numpy() for c in ("context", "number")) for x in languages]
    )

    def task(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
        tables = [code_lengths(*c) for c in model.value]
        for batch in batches:
            for begin, texts in rolling.slices(batch.column(text_column)):
                part = batch.slice(begin, len(texts))
                flat, offsets = rolling.flat_bytes(texts)
                bits = np.zeros((len(tables), len(texts)))
                if len(flat) > 2:
                    found = contexts(flat)
                    first, last = inner(offsets, len(found))
                    for row, table in zip(bits, tables):
                        sums = np.append(0, np.cumsum(table[found], dtype=np.float64))
                        row[:] = sums[last] - sums[first]
                lettered = part.column("__lettered").to_numpy(zero_copy_only=False).astype(bool) & bool(tables)
                best = bits.argmin(axis=0) if tables else np.zeros(len(texts), dtype=np.int64)
                excess = (bits - bits.min(axis=0)) / np.sqrt(np.maximum(np.diff(offsets), 1)) if tables else bits
                score = np.where(lettered, 1 / np.maximum(np.exp2(-excess).sum(axis=0), 1), 0.0)
                predicted = [languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist())]
                columns = {n: part.column(n) for n in part.schema.names} | {"lang_pred": pa.array(predicted, pa.string()), "score": pa.array(score)}
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    docs = docs.drop("lang_pred", "score")
    fields = {f.name: f.dataType.simpleString() for f in docs.schema} | {"lang_pred": "string", "score": "double"}
    schema, names = ", ".join(f"`{n}` {t}" for n, t in fields.items()), list(fields)
    return docs.withColumn("__lettered", has_letter(F.col(text_column))).mapInArrow(lambda batches: task(batches, names), schema)
