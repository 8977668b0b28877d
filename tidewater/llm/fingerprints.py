"""MinHash fingerprints of documents, their likeness, and near duplicates found by bands of them.

A fingerprint holds, for each of many universal hash functions, the smallest hash over the document's word
shingles. The share of equal places estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import rolling, shingles
from tidewater.llm.ranges import range_of_ids

#: Hash functions of a fingerprint, and how many places make a band; two documents with a similarity of 0.8
#: share one of 16 bands of 4 with a chance of 0.9998.
PERMUTATIONS = 64
BAND = 4

_FACTORS = np.random.default_rng(11).integers(1, 2**64, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = np.random.default_rng(13).integers(0, 2**64, PERMUTATIONS, dtype=np.uint64)

COMPARED = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def smallest_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of 16-bit values for each set of shingles; all ones for an empty one."""
    found = np.full((len(offsets) - 1, PERMUTATIONS), 0xFFFF, dtype=np.uint16)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        starts = offsets[filled]
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            permuted = hashes * factor
            permuted += shift
            # The smallest hash is close to zero, so its middle bits tell it from others.
            found[filled, k] = np.minimum.reduceat(permuted, starts) >> np.uint64(16)
    return found


def fingerprints_of(texts: list[str]) -> np.ndarray:
    parts = [smallest_hashes(*shingles.distinct_shingles(part)) for _, part in rolling.slices(pa.array(texts, pa.large_string()), 1 << 18)]
    return np.concatenate(parts) if parts else np.zeros((0, PERMUTATIONS), dtype=np.uint16)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).mean(axis=1)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def packed(texts: pd.Series) -> pd.Series:
    """Compressed texts, which take about 40% of the bytes on their way to the next document."""
    return texts.map(lambda text: zlib.compress(text.encode(), 1))


def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows (range, borrowed, id, text) that are sorted but for their packed texts; those that repeat an id in order of these."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("range", "borrowed", "id", "text"))))
    for _, same in groupby(rows, key=lambda row: row[:3]):
        same = list(same)
        yield from sorted(same, key=lambda row: zlib.decompress(row[3])) if len(same) > 1 else same


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task over rows sorted by range and place: compares each document with the row after it."""
    rows = ((*row[:3], zlib.decompress(row[3]).decode()) for row in in_order(batches))
    part = list(islice(rows, 1))
    while following := list(islice(rows, 500)):
        part = [part[-1], *following]
        own = [k for k, row in enumerate(part[:-1]) if not row[1]]
        prints = fingerprints_of([row[3] for row in part])
        copies = [edited(part[k][3], part[k + 1][3]) for k in own]
        changed = fingerprints_of(copies)
        at = np.array(own, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part[k][2] for k in own], pa.int64()), pa.array([len(part[k][3]) for k in own], pa.int64()),
             pa.array([hashlib.sha256(c.encode()).hexdigest() for c in copies], pa.string()),
             pa.array([prints[k].astype(">u2").tobytes().hex() for k in own], pa.string()),
             pa.array([c.astype(">u2").tobytes().hex() for c in changed], pa.string()),
             pa.array(likeness(prints[at], changed)), pa.array(likeness(prints[at], prints[at + 1]))],
            names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each document and of a copy whose last third comes from the next document.

    The next document is the one with the next smaller id; after the last comes the first. near_edited and
    near_next are the likeness of the document's fingerprint to those of the copy and of the next document. Null
    texts count as empty. Rows without an id are left out; rows that repeat an id are in order of their texts.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).filter("id is not null")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = range_of_ids(texts, "id", ranges)
    heads = texts.select("id", place.alias("range")).groupBy("range").agg(F.max("id").alias("id")).orderBy("range").collect()
    # The last document of a range is followed by the first of the range below, which is lent to it. There is one such row for each range.
    lent = [(head, above) for (_, head), (above, _) in zip(heads, heads[1:] + heads[:1])]
    lent = F.broadcast(docs.sparkSession.createDataFrame(lent, "id long, lent int"))
    wanted = F.array(F.struct(F.col("range"), F.lit(False).alias("borrowed")), F.when(F.col("lent").isNotNull(), F.struct(F.col("lent").alias("range"), F.lit(True).alias("borrowed"))))
    placed = texts.select("id", F.pandas_udf(packed, "binary")("text").alias("text"), place.alias("range")).join(lent, "id", "left").select("id", "text", F.explode(F.array_compact(wanted)).alias("to"))
    return (
        placed.select("to.range", "to.borrowed", "id", "text").repartition("range")
        .sortWithinPartitions("range", "borrowed", F.desc("id")).mapInArrow(compare_neighbours, COMPARED)
    )


def band_parts(ids: pa.Array, hashes: np.ndarray, offsets: np.ndarray) -> tuple:
    """A row for each set and band of its fingerprint."""
    sets, first = np.unique(shingles.set_hashes(hashes, offsets), return_index=True)
    filled = np.diff(offsets)[first] > 0
    sets, first = sets[filled], first[filled]
    bands = smallest_hashes(hashes, offsets)[first].reshape(len(first), -1, BAND).copy().view(np.uint64).reshape(len(first), -1)
    parts = rolling.mix(bands + rolling.mix(np.arange(bands.shape[1], dtype=np.uint64) + np.uint64(1)))
    return ["part", "set", "size"], parts.ravel().view(np.int64), np.repeat(sets, bands.shape[1]), np.repeat(np.diff(offsets)[first], bands.shape[1])


def group_by_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of groups of documents whose fingerprints share a band and that are verified.

    A pair of 0.8 similarity is missed with a chance of 0.0002. Null and empty texts are alone; rows without an id
    are left out.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    kinds = [pa.int64(), pa.int64(), pa.int32()]
    return shingles.group_by_parts(texts, texts.mapInArrow(shingles.over_texts(kinds, band_parts), shingles.PARTS))
