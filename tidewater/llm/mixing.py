"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. The documents of a source are taken at rates as close to one as
possible, in the sense of relative entropy, that together meet the target; those rates are exponential in the
document's size. The tilt solves a convex dual by Newton's method, for all sources side by side, on counts of
documents by size instead of the documents. Rates become whole copies, and what rounding leaves over in one
size goes to the next, so a source misses its target by less than a document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import written

#: Weights of the sources in order of their names, over and over; names sort by code point, null last.
WEIGHTS = (5, 2, 1)
#: The mix has this share of all words, and takes no document or source more often than MOST_COPIES.
PERCENT = 150
MOST_COPIES = 2
#: Documents of one source and size are dealt into so many slots, so that none of them has to sort them all.
SLOTS = 64


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size), one row for each source.

    A target stops at MOST_COPIES times the source's size; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(order) - 1) % len(WEIGHTS))
    weighted = written(sizes.select("source", "source_size", weight.alias("weight"), (MOST_COPIES * F.col("source_size")).alias("most")), "sources")
    wanted = (weighted.agg(F.sum("source_size")).first()[0] or 0) * PERCENT / 100
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= level * F.col("weight")
        count, taken, weights = weighted.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        if count == capped or not weights:
            break
        level, capped = (wanted - taken) / weights, count
    target = F.least(F.col("most").cast("double"), level * F.col("weight")) if capped >= 0 else F.lit(0.0)
    return weighted.select("source", "source_size", target.alias("target"))


def balanced_rates(size: np.ndarray, documents: np.ndarray, target: float) -> np.ndarray:
    """Rate of each size, min(MOST_COPIES, exp(tilt * size)), with which the documents have ``target`` words."""
    total = float(size @ documents)
    if target >= MOST_COPIES * total:
        return np.full(len(size), float(MOST_COPIES))
    scaled, words = size * documents.sum() / total, size * documents
    low, high, tilt, cap = -1.0, 1.0, 0.0, math.log(MOST_COPIES)
    taken = lambda t: float(words @ np.exp(np.minimum(cap, t * scaled)))
    while taken(low) > target:
        low *= 2
    while taken(high) < target:
        high *= 2
    for _ in range(200):
        rates = np.exp(np.minimum(cap, tilt * scaled))
        excess = float(words @ rates) - target
        if abs(excess) <= 1e-9 * total:
            break
        low, high = (low, tilt) if excess > 0 else (tilt, high)
        slope = float((words * scaled) @ np.where(tilt * scaled < cap, rates, 0))
        step = tilt - excess / slope if slope else low
        tilt = step if low < step < high else (low + high) / 2
    return np.exp(np.minimum(cap, tilt * scaled))


def copies_by_size(group: pd.DataFrame) -> pd.DataFrame:
    """Number of copies to take of all documents of each size and slot of one source."""
    group = group.sort_values(["size", "slot"], ascending=[False, True])
    size, documents = group["size"].to_numpy(dtype=np.float64), group["documents"].to_numpy()
    rates = balanced_rates(size, documents, group["target"].iloc[0]) if size.any() else np.ones(len(size))
    copies, left = [], 0.0
    for words, number, rate in zip(size.tolist(), documents.tolist(), rates.tolist()):
        wanted = number * rate + (left / words if words else 0)
        taken = min(MOST_COPIES * number, max(0, math.floor(wanted + 0.5)))
        left = (wanted - taken) * words if words else left
        copies.append(taken)
    return group[["source", "size", "slot"]].assign(copies=np.array(copies, dtype=np.int64), of=documents)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """(id, size, source_size, target, copies) of each document: how often the mix takes it.

    Null texts have size 0, null sources are one source. The same documents give the same copies. Rows that
    repeat an id are taken each for itself. Documents without words are taken once and add nothing.
    """
    slot = F.pmod(F.xxhash64(id_column), F.lit(SLOTS)).cast("int")
    sized = written(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), slot.alias("slot")), "sizes")
    counts = sized.groupBy("source", "size", "slot").agg(F.count("*").alias("documents"))
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    of_source = counts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    plan = of_source.select("source", "size", "slot", "documents", "target").groupBy("source").applyInPandas(
        copies_by_size, "source string, size long, slot int, copies long, of long"
    )
    plan = plan.withColumnsRenamed({"source": "name", "size": "of_size", "slot": "of_slot"})
    same = F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("of_size")) & (F.col("slot") == F.col("of_slot"))
    place = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    each = F.floor(F.col("copies") / F.col("of")) + (place <= F.col("copies") % F.col("of")).cast("long")
    taken = sized.join(plan, same).select("id", "source", "size", each.alias("copies"))
    return taken.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "size", "source_size", "target", "copies"
    )
