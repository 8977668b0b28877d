"""Groups of similar rows: k-means whose restarts run on a small summary of the rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of small clusters that stand for all rows while good starting points are sought.
SUMMARY = 200
STARTS = 50
#: Passes over all rows end when one lowers the total squared distance by less than this share.
LEAST_GAIN = 1e-3
MOST_PASSES = 20


def nearest(columns: list[str], centres: np.ndarray) -> Column:
    """Struct of the squared distance to the nearest centre and its number."""
    distance = lambda centre: sum((F.col(c) - float(x)) * (F.col(c) - float(x)) for c, x in zip(columns, centre))
    options = [F.struct(distance(centre).alias("distance"), F.lit(k).alias("group")) for k, centre in enumerate(centres)]
    return F.array_min(F.array(*options))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def summary_centres(points: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """The best centres for weighted ``points`` from many random starts that favour points far apart."""
    random = np.random.default_rng(1)
    best, least = points[:groups], np.inf
    for _ in range(STARTS):
        centres = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < groups:
            far = weights * squared_distances(points, centres).min(axis=1)
            centres = np.vstack([centres, points[random.choice(len(points), p=far / far.sum())]])
        total = np.inf
        while True:
            distances = squared_distances(points, centres)
            group, cost = distances.argmin(axis=1), float(weights @ distances.min(axis=1))
            if cost >= total * (1 - 1e-6):
                break
            total = cost
            for k in np.unique(group):
                centres[k] = np.average(points[group == k], axis=0, weights=weights[group == k])
        if total < least:
            best, least = centres, total
    return best


def summarise(rows: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and number of rows of each of at most ``SUMMARY`` small clusters."""
    vectors = VectorAssembler(inputCols=columns, outputCol="__vector").transform(rows.select(*columns))
    model = KMeans(k=SUMMARY, maxIter=2, seed=1, featuresCol="__vector", predictionCol="__small").fit(vectors)
    small = model.transform(vectors).groupBy("__small").agg(F.count("*"), *(F.avg(c) for c in columns)).collect()
    found = np.array(sorted(tuple(r)[1:] for r in small), dtype=np.float64)
    return found[:, 1:], found[:, 0]


def group_centres(rows: DataFrame, columns: list[str], groups: int) -> np.ndarray:
    """Centres of at most ``groups`` groups of rows that keep the squared distances to them small.

    ``rows`` are read several times, so they should be a written table; ``columns`` are doubles without nulls. Up to
    ``groups`` distinct rows are their own centres.
    """
    distinct = rows.select(*columns).distinct().limit(groups + 1).collect()
    if len(distinct) <= groups:
        return np.array(sorted(map(tuple, distinct)), dtype=np.float64).reshape(len(distinct), len(columns))
    points, weights = summarise(rows, columns)
    if len(points) <= groups:
        raise ValueError(f"{len(points)} clusters can't stand for rows that need {groups} groups")
    centres, total = summary_centres(points, weights, groups), np.inf
    for _ in range(MOST_PASSES):
        placed = rows.select(nearest(columns, centres).alias("near"), *columns)
        found = placed.groupBy("near.group").agg(F.sum("near.distance").alias("cost"), *(F.avg(c).alias(c) for c in columns)).collect()
        cost = sum(r.cost for r in found)
        if cost >= total * (1 - LEAST_GAIN):
            break
        total = cost
        for r in found:
            centres[r.group] = [r[c] for c in columns]
    return centres
