from __future__ import annotations

from collections import Counter

from tidewater.operators.replicate import replicate
from tidewater.operators.surrogate import assign_ids, extend_dimension


def test_replicate_counts_exactly(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 2500), ("d", 1_000_001)], "k string, n bigint")
    got = Counter(r["k"] for r in replicate(df, "n").collect())
    assert got == Counter({"a": 1, "c": 2500, "d": 1_000_001})


def test_extend_dimension_keeps_ids_and_adds_unique_ones(spark):
    first = assign_ids(spark.createDataFrame([("x",), ("y",), ("x",)], "name string"), "name")
    ids = {r["name"]: r["id"] for r in first.collect()}
    assert len(ids) == 2 and len(set(ids.values())) == 2
    extended = extend_dimension(first, spark.createDataFrame([("y",), ("z",), (None,)], "name string"))
    rows = {r["name"]: r["id"] for r in extended.collect()}
    assert rows["x"] == ids["x"] and rows["y"] == ids["y"]
    assert set(rows) == {"x", "y", "z"} and len(set(rows.values())) == 3
    again = {r["name"]: r["id"] for r in assign_ids(spark.createDataFrame([("z",)], "name string"), "name").collect()}
    assert again["z"] == rows["z"]


def test_money_helpers(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from tidewater.functions.money import line_value, ratio_or, sum_where

    df = spark.createDataFrame([(Decimal("2.50"), 3), (Decimal("0.00"), 2), (None, 1), (Decimal("1.25"), None)],
                               "price decimal(18,2), quantity bigint")
    row = df.agg(sum_where(line_value(F.col("price"), F.col("quantity")), F.col("price") > 0).alias("v"),
                 sum_where(line_value(F.col("price"), F.col("quantity")), F.col("price") > 100).alias("none"),
                 F.sum("quantity").alias("q")).first()
    assert row["v"] == Decimal("7.50") and row["none"] == Decimal("0.00")
    rates = spark.createDataFrame([(6.0, 3), (1.0, 0)], "n double, d bigint").select(
        ratio_or(F.col("n"), F.col("d"), F.lit(0.0)).alias("r"), ratio_or(F.col("n"), F.col("d"), None).alias("r2")).collect()
    assert [(r["r"], r["r2"]) for r in rates] == [(2.0, 2.0), (0.0, None)]
