"""One catalog from the product master and the product drops."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.dedup import first_per_key
from tidewater.plans.staging import normalise_category

VALUES = ["product_id", "product_name", "category", "list_price"]


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in composed form, in which canonically equivalent ones are equal."""
    return names.str.normalize("NFC")


def comparable_name(name: Column) -> Column:
    return composed(F.btrim(F.regexp_replace(name, r"[ \t]+", " ")))


def unified_catalog(catalog: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Every SKU of the master or the drops with the drop's values, or the master's where the drop has none.

    A column ``<value>_differs`` tells where both have a value and the two disagree. Spacing and the encoding of accents
    in names don't count as a difference.
    """
    master = catalog.withColumn("category", normalise_category(F.col("category")))
    master = first_per_key(master, ["sku"], [F.col("product_id")])

    def side(products: DataFrame, name: str) -> DataFrame:
        return products.select("sku", F.struct(*VALUES, comparable_name(F.col("product_name")).alias("compared")).alias(name))

    both = side(master, "master").join(side(stg_products, "feed"), "sku", "full")
    source = F.when(F.col("feed").isNull(), "master").when(F.col("master").isNull(), "feed").otherwise("both")

    def differs(value: str) -> Column:
        field = "compared" if value == "product_name" else value
        return F.coalesce(F.col(f"master.{field}") != F.col(f"feed.{field}"), F.lit(False)).alias(f"{value}_differs")

    return both.select(
        "sku", source.alias("source"), *[F.coalesce(f"feed.{v}", f"master.{v}").alias(v) for v in VALUES], *[differs(v) for v in VALUES])
