"""Product categories that the vocabulary doesn't have, with the ones that were probably meant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.spelling import suggest_spellings


def category_spelling_fixes(catalog: DataFrame, feed: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Each unknown category of the product master or the drops, with its products, and the nearest known category.

    Spaces and tabs around a category don't count. Without a single nearest category within two edits, suggestion and
    distance are null and the value needs a person's look.
    """
    named = catalog.select("sku", "category").union(feed.select("sku", "category"))
    named = named.withColumn("category", F.btrim("category", F.lit(" \t"))).filter("category <> ''")
    unknown = named.join(F.broadcast(category_tree), "category", "left_anti")
    unknown = unknown.groupBy("category").agg(F.count_distinct("sku").alias("products"))
    found = suggest_spellings(unknown, category_tree, "category")
    return unknown.join(found, "category", "left").select("category", "suggestion", "distance", "products")
