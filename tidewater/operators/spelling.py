"""Nearest entries of a vocabulary for words that may be misspelt, as an equi-join.

Two words at most two edits apart have a common remainder once up to two characters are deleted from each. Words
and vocabulary therefore meet on these remainders, and only pairs that share one are compared by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most edits between a word and its suggestion; the remainders below are made for this number.
MOST_EDITS = 2


def _one_deleted(word: Column) -> Column:
    """All words that are left of ``word`` when one character is deleted."""
    places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word))))


def remainders(word: Column) -> Column:
    """Distinct words that are left of ``word`` when at most two characters are deleted."""
    once = F.array_distinct(_one_deleted(word))
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, _one_deleted))))


def suggest_spellings(words: DataFrame, vocabulary: DataFrame, column: str) -> DataFrame:
    """(``column``, suggestion, distance) for the distinct non-null ``words`` with one nearest entry in ``vocabulary``.

    Edits are insertions, deletions and substitutions of single characters; case doesn't count. Words without an entry
    within two edits, or with several at the same distance, give no row.
    """
    words = words.select(F.col(column).alias("word"), F.lower(column).alias("low")).filter("word is not null").distinct()
    names = vocabulary.select(F.col(column).alias("name"), F.lower(column).alias("name_low")).filter("name is not null").distinct()
    # No remainders are made of words whose length rules out every entry, however long they are.
    lengths = names.select(F.explode(F.sequence(F.length("name_low") - MOST_EDITS, F.length("name_low") + MOST_EDITS)).alias("length")).distinct()
    words = words.withColumn("length", F.length("low")).join(lengths, "length", "left_semi")
    pairs = words.select("word", "low", F.explode(remainders(F.col("low"))).alias("left_over")).join(
        names.select("name", "name_low", F.explode(remainders(F.col("name_low"))).alias("left_over")), "left_over")
    near = pairs.select("word", "name", F.levenshtein("low", "name_low").alias("distance")).filter(F.col("distance") <= MOST_EDITS)
    best = near.groupBy("word").agg(
        F.min(F.struct("distance", "name")).alias("first"), F.max(F.struct(-F.col("distance"), "name")).alias("last"))
    return best.filter("first.name = last.name").select(F.col("word").alias(column), F.col("first.name").alias("suggestion"), "first.distance")
