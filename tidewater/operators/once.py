"""Evaluate expensive per-row expressions exactly once.

Spark pushes a filter below the projection that defines the columns it tests, substituting their
definitions; for a JSON parse this repeats the parse inside every pushed-down predicate. Columns added
through a one-row generator (``inline(array(struct(...)))``) are produced by the generator itself, so
predicates on them stay above it and each expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the named columns, each evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
