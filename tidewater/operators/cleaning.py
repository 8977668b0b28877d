"""Table-wide value repairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import strip_spaces
from tidewater.functions.tiers import lookup


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with leading and trailing spaces (U+0020) removed from ``columns``; other columns kept."""
    wanted = set(columns)
    return df.select(*[strip_spaces(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def remap_values(df: DataFrame, column: str, fixes: dict[str, str]) -> DataFrame:
    """``df`` with exact matches of ``fixes`` keys in ``column`` replaced by their values."""
    return df.withColumn(column, F.coalesce(lookup(F.col(column), fixes), F.col(column)))
