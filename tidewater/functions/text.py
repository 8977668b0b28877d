"""Trimming rules. Spark's ``trim`` strips only U+0020, which is exactly the SQL ``TRIM`` used by the
sales queries; ``strip_whitespace`` also removes tabs and line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020) only; tabs stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def capitalize_first(c: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
