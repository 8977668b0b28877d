"""Row audits: one finding per row and broken rule, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_rows(df: DataFrame, keep: Sequence[str], rules: dict[str, Column], name: str = "issue") -> DataFrame:
    """One output row per input row and rule it breaks, carrying ``keep`` columns and the rule name.

    ``rules`` maps a rule name to a boolean Column that is true when the row breaks it. Evaluated
    row by row inside one projection and an ``explode``, so the audit adds no exchange.
    """
    flags = [F.when(cond, F.lit(rule)) for rule, cond in rules.items()]
    return df.select(*keep, F.explode(F.array_compact(F.array(*flags))).alias(name))


def count_findings(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Total number of findings the rules give on ``df``, as one row ``findings``."""
    total = None
    for cond in rules.values():
        term = F.count_if(F.coalesce(cond, F.lit(False)))
        total = term if total is None else total + term
    return df.agg(total.cast("bigint").alias("findings"))
