"""Money measures: exact decimal sums, doubles only at the output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_value(price: Column, quantity: Column) -> Column:
    """Exact ``price * quantity`` as decimal(38,2); NULL when either is NULL."""
    return (price.cast("decimal(18,2)") * quantity.cast("decimal(20,0)")).cast("decimal(38,2)")


def sum_where(value: Column, cond: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; 0 (not NULL) when none does."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0).cast("decimal(38,2)"))


def ratio_or(num: Column, den: Column, default: Column | None) -> Column:
    """``num / den`` as double; ``default`` when the denominator is 0 or NULL."""
    d = den.cast("double")
    out = F.when(d != 0, num.cast("double") / d)
    return out if default is None else out.otherwise(default)
