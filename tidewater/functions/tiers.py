"""Category vocabularies: importance tiers and the known misspelling fixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Importance tier of each category, as the corrected sales query assigns it (case-sensitive).
CORRECTED_TIERS = {
    "Electronics": "High",
    "Books": "Medium",
    "Furniture": "Low",
    "Stationery": "Low",
    "Clothing": "Low",
    "Toys": "Low",
}

# Tiers as the original, faulty query assigned them: it matched the literals 'Electonics' and 'toys',
# so correctly spelt 'Electronics' and 'Toys' fell through to NULL.
ORIGINAL_TIERS = {
    "Electonics": "High",
    "Books": "Medium",
    "Furniture": "Low",
    "Stationery": "Low",
    "Clothing": "Low",
    "toys": "Low",
}

# Known category misspellings in the product sources and their repairs.
CATEGORY_FIXES = {
    "Clothng": "Clothing",
    "Electonics": "Electronics",
    "Furnture": "Furniture",
    "Stationary": "Stationery",
    "Toyz": "Toys",
    "Bokks": "Books",
    "Kitchn": "Kitchen",
    "Gardn": "Garden",
    "Sprots": "Sports",
    "Beuty": "Beauty",
}


def lookup(c: Column, mapping: dict[str, str]) -> Column:
    """Exact lookup of ``c`` in a small fixed mapping; NULL when absent (a chained CASE, no join)."""
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(value)) if expr is None else expr.when(c == F.lit(key), F.lit(value))
    return expr


def corrected_tier(category: Column) -> Column:
    """Tier of an already-trimmed category under the corrected mapping."""
    return lookup(category, CORRECTED_TIERS)


def original_tier(category: Column) -> Column:
    """Tier of a raw category under the original query's mapping."""
    return lookup(category, ORIGINAL_TIERS)


def repair_category(category: Column) -> Column:
    """Replace a known misspelling by its repair; other values pass through."""
    return F.coalesce(lookup(category, CATEGORY_FIXES), category)
