"""Typed reads from a parsed JSON document held as a VARIANT column.

A JSON ``null`` and an absent key differ in a VARIANT: ``variant_get`` returns SQL NULL for an absent
path but a variant null (``is_variant_null``) for an explicit ``null``. These helpers build SQL
expressions over a variant column or lambda variable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def vget(var: str, path: str) -> str:
    """SQL: the variant at ``path`` (SQL NULL when absent)."""
    return f"variant_get({var}, '{path}')"


def absent(var: str, path: str) -> str:
    """SQL: true when ``path`` is absent (or under an absent or null parent)."""
    return f"({vget(var, path)} IS NULL)"


def json_null(var: str, path: str) -> str:
    """SQL: true when ``path`` holds an explicit JSON null."""
    return f"coalesce(is_variant_null({vget(var, path)}), false)"


def vtype(var: str, path: str) -> str:
    """SQL: the JSON type name at ``path`` (``BIGINT``, ``STRING``, ``OBJECT<...>``, ``VOID`` for null)."""
    return f"schema_of_variant({vget(var, path)})"


def string_at(var: str, path: str) -> str:
    """SQL: the string at ``path``; NULL when absent, null or not a JSON string."""
    return f"CASE WHEN {vtype(var, path)} = 'STRING' THEN variant_get({var}, '{path}', 'string') END"


def int_at(var: str, path: str, kind: str = "int") -> str:
    """SQL: the integer at ``path``; NULL when absent, null or not a JSON integer."""
    types = ", ".join(f"'{t}'" for t in INTEGER_TYPES)
    return f"CASE WHEN {vtype(var, path)} IN ({types}) THEN try_variant_get({var}, '{path}', '{kind}') END"


def array_at(var: str, path: str) -> str:
    """SQL: the JSON array at ``path`` as ``array<variant>``; NULL when absent, null or not an array."""
    return f"try_variant_get({var}, '{path}', 'array<variant>')"


def length_over(var: str, path: str, limit: int) -> str:
    """SQL: true when the string at ``path`` is longer than ``limit`` characters."""
    return f"coalesce(length(try_variant_get({var}, '{path}', 'string')) > {limit}, false)"


def any_of(array_sql: str, lam: str, body: str) -> str:
    """SQL: true when ``body`` (over lambda variable ``lam``) holds for some element; false for NULL arrays."""
    return f"coalesce(exists({array_sql}, {lam} -> {body}), false)"


def expr(sql: str) -> Column:
    return F.expr(sql)
