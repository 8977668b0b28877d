"""Values of a document store's JSON export, which may be plain or wrapped in an object that names their type.

``2``, ``2.0``, ``{"$numberInt": "2"}`` and ``{"$numberDecimal": "2"}`` are one number; ``{"$date": "..."}`` holds ISO-8601 text
or milliseconds since 1970. Numbers are read as text and then converted once, so the form never changes the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.timeparse import iso_instant

NUMBER_WRAPS = ("$numberInt", "$numberLong", "$numberDouble", "$numberDecimal")
_WRAPPED = r"^OBJECT<`\$number(Int|Long|Double|Decimal)`: STRING>$"
_PLAIN = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

#: Milliseconds of the first and last instant of the years 1 to 9999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def single_document(line: Column) -> Column:
    """``{"d": <line>}`` as a VARIANT if the line is exactly one JSON value, white space around it aside; else NULL.

    The parser stops after the first value. Closed by either kind of bracket, a line with anything behind it fails once.
    """
    text = F.regexp_replace(line, r"^\s+|\s+$", "")
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(alone, F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))))


def _value(variant: str, path: str) -> str:
    return f"variant_get({variant}, '{path}')"


def number_text(variant: str, path: str) -> Column:
    """The number at ``path`` as text; NULL for anything that is no finite number."""
    value = _value(variant, path)
    kind = F.expr(f"schema_of_variant({value})")
    inside = F.coalesce(*[F.expr(f"try_variant_get({value}, '$[\"{wrap}\"]', 'string')") for wrap in NUMBER_WRAPS])
    text = F.when(kind.rlike(_PLAIN), F.expr(f"try_variant_get({variant}, '{path}', 'string')")).when(kind.rlike(_WRAPPED), inside)
    return F.when(text.rlike(_NUMBER), text)


def whole_number(text: Column) -> Column:
    """A number's text as bigint; NULL for a fraction or a number out of range."""
    exact = text.try_cast("decimal(38,18)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def text_at(variant: str, path: str) -> Column:
    """The string at ``path``; NULL for other values."""
    return F.when(F.expr(f"schema_of_variant({_value(variant, path)})") == "STRING", F.expr(f"try_variant_get({variant}, '{path}', 'string')"))


def instant_at(variant: str, path: str) -> Column:
    """The instant of a ``$date`` at ``path``; NULL for other values."""
    inside = f'{path}["$date"]'
    millis = whole_number(number_text(variant, inside))
    wrapped = F.expr(f"schema_of_variant({_value(variant, inside)})").startswith("OBJECT")
    return F.coalesce(iso_instant(text_at(variant, inside)),
                      F.when(wrapped & millis.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(millis)))
