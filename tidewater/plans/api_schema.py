"""Which fields and JSON types the partner API delivers, and on which days."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD = T.StructType([T.StructField("field", T.StringType()), T.StructField("json_type", T.StringType())])
JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def fields_of(document: dict) -> set[tuple[str, str]]:
    """(field, JSON type) of every value below the root; names are joined by dots, ``[]`` stands for an array's elements."""
    found, left = set(), [("", document)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((field, JSON_TYPES[type(v)]) for field, v in inner)
        left += [(field, v) for field, v in inner if isinstance(v, (dict, list))]
    return found


@F.pandas_udf(T.ArrayType(FIELD))
def document_fields(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in bodies:
        yield batch.map(lambda body: [{"field": f, "json_type": t} for f, t in fields_of(json.loads(body))])


def api_schema_drift(responses: DataFrame) -> DataFrame:
    """First day, last day and number of responses of each field and JSON type, for every endpoint.

    Only successful responses whose body is a JSON object count. A response counts once for a field and type, however
    often they occur in it. A field whose type changes has a row for each type, and one that vanishes a last day in the past.
    """
    # Parsed by Spark first, so that this report takes the same bodies as staging does.
    parsed = F.expr("try_parse_json(body)")
    ok = responses.filter("status = 200 and body is not null").select("endpoint", "ingest_date", parsed.alias("_v"))
    ok = ok.select("endpoint", "ingest_date", F.when(F.expr("schema_of_variant(_v) like 'OBJECT%'"), F.to_json("_v")).alias("body"))
    found = ok.filter("body is not null").select("endpoint", "ingest_date", F.inline(document_fields("body")))
    return found.groupBy("endpoint", "field", "json_type").agg(
        F.min("ingest_date").alias("first_day"), F.max("ingest_date").alias("last_day"), F.count("*").alias("responses"))
