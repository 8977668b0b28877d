"""CSV files in the plain dialect the sales study and reports use.

UTF-8, a header row, comma separated, fields quoted only when needed with quotes doubled, NULL as an
empty unquoted field, values never trimmed, CRLF line ends. Empty strings are written as ``""`` so
they read back as empty strings rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\r\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A quoted empty field ("") is read as this marker and turned back into an empty string, so empty
# strings and NULLs (unquoted empty fields) survive a round trip.
EMPTY_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV under ``path``, overwriting it.

    Partitions are written in parallel; ``single_file`` gathers them into one file for consumers
    that need it, which funnels all rows through one task and is only for small outputs.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the empty-field marker back into empty strings in every string column."""
    cols = [F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any file of that dialect) with a declared schema."""
    return restore_empty_strings(spark.read.schema(schema).options(**READ_OPTIONS).csv(path))
