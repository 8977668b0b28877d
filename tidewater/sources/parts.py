"""Parquet tables that change by whole parts, so that a small update leaves most files alone.

Rows lie in parts by an expression over their key: a range of sale ids, a hash of the SKU, a day. Dynamic partition
overwrite replaces the parts that an update touches, and nothing else. Writing the same rows again gives the same table, so
an update that was stopped half-way is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class PartedTable:
    """The table at ``path`` with columns ``schema`` (DDL), dealt into parts by the SQL expression ``part``."""

    spark: SparkSession
    path: str
    schema: str
    part: str
    part_type: str = "bigint"

    @property
    def columns(self) -> list[str]:
        return T._parse_datatype_string(self.schema).fieldNames()

    def _stored_schema(self) -> T.StructType:
        return T._parse_datatype_string(f"{self.schema}, _is_row boolean, _part {self.part_type}")

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """All rows, or those of some parts; a table never written is empty."""
        try:
            stored = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], self._stored_schema())
        if parts is not None:
            stored = stored.filter(F.col("_part").isin(list(parts)))
        return stored.filter("_is_row").select(*self.columns)

    def parts_of(self, rows: DataFrame) -> set:
        """The parts that ``rows``, which need the key columns only, belong to."""
        return {row[0] for row in rows.select(F.expr(self.part).cast(self.part_type)).distinct().collect()}

    def _filled(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns, F.lit(True).alias("_is_row"), F.expr(self.part).cast(self.part_type).alias("_part"))

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` and leave all files as they are."""
        self._filled(rows).write.mode("append").partitionBy("_part").parquet(self.path)

    def replace(self, rows: DataFrame, parts: Iterable) -> None:
        """Make ``rows`` the whole content of ``parts``; other parts keep their files.

        Each part also gets one row that is no row of the table, so that a part left without rows is replaced too.
        """
        marks = self.spark.createDataFrame([(part,) for part in parts], f"_part {self.part_type}").withColumn("_is_row", F.lit(False))
        (self._filled(rows).unionByName(marks, allowMissingColumns=True).hint("rebalance", F.col("_part"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(self.path))
