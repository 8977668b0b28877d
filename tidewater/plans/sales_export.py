"""Reads the sales document store's own JSON export into the columns of the sales table, so that staging can use it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.extended_json import instant_at, number_text, single_document, text_at, whole_number
from tidewater.operators.once import with_computed
from tidewater.sources.parts import PartedTable

SALES = ("transaction_id bigint, user_id bigint, product_id bigint, transaction_date string, quantity bigint, price decimal(18,2), "
         "updated_at timestamp, ingest_date date")
REJECTS = "file_name string, ingest_date date, line string, reason string"


def read_export(lines: DataFrame) -> DataFrame:
    """Export lines with the fields of their document, and the reason why a line holds no usable sale.

    Fields stand at the top level of the document in any order; others are ignored. A price is rounded to the cent, halves
    away from zero. A field that is absent, null or of another kind is NULL.
    """
    parsed = with_computed(lines, _v=single_document(F.col("line")))
    numbers = {name: number_text("_v", f"$.d.{name}") for name in ("transaction_id", "user_id", "product_id", "quantity", "price")}
    texts = with_computed(parsed, _is_object=F.coalesce(F.expr("schema_of_variant(variant_get(_v, '$.d'))").startswith("OBJECT"), F.lit(False)),
                          transaction_date=text_at("_v", "$.d.transaction_date"), updated_at=instant_at("_v", "$.d.updated_at"), **numbers)
    typed = texts.drop("_v").withColumns({name: whole_number(F.col(name)) for name in numbers if name != "price"})
    reason = (F.when(~F.col("_is_object"), "not_json").when(F.col("transaction_id").isNull(), "no_transaction_id")
              .when(F.col("updated_at").isNull(), "no_updated_at"))
    return typed.withColumns({"price": F.col("price").try_cast("decimal(18,2)"), "reason": reason}).drop("_is_object")


def ingest_export(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the sales of the lines' export days and quarantine unusable lines; returns both tables, all days included.

    Every day in ``lines`` is replaced as a whole, so taking a day in again leaves one copy of it.
    """
    spark = lines.sparkSession
    sales = PartedTable(spark, f"{folder}/sales", SALES, "ingest_date", "date")
    rejects = PartedTable(spark, f"{folder}/rejects", REJECTS, "ingest_date", "date")
    days, read = sales.parts_of(lines), read_export(lines)
    sales.replace(read.filter("reason is null"), days)
    rejects.replace(read.filter("reason is not null"), days)
    return sales.read(), rejects.read()
