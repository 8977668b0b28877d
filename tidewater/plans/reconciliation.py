"""What became of every exported sales row on its way to the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import line_value
from tidewater.plans.staging import transaction_reject_reason


def sales_row_reconciliation(transactions: DataFrame, staged: DataFrame, fct: DataFrame) -> DataFrame:
    """Rows, units and value of the exported rows by ingest day and outcome.

    A row is rejected, superseded by a later version, a copy of the staged row, or the staged row itself, which is
    not_positive, unpriced, unknown_product or complete. ``missing`` marks accepted rows whose sale isn't staged.
    """
    facts = ["ingest_date", "quantity", "price"]
    marked = transactions.withColumn("rejected", transaction_reject_reason(transactions).isNotNull())
    rejected = marked.filter("rejected").groupBy(*facts).agg(F.count("*").alias("n")).withColumn("outcome", F.lit("rejected"))
    # Copies are counted before the join, so a row that was sent very often doesn't weigh on it.
    versions = marked.filter("not rejected").groupBy("transaction_id", "updated_at", *facts).agg(F.count("*").alias("n"))
    current = staged.select("transaction_id", F.col("updated_at").alias("staged_at"), F.col("ingest_date").alias("staged_day")).join(
        fct.select("transaction_id", "sku"), "transaction_id")
    sale = (F.when(F.col("quantity") <= 0, "not_positive").when(F.col("price").isNull() | (F.col("price") <= 0), "unpriced")
            .when(F.col("sku").isNull(), "unknown_product").otherwise("complete"))
    whole = F.when(F.col("staged_at").isNull(), "missing").when(F.col("updated_at") != F.col("staged_at"), "superseded").when(
        F.col("ingest_date") != F.col("staged_day"), "copy")
    parts = F.when(whole.isNotNull(), F.array(F.struct(whole.alias("outcome"), F.col("n").alias("n")))).otherwise(
        F.array(F.struct(sale.alias("outcome"), F.lit(1).cast("bigint").alias("n")), F.struct(F.lit("copy").alias("outcome"), (F.col("n") - 1).alias("n"))))
    accepted = versions.join(current, "transaction_id", "left").select(*facts, F.inline(parts)).filter("n > 0")
    value = line_value(F.col("price"), F.col("quantity") * F.col("n"))
    return accepted.unionByName(rejected).groupBy("ingest_date", "outcome").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.col("quantity") * F.col("n")), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("value"))


def check_totals(accounts: DataFrame, transactions: DataFrame, rejects: DataFrame, staged: DataFrame, fct: DataFrame, by_period: DataFrame) -> None:
    """Compare the accounted rows with the tables that were written; a ValueError names every total that disagrees."""
    by_outcome = {r.outcome: r for r in accounts.groupBy("outcome").agg(*[F.sum(c).alias(c) for c in ("rows", "units", "value")]).collect()}

    def total(column: str, *outcomes: str) -> int:
        return sum(by_outcome[o][column] for o in outcomes if o in by_outcome)

    sales = ["unpriced", "unknown_product", "complete"]
    shown = by_period.agg(F.coalesce(F.sum("total_quantity"), F.lit(0)).alias("units"), F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("value")).first()
    totals = {
        "exported rows": (total("rows", *by_outcome), transactions.count()),
        "missing sales": (total("rows", "missing"), 0),
        "rejected rows": (total("rows", "rejected"), rejects.count()),
        "staged rows": (total("rows", "not_positive", *sales), staged.count()),
        "rows of the fact": (total("rows", "not_positive", *sales), fct.count()),
        "units by period": (total("units", *sales), shown.units),
    }
    wrong = [f"{name}: {accounted} accounted for, {found} found" for name, (accounted, found) in totals.items() if accounted != found]
    value = float(total("value", *sales[1:]))
    # The dashboard holds doubles.
    if abs(value - shown.value) > 1e-9 * max(abs(value), 1.0):
        wrong.append(f"value by period: {value} accounted for, {shown.value} found")
    if wrong:
        raise ValueError("sales totals disagree: " + "; ".join(wrong))
