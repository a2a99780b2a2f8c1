"""Cash application: invoices whose open balance follows the payments that arrive.

Three tables stand under one folder:

- ``invoices``: every invoice with the total paid so far;
- ``received``: every payment once, to recognise copies however late they come;
- ``unknown``: payments that name no invoice of the table.

Invoices and received payments are split into buckets by invoice number, so a
batch reads and rewrites only the buckets it pays into. Each invoice remembers
the last batch that paid into it, and each batch has folders of its own among
the payments, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.sources.schemas import MONEY_SUM
from closebook.streaming.tables import BucketTable, bucket_of, merge_buckets, missing


def create_balances(invoices: DataFrame, folder: str) -> None:
    """Start with every invoice unpaid, once per invoice_no, unless the table exists."""
    unpaid = invoices.select(
        "invoice_no",
        "profit_centre",
        "invoice_amt",
        "status",
        F.lit(0).cast(MONEY_SUM).alias("paid_total"),
        F.lit(-1).cast("long").alias("last_batch"),
    )
    BucketTable.create(unpaid, "invoice_no", f"{folder}/invoices")


def _record_new(payments: DataFrame, batch_id: int, path: str, buckets: int) -> DataFrame:
    """Store the payments that no earlier batch brought, and return them."""
    spark = payments.sparkSession
    fresh = payments.dropDuplicates(["payment_id"]).withColumn("bucket", bucket_of("invoice_no", buckets))
    if not missing(spark, path):
        earlier = spark.read.parquet(path).where(F.col("batch") < batch_id)
        fresh = fresh.join(earlier.select("bucket", "payment_id"), ["bucket", "payment_id"], "left_anti")
    own = f"{path}/batch={batch_id}"
    fresh.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(own)
    return spark.read.schema(fresh.schema).parquet(own).select(*payments.columns)


def apply_payments(payments: DataFrame, batch_id: int, folder: str) -> None:
    """Add one batch of payments to the balances. Copies of earlier payments do not count."""
    balances = BucketTable.latest(payments.sparkSession, f"{folder}/invoices")
    new = _record_new(payments, batch_id, f"{folder}/received", balances.buckets)
    invoices = balances.read(payments.sparkSession)
    new.join(invoices.select("invoice_no"), "invoice_no", "left_anti").select(*payments.columns).write.mode(
        "overwrite"
    ).parquet(f"{folder}/unknown/batch={batch_id}")

    def add(stored: DataFrame, cash: DataFrame) -> DataFrame:
        paid = cash.groupBy("invoice_no").agg(F.sum("paid_amt").alias("paid"))
        due = F.col("paid").isNotNull() & (F.col("last_batch") < batch_id)
        return stored.join(paid, "invoice_no", "left").withColumns({
            "paid_total": F.when(due, F.col("paid_total") + F.col("paid")).otherwise(F.col("paid_total")).cast(MONEY_SUM),
            "last_batch": F.when(due, F.lit(batch_id).cast("long")).otherwise(F.col("last_batch")),
        }).drop("paid").repartition("bucket")

    merge_buckets(new, "invoice_no", f"{folder}/invoices", add)


def open_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice with what is paid and open.

    ``status_conflict`` marks invoices called PAID with a balance left, and
    settled ones that are not called PAID.
    """
    open_amt = F.col("invoice_amt") - F.col("paid_total")
    return BucketTable.latest(spark, f"{folder}/invoices").read(spark).select(
        "invoice_no",
        "profit_centre",
        "invoice_amt",
        "status",
        "paid_total",
        open_amt.alias("open_amt"),
        ((F.col("status") == "PAID") != (open_amt == 0)).alias("status_conflict"),
    )


def unknown_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments for invoices that the table does not hold."""
    return spark.read.parquet(f"{folder}/unknown").drop("batch")


# Reference SQL (DuckDB).
CASH_APPLICATION_SQL = """
WITH paid AS (
  SELECT invoice_no, SUM(paid_amt) AS total FROM (SELECT DISTINCT * FROM ar_payments) GROUP BY 1),
balances AS (
  SELECT i.invoice_no, profit_centre, invoice_amt, status, COALESCE(total, 0) AS paid_total
  FROM (SELECT DISTINCT invoice_no, profit_centre, invoice_amt, status FROM ar_invoices) i LEFT JOIN paid USING (invoice_no))
SELECT *, invoice_amt - paid_total AS open_amt, (status = 'PAID') <> (invoice_amt - paid_total = 0) AS status_conflict
FROM balances
"""
