"""Receivables against the cash that came in: payment timing and the monthly roll-forward.

A payment belongs to the invoice with exactly its ``invoice_no``. Replayed
invoices and payments count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.calendar import period_label
from closebook.functions.numeric import round_half_even
from closebook.sources.schemas import MONEY_SUM


def settlement_dates(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """``invoice_no`` and ``settled_on`` of the invoices that are paid in full.

    That is the first day from which the total paid stays at the invoice amount
    or above, so a bounced receipt postpones it to the day it is made good.
    """
    daily = (
        payments.where("paid_on is not null and paid_amt is not null")
        .groupBy("invoice_no", "paid_on")
        .agg(F.sum("paid_amt").alias("paid"))
        .join(invoices.select("invoice_no", "invoice_amt"), "invoice_no")
    )
    by_invoice = Window.partitionBy("invoice_no")
    return (
        daily.withColumn("total", F.sum("paid").over(by_invoice.orderBy("paid_on")))
        .withColumn("lowest_from_here", F.min("total").over(by_invoice.orderBy(F.desc("paid_on"))))
        .where("lowest_from_here >= invoice_amt")
        .groupBy("invoice_no")
        .agg(F.min("paid_on").alias("settled_on"))
    )


def collection_timing(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """How long customers take to pay, per profit centre.

    Counts invoices with a positive amount, those settled and those settled
    after their due date, with the mean days from posting to settlement (one
    decimal, null if none is settled).
    """
    billed = invoices.where("invoice_amt > 0").dropDuplicates(["invoice_no"])
    settled = settlement_dates(billed, payments.dropDuplicates(["payment_id"]))
    return (
        billed.join(settled, "invoice_no", "left")
        .groupBy("profit_centre")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count("settled_on").alias("settled_count"),
            F.count_if(F.col("settled_on") > F.col("due_date")).alias("late_count"),
            round_half_even(F.avg(F.datediff("settled_on", "post_date")), 1).alias("avg_days_to_pay"),
        )
    )


def _assigned(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments with their invoice's profit centre; ``applied`` is false if they cannot count."""
    owners = invoices.dropDuplicates(["invoice_no"]).select("invoice_no", "profit_centre", F.lit(True).alias("known"))
    applied = F.col("known").isNotNull() & F.col("paid_on").isNotNull() & F.col("paid_amt").isNotNull()
    return payments.dropDuplicates(["payment_id"]).join(owners, "invoice_no", "left").withColumn("applied", applied)


def unapplied_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments for unknown invoices, or without a date or an amount."""
    return _assigned(invoices, payments).where("not applied").select(*payments.columns)


def receivables_rollforward(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Opening balance, invoiced, collected and closing balance per profit centre and month with movement.

    A centre starts at 0; every later month opens with the closing balance of
    its row before. Unapplied payments (see ``unapplied_payments``) do not count.
    """
    no_money = F.lit(None).cast("decimal(18,2)")
    billed = invoices.dropDuplicates(["invoice_no"]).select(
        "profit_centre", F.col("post_date").alias("moved_on"), F.col("invoice_amt").alias("billed"), no_money.alias("paid")
    )
    cash = _assigned(invoices, payments).where("applied").select("profit_centre", "paid_on", no_money, "paid_amt")
    months = (
        billed.union(cash)
        .groupBy("profit_centre", F.year("moved_on").alias("fiscal_year"), F.month("moved_on").alias("month_num"))
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(name)
               for c, name in (("billed", "invoiced"), ("paid", "collected"))))
    )
    so_far = Window.partitionBy("profit_centre").orderBy("fiscal_year", "month_num")
    closing = F.sum(F.col("invoiced") - F.col("collected")).over(so_far)
    return months.withColumn("closing", closing).select(
        "profit_centre",
        "fiscal_year",
        period_label("fiscal_year", "month_num").alias("period"),
        "month_num",
        (F.col("closing") - F.col("invoiced") + F.col("collected")).cast(MONEY_SUM).alias("opening"),
        "invoiced",
        "collected",
        F.col("closing").cast(MONEY_SUM).alias("closing"),
    )


# Reference SQL (DuckDB).
COLLECTION_TIMING_SQL = """
WITH inv AS (SELECT DISTINCT * FROM ar_invoices WHERE invoice_amt > 0),
pay AS (SELECT DISTINCT * FROM ar_payments WHERE paid_on IS NOT NULL AND paid_amt IS NOT NULL),
paid_by AS (
  SELECT i.invoice_no, i.invoice_amt, d.paid_on,
         (SELECT SUM(p.paid_amt) FROM pay p WHERE p.invoice_no = i.invoice_no AND p.paid_on <= d.paid_on) AS total
  FROM inv i JOIN (SELECT DISTINCT invoice_no, paid_on FROM pay) d ON d.invoice_no = i.invoice_no),
short AS (SELECT invoice_no, MAX(paid_on) AS last_short FROM paid_by WHERE total < invoice_amt GROUP BY 1),
settled AS (
  SELECT b.invoice_no, MIN(b.paid_on) AS settled_on
  FROM paid_by b LEFT JOIN short s ON s.invoice_no = b.invoice_no
  WHERE s.last_short IS NULL OR b.paid_on > s.last_short GROUP BY 1)
SELECT profit_centre, COUNT(*), COUNT(settled_on), COUNT(*) FILTER (settled_on > due_date),
       ROUND_EVEN(AVG(settled_on - post_date), 1)
FROM inv LEFT JOIN settled USING (invoice_no) GROUP BY 1
"""

RECEIVABLES_ROLLFORWARD_SQL = """
WITH inv AS (SELECT DISTINCT * FROM ar_invoices),
moves AS (
  SELECT profit_centre, post_date AS d, invoice_amt AS billed, 0 AS paid FROM inv
  UNION ALL
  SELECT i.profit_centre, p.paid_on, 0, p.paid_amt
  FROM (SELECT DISTINCT * FROM ar_payments) p JOIN inv i USING (invoice_no)
  WHERE p.paid_on IS NOT NULL AND p.paid_amt IS NOT NULL),
months AS (
  SELECT profit_centre, year(d) AS y, month(d) AS m, COALESCE(SUM(billed), 0) AS billed, COALESCE(SUM(paid), 0) AS paid
  FROM moves GROUP BY 1, 2, 3),
running AS (SELECT *, SUM(billed - paid) OVER (PARTITION BY profit_centre ORDER BY y, m) AS closing FROM months)
SELECT profit_centre, y, printf('P%02d/%04d', m, y), m, closing - billed + paid, billed, paid, closing FROM running
"""
