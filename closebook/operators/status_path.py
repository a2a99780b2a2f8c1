"""The statuses an invoice went through and how long it stayed in each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def invoice_status_path(invoices: DataFrame, updates: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per invoice and unbroken time in one status, from its posting date to the end of ``as_of``.

    The latest update decides (greatest ``changed_at``, then ``update_id``), also one from
    before the posting date; until the first one the invoice has its own status. Statuses
    count as stored, null included. ``fell_back`` marks a status that follows PAID. Updates of unknown
    invoices are ignored. Repeated rows of either table change nothing.

    Invoices and updates are shuffled once, by invoice.
    """
    end = F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    posted = F.col("post_date").cast("timestamp_ntz")
    own = invoices.where(posted < end).select(
        "invoice_no", "status", posted.alias("posted"), F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("update_id")
    )
    changed = updates.where(F.col("changed_at") < end).select(
        "invoice_no", "status", F.lit(None).cast("timestamp_ntz"), "changed_at", "update_id"
    )
    invoice = Window.partitionBy("invoice_no")
    in_order = invoice.orderBy(F.asc_nulls_first("changed_at"), F.asc_nulls_first("update_id"))
    status = F.struct("status")  # never null itself, unlike the status
    before = F.lag(status).over(in_order)
    spans = (
        own.union(changed)
        .withColumn("posted", F.max("posted").over(invoice))
        .where("posted is not null")
        .withColumn("started_at", F.greatest("posted", "changed_at"))
        .withColumn("next_at", F.lead("started_at").over(in_order))
        .where("next_at is null or next_at > started_at")
        .withColumn("before", before)
        .where(~F.col("before").eqNullSafe(status))
    )
    seconds = F.expr("cast(cast(ended_at - started_at as interval second) as decimal(20,6))")
    was_paid = F.coalesce(F.col("before.status") == "PAID", F.lit(False))
    return (
        spans.withColumn("step", F.row_number().over(in_order))
        .withColumn("ended_at", F.coalesce(F.lead("started_at").over(in_order), end))
        .select("invoice_no", "step", "status", "started_at", "ended_at", (seconds.cast("double") / 86400).alias("days"), was_paid.alias("fell_back"))
    )


# Reference SQL (DuckDB): the status at every moment at which one could change, as of 2024-12-31.
INVOICE_STATUS_PATH_SQL = """
WITH inv AS (SELECT DISTINCT invoice_no, post_date::TIMESTAMP AS posted, status FROM ar_invoices WHERE post_date <= DATE '2024-12-31'),
moments AS (
  SELECT invoice_no, posted AS moment FROM inv
  UNION
  SELECT invoice_no, changed_at FROM ar_status_updates JOIN inv USING (invoice_no)
  WHERE changed_at > posted AND changed_at < TIMESTAMP '2025-01-01'),
decided AS (
  SELECT DISTINCT ON (m.invoice_no, m.moment) m.invoice_no, m.moment, CASE WHEN u.update_id IS NULL THEN i.status ELSE u.status END AS status
  FROM moments m JOIN inv i USING (invoice_no)
  LEFT JOIN ar_status_updates u ON u.invoice_no = m.invoice_no AND u.changed_at <= m.moment
  ORDER BY m.invoice_no, m.moment, u.changed_at DESC NULLS LAST, u.update_id DESC NULLS LAST),
compared AS (
  SELECT *, LAG(status) OVER w AS before, ROW_NUMBER() OVER w AS rn FROM decided WINDOW w AS (PARTITION BY invoice_no ORDER BY moment)),
steps AS (
  SELECT *, ROW_NUMBER() OVER w AS step, COALESCE(LEAD(moment) OVER w, TIMESTAMP '2025-01-01') AS ended_at
  FROM compared WHERE rn = 1 OR status IS DISTINCT FROM before WINDOW w AS (PARTITION BY invoice_no ORDER BY moment))
SELECT invoice_no, step, status, moment, ended_at, epoch(ended_at - moment) / 86400.0, COALESCE(before = 'PAID', false) FROM steps
"""
