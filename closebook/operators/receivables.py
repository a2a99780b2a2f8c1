"""Receivables reports: ageing buckets, collection scorecard and the collection target.

Ageing and the scorecard group by the same key, so both come from one
aggregate over the invoices (``receivables_by_centre``); charts that need both
read that one result instead of joining two.

Ageing, total receivables and mean overdue days count every invoice at its
gross amount, paid ones included. "Overdue" by days and the 'OVERDUE' status
are unrelated. The scorecard is not days sales outstanding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.numeric import mean_of, ratio_pct, round_half_even
from closebook.functions.order import report_order
from closebook.operators.enrich import overdue_days
from closebook.sources.schemas import MONEY_SUM

OPEN_STATUSES = ("OPEN", "OVERDUE")


def _bucket_names(edges: tuple[int, int]) -> list[str]:
    first, second = edges
    return ["current_amt", f"days_1_{first}", f"days_{first + 1}_{second}", f"over_{second}"]


def receivables_by_centre(
    invoices: DataFrame,
    as_of: dt.date | str | None,
    edges: tuple[int, int] = (30, 60),
) -> DataFrame:
    """Every receivables measure per profit centre as stored, null included, in one pass.

    total_ar, total_overdue (status exactly 'OVERDUE'), total_paid (status
    exactly 'PAID') and invoice_count; with an ``as_of`` date also the ageing
    buckets by days overdue (0, 1 to ``edges[0]``, up to ``edges[1]``, above
    it; a null due date is counted but sits in no bucket) and the overdue-day
    sum and count behind the mean.
    """

    def zero_if_none(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("invoice_amt"))), F.lit(0)).cast(MONEY_SUM)

    measures = [
        F.count("invoice_no").alias("invoice_count"),
        F.sum(F.col("invoice_amt")).cast(MONEY_SUM).alias("total_ar"),
        zero_if_none(F.col("status") == "OVERDUE").alias("total_overdue"),
        zero_if_none(F.col("status") == "PAID").alias("total_paid"),
    ]
    if as_of is not None:
        first, second = edges
        days = overdue_days(as_of)
        bucket_rules = [days == 0, days.between(1, first), days.between(first + 1, second), days > second]
        measures += [zero_if_none(rule).alias(name) for rule, name in zip(bucket_rules, _bucket_names(edges))]
        measures += [F.sum(days).alias("overdue_day_sum"), F.count(days).alias("overdue_day_count")]
    return invoices.groupBy("profit_centre").agg(*measures)


def ar_ageing(invoices: DataFrame, as_of: dt.date | str, edges: tuple[int, int] = (30, 60)) -> DataFrame:
    """Gross invoice amounts per profit centre by days overdue at ``as_of``, in centre order."""
    return (
        receivables_by_centre(invoices, as_of, edges)
        .select("profit_centre", *_bucket_names(edges), "invoice_count")
        .orderBy(*report_order("profit_centre"))
    )


def open_item_ageing(invoices: DataFrame, as_of: dt.date | str, edges: tuple[int, int] = (30, 60)) -> DataFrame:
    """Ageing restricted to invoices whose status is exactly 'OPEN' or 'OVERDUE'."""
    return ar_ageing(invoices.filter(F.col("status").isin(*OPEN_STATUSES)), as_of, edges)


def scorecard_columns() -> list[F.Column]:
    """Scorecard measures derived from ``receivables_by_centre`` columns."""
    return [
        round_half_even(mean_of("overdue_day_sum", "overdue_day_count"), 1).alias("avg_overdue_days"),
        round_half_even(ratio_pct("total_paid", "total_ar"), 1).alias("collection_rate"),
    ]


def collection_scorecard(invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per profit centre: gross total, 'OVERDUE'-status total, mean days overdue and collection rate.

    The rate is the 'PAID' amount over the gross total times 100, rounded half
    to even to one place, null when the total is 0 or null.
    """
    return (
        receivables_by_centre(invoices, as_of)
        .select("profit_centre", "total_ar", "total_overdue", *scorecard_columns())
        .orderBy(*report_order("profit_centre"))
    )


def with_collection_target(scorecard: DataFrame, target: float = 80.0) -> DataFrame:
    """Add target_pct and meets_target (a rate equal to the target meets it; null rate, null)."""
    return scorecard.withColumns(
        {
            "target_pct": F.lit(float(target)),
            "meets_target": F.col("collection_rate") >= F.lit(float(target)),
        }
    )


def collection_target_check(invoices: DataFrame, as_of: dt.date | str, target: float = 80.0) -> DataFrame:
    """Each profit centre's collection rate against the target."""
    return with_collection_target(collection_scorecard(invoices, as_of), target).select(
        "profit_centre", "collection_rate", "target_pct", "meets_target"
    )


def invoice_duplicates(invoices: DataFrame) -> DataFrame:
    """Invoice numbers delivered more than once, with their row counts."""
    return invoices.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def days_sales_outstanding(invoices: DataFrame, as_of: dt.date | str, window_days: int = 90) -> DataFrame:
    """Days sales outstanding per profit centre at ``as_of``.

    open_ar is the gross amount of invoices posted on or before ``as_of`` whose
    status is exactly 'OPEN' or 'OVERDUE'; billed is the gross amount invoiced
    in the ``window_days`` days ending at ``as_of``; dso_days = open_ar /
    billed * window_days, half to even at one place, null when billed is 0 or
    null. One aggregate over the invoices.
    """
    as_of_date = F.lit(as_of).cast("date")
    posted = F.col("post_date") <= as_of_date
    in_window = posted & (F.col("post_date") > F.date_sub(as_of_date, window_days))
    open_item = posted & F.col("status").isin(*OPEN_STATUSES)
    measures = invoices.groupBy("profit_centre").agg(
        F.coalesce(F.sum(F.when(open_item, F.col("invoice_amt"))), F.lit(0)).cast(MONEY_SUM).alias("open_ar"),
        F.coalesce(F.sum(F.when(in_window, F.col("invoice_amt"))), F.lit(0)).cast(MONEY_SUM).alias("billed"),
    )
    dso = F.try_divide(F.col("open_ar").cast("double"), F.col("billed").cast("double")) * F.lit(float(window_days))
    return measures.withColumn("dso_days", round_half_even(dso, 1)).orderBy(*report_order("profit_centre"))


# Reference SQL (DuckDB) for the receivables reports, as of 2024-12-31.
_DAYS = "(CASE WHEN date_diff('day', due_date, DATE '2024-12-31') < 0 THEN 0 ELSE date_diff('day', due_date, DATE '2024-12-31') END)"


def _ageing_sql(where: str = "") -> str:
    return f"""
SELECT profit_centre,
       CAST(COALESCE(SUM(invoice_amt) FILTER (WHERE {_DAYS} = 0), 0) AS DECIMAL(28,2)) AS current_amt,
       CAST(COALESCE(SUM(invoice_amt) FILTER (WHERE {_DAYS} BETWEEN 1 AND 30), 0) AS DECIMAL(28,2)) AS days_1_30,
       CAST(COALESCE(SUM(invoice_amt) FILTER (WHERE {_DAYS} BETWEEN 31 AND 60), 0) AS DECIMAL(28,2)) AS days_31_60,
       CAST(COALESCE(SUM(invoice_amt) FILTER (WHERE {_DAYS} > 60), 0) AS DECIMAL(28,2)) AS over_60,
       COUNT(invoice_no) AS invoice_count
FROM ar_invoices {where}
GROUP BY profit_centre
ORDER BY profit_centre NULLS LAST
"""


AR_AGEING_BUCKETS_SQL = _ageing_sql()

OPEN_ITEM_AGEING_SQL = _ageing_sql("WHERE status IN ('OPEN', 'OVERDUE')")

COLLECTION_SCORECARD_SQL = f"""
SELECT profit_centre,
       CAST(SUM(invoice_amt) AS DECIMAL(28,2)) AS total_ar,
       CAST(COALESCE(SUM(invoice_amt) FILTER (WHERE status = 'OVERDUE'), 0) AS DECIMAL(28,2)) AS total_overdue,
       round_even(CAST(SUM({_DAYS}) AS DOUBLE) / NULLIF(COUNT({_DAYS}), 0) * 10.0, 0) / 10.0 + 0.0
           AS avg_overdue_days,
       round_even(CAST(COALESCE(SUM(invoice_amt) FILTER (WHERE status = 'PAID'), 0) AS DOUBLE)
                  / NULLIF(CAST(SUM(invoice_amt) AS DOUBLE), 0) * 100.0 * 10.0, 0) / 10.0 + 0.0
           AS collection_rate
FROM ar_invoices
GROUP BY profit_centre
ORDER BY profit_centre NULLS LAST
"""

COLLECTION_TARGET_CHECK_SQL = f"""
SELECT profit_centre, collection_rate, 80.0::DOUBLE AS target_pct, collection_rate >= 80.0 AS meets_target
FROM ({COLLECTION_SCORECARD_SQL})
"""

DAYS_SALES_OUTSTANDING_SQL = """
SELECT profit_centre, open_ar, billed,
       round_even(CAST(open_ar AS DOUBLE) / NULLIF(CAST(billed AS DOUBLE), 0) * 90.0 * 10.0, 0) / 10.0 + 0.0 AS dso_days
FROM (SELECT profit_centre,
             CAST(COALESCE(SUM(invoice_amt) FILTER (WHERE post_date <= DATE '2024-12-31'
                                                    AND status IN ('OPEN', 'OVERDUE')), 0) AS DECIMAL(28,2)) AS open_ar,
             CAST(COALESCE(SUM(invoice_amt) FILTER (WHERE post_date <= DATE '2024-12-31'
                                                    AND post_date > DATE '2024-12-31' - INTERVAL 90 DAY), 0)
                  AS DECIMAL(28,2)) AS billed
      FROM ar_invoices GROUP BY profit_centre)
ORDER BY profit_centre NULLS LAST
"""

INVOICE_DUPLICATE_CHECK_SQL = """
SELECT invoice_no, COUNT(*) AS copies FROM ar_invoices GROUP BY invoice_no HAVING COUNT(*) > 1
"""
