"""Headline close KPIs in one row, and their display labels.

The journal KPIs, including the top centre, come from the ledger summary
reduced per cost centre; the invoice KPIs from the per-centre receivables
aggregate. The two one-row results are stacked and folded by one more
aggregate, so no join is needed and the result has exactly one row even for
empty inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.accounts import DEFAULT_REVENUE_PREFIX, is_expense_account, is_revenue_account
from closebook.functions.labels import count_label, money_label, percent_label
from closebook.functions.numeric import ratio_pct
from closebook.operators.receivables import receivables_by_centre
from closebook.operators.summary import part_of, summary_rows
from closebook.sources.schemas import MONEY_SUM

KPI_COLUMNS = [
    "total_revenue", "total_expense", "net_profit", "overdue_ar", "collection_rate",
    "top_cost_centre", "gl_postings", "ar_invoices",
]


def _journal_figures(summary: DataFrame, revenue_prefix: str) -> DataFrame:
    per_centre = part_of(summary, "cost_centre").groupBy("cost_centre").agg(
        F.sum(F.when(is_revenue_account("gl_account", revenue_prefix), F.col("amount_sum"))).alias("revenue"),
        F.sum(F.when(is_expense_account("gl_account", revenue_prefix), F.col("abs_sum"))).alias("expense"),
        F.sum("line_count").alias("lines"),
    )
    # Highest expense wins, ties to the smaller code with a null code last;
    # centres with no expense never win, so no expense at all gives null.
    ranking = F.struct(-F.col("expense"), F.col("cost_centre").isNull(), F.col("cost_centre"))
    return per_centre.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce(F.sum("expense"), F.lit(0)).cast(MONEY_SUM).alias("total_expense"),
        F.min_by(F.when(F.col("expense").isNotNull(), F.col("cost_centre")),
                 F.when(F.col("expense").isNotNull(), ranking)).alias("top_cost_centre"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("gl_postings"),
        F.lit(None).cast(MONEY_SUM).alias("overdue_ar"),
        F.lit(None).cast(MONEY_SUM).alias("paid_ar"),
        F.lit(None).cast(MONEY_SUM).alias("gross_ar"),
        F.lit(None).cast("long").alias("ar_invoices"),
    )


def _invoice_figures(by_centre: DataFrame) -> DataFrame:
    return by_centre.agg(
        F.lit(None).cast(MONEY_SUM).alias("total_revenue"),
        F.lit(None).cast(MONEY_SUM).alias("total_expense"),
        F.lit(None).cast("string").alias("top_cost_centre"),
        F.lit(None).cast("long").alias("gl_postings"),
        F.coalesce(F.sum("total_overdue"), F.lit(0)).cast(MONEY_SUM).alias("overdue_ar"),
        F.coalesce(F.sum("total_paid"), F.lit(0)).cast(MONEY_SUM).alias("paid_ar"),
        F.sum("total_ar").cast(MONEY_SUM).alias("gross_ar"),
        F.coalesce(F.sum("invoice_count"), F.lit(0)).cast("long").alias("ar_invoices"),
    )


def executive_kpis_of(
    summary: DataFrame, receivables: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX
) -> DataFrame:
    """The KPI row from a ledger summary and the per-centre receivables aggregate."""
    stacked = _journal_figures(summary, revenue_prefix).unionByName(_invoice_figures(receivables))
    folded = stacked.agg(
        F.max("total_revenue").alias("total_revenue"),
        F.max("total_expense").alias("total_expense"),
        F.max("overdue_ar").alias("overdue_ar"),
        F.max("paid_ar").alias("paid_ar"),
        F.max("gross_ar").alias("gross_ar"),
        F.max("top_cost_centre").alias("top_cost_centre"),
        F.max("gl_postings").alias("gl_postings"),
        F.max("ar_invoices").alias("ar_invoices"),
    )
    return folded.select(
        "total_revenue",
        "total_expense",
        (F.col("total_revenue") - F.col("total_expense")).alias("net_profit"),
        "overdue_ar",
        ratio_pct("paid_ar", "gross_ar").alias("collection_rate"),
        "top_cost_centre",
        "gl_postings",
        "ar_invoices",
    )


def executive_kpis(journal: DataFrame, invoices: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """One row of headline KPIs over the whole journal and invoice list.

    net_profit is revenue minus absolute expense, not the signed sum the
    period report uses; collection_rate is unrounded and null when the gross
    amount is 0 or null; row counts include repeated rows.
    """
    by_centre = receivables_by_centre(invoices, as_of=None)
    return executive_kpis_of(summary_rows(journal), by_centre, revenue_prefix)


def kpi_display_labels(kpis: DataFrame) -> DataFrame:
    """The KPI row as display labels: '₹1,234,568', '45.0%', '12,345'."""
    return kpis.select(
        money_label("total_revenue").alias("total_revenue_label"),
        money_label("total_expense").alias("total_expense_label"),
        money_label("net_profit").alias("net_profit_label"),
        money_label("overdue_ar").alias("overdue_ar_label"),
        percent_label("collection_rate", 1).alias("collection_rate_label"),
        "top_cost_centre",
        count_label("gl_postings").alias("gl_postings_label"),
        count_label("ar_invoices").alias("ar_invoices_label"),
    )


# Reference SQL (DuckDB) for the KPI row.
_EXP = "gl_account IS NOT NULL AND NOT starts_with(gl_account, '4')"

EXECUTIVE_KPIS_SQL = f"""
WITH j AS (
  SELECT CAST(COALESCE(SUM(amount_lc) FILTER (WHERE starts_with(gl_account, '4')), 0) AS DECIMAL(28,2)) AS rev,
         CAST(COALESCE(SUM(abs(amount_lc)) FILTER (WHERE {_EXP}), 0) AS DECIMAL(28,2)) AS exp,
         COUNT(*) AS n
  FROM gl_postings),
c AS (
  SELECT cost_centre, SUM(abs(amount_lc)) FILTER (WHERE {_EXP}) AS e FROM gl_postings GROUP BY cost_centre),
top AS (
  SELECT cost_centre FROM c WHERE e IS NOT NULL ORDER BY e DESC, cost_centre NULLS LAST LIMIT 1),
i AS (
  SELECT CAST(COALESCE(SUM(invoice_amt) FILTER (WHERE status = 'OVERDUE'), 0) AS DECIMAL(28,2)) AS overdue,
         COALESCE(SUM(invoice_amt) FILTER (WHERE status = 'PAID'), 0) AS paid,
         SUM(invoice_amt) AS gross,
         COUNT(*) AS n
  FROM ar_invoices)
SELECT j.rev AS total_revenue, j.exp AS total_expense, CAST(j.rev - j.exp AS DECIMAL(29,2)) AS net_profit,
       i.overdue AS overdue_ar,
       CAST(i.paid AS DOUBLE) / NULLIF(CAST(i.gross AS DOUBLE), 0) * 100.0 AS collection_rate,
       (SELECT cost_centre FROM top) AS top_cost_centre,
       j.n AS gl_postings, i.n AS ar_invoices
FROM j, i
"""
