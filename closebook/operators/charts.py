"""Data behind the close dashboard: amounts in millions, flags, labels and shares.

Each chart reads one report; nothing here touches journal lines directly
beyond what that report already aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.calendar import MONTH_ABBREVIATIONS
from closebook.functions.labels import millions_label, percent_label
from closebook.functions.numeric import in_millions
from closebook.functions.order import report_order
from closebook.operators import ledger, receivables, trend


def amounts_in_millions(report: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace amount columns by their value in millions as double: ``{source: new name}``."""
    converted = {source: in_millions(source).alias(target) for source, target in columns.items()}
    return report.select([converted.get(c, F.col(c)) for c in report.columns])


def with_profit_flag(report: DataFrame, column: str, flag: str = "is_profit") -> DataFrame:
    """Add ``flag`` = ``column`` >= 0 (null when the column is null)."""
    return report.withColumn(flag, F.col(column) >= 0)


def monthly_pnl_chart_data(journal: DataFrame) -> DataFrame:
    """Monthly revenue, expense and net in millions with margin and a profit flag."""
    report = amounts_in_millions(
        trend.pnl_trend(journal),
        {"total_revenue": "revenue_m", "total_expense": "expense_m", "net_profit": "net_profit_m"},
    )
    return with_profit_flag(report, "net_profit_m").select(
        "fiscal_year", "period", "month_num", "revenue_m", "expense_m", "net_profit_m", "margin_pct", "is_profit"
    ).orderBy(*trend.MONTH_ORDER)


def accounts_by_balance(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Trial balance from the most negative balance to the most positive, with positions."""
    order = Window.orderBy(F.asc_nulls_last("balance"), *report_order("gl_account"))
    return (
        ledger.trial_balance(journal, accounts)
        .withColumn("position", F.row_number().over(order))
        .select("position", "gl_account", "gl_desc", "balance", "posting_count", "avg_posting_amt")
        .orderBy("position")
    )


def account_balance_chart_data(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balances in millions, ordered, flagged (balance >= 0) and labelled ('₹-12.3M')."""
    report = with_profit_flag(accounts_by_balance(journal, accounts), "balance")
    return report.select(
        "position",
        "gl_account",
        "gl_desc",
        in_millions("balance").alias("balance_m"),
        "is_profit",
        millions_label("balance").alias("balance_label"),
    )


def cost_centre_heatmap_data(journal: DataFrame) -> DataFrame:
    """The cost centre by month expense matrix in millions."""
    matrix = ledger.expense_matrix(journal)
    return matrix.select(
        "cost_centre", *[in_millions(c).alias(c) for c in matrix.columns if c != "cost_centre"]
    )


def profit_centre_chart_data(journal: DataFrame) -> DataFrame:
    """Revenue, expense and net per profit centre in millions with a profit flag."""
    report = with_profit_flag(ledger.profit_centre_pnl(journal), "net")
    return amounts_in_millions(report, {"revenue": "revenue_m", "expense": "expense_m", "net": "net_m"})


def ageing_collection_chart_data(invoices: DataFrame, as_of: dt.date | str, target: float = 80.0) -> DataFrame:
    """Ageing buckets in millions, collection rate, its whole-percent label and the target check.

    Buckets and rate come from the same per-centre aggregate, so no join is needed.
    """
    measures = receivables.receivables_by_centre(invoices, as_of).select(
        "profit_centre", "current_amt", "days_1_30", "days_31_60", "over_60", *receivables.scorecard_columns()
    )
    return measures.select(
        "profit_centre",
        in_millions("current_amt").alias("current_m"),
        in_millions("days_1_30").alias("days_1_30_m"),
        in_millions("days_31_60").alias("days_31_60_m"),
        in_millions("over_60").alias("over_60_m"),
        "collection_rate",
        percent_label("collection_rate", 0).alias("rate_label"),
        (F.col("collection_rate") >= F.lit(float(target))).alias("meets_target"),
    ).orderBy(*report_order("profit_centre"))


def revenue_trend_chart_data(journal: DataFrame) -> DataFrame:
    """Monthly revenue and its three-month rolling mean in millions."""
    return trend.pnl_trend(journal).select(
        "fiscal_year",
        "period",
        "month_num",
        in_millions("total_revenue").alias("revenue_m"),
        in_millions("rolling_3m_rev").alias("rolling_3m_rev_m"),
    ).orderBy(*trend.MONTH_ORDER)


def doc_type_share(journal: DataFrame) -> DataFrame:
    """Document type distribution with each type's share of all lines, one decimal."""
    return trend.with_share(ledger.doc_type_distribution(journal)).orderBy(*report_order("doc_type", "doc_count"))


# Reference SQL (DuckDB) for the chart data.
ACCOUNTS_BY_BALANCE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY balance NULLS LAST, gl_account NULLS LAST) AS INTEGER) AS position,
       gl_account, gl_desc, balance, posting_count, avg_posting_amt
FROM ({ledger.TRIAL_BALANCE_SQL})
ORDER BY position
"""

MONTHLY_PNL_CHART_DATA_SQL = f"""
SELECT fiscal_year, period, month_num,
       CAST(total_revenue AS DOUBLE) / 1000000.0 AS revenue_m,
       CAST(total_expense AS DOUBLE) / 1000000.0 AS expense_m,
       CAST(net_profit AS DOUBLE) / 1000000.0 AS net_profit_m,
       margin_pct,
       CAST(net_profit AS DOUBLE) / 1000000.0 >= 0 AS is_profit
FROM ({trend.PNL_TREND_SQL})
"""

REVENUE_TREND_CHART_DATA_SQL = f"""
SELECT fiscal_year, period, month_num,
       CAST(total_revenue AS DOUBLE) / 1000000.0 AS revenue_m,
       rolling_3m_rev / 1000000.0 AS rolling_3m_rev_m
FROM ({trend.PNL_TREND_SQL})
"""

PROFIT_CENTRE_CHART_DATA_SQL = f"""
SELECT profit_centre,
       CAST(revenue AS DOUBLE) / 1000000.0 AS revenue_m,
       CAST(expense AS DOUBLE) / 1000000.0 AS expense_m,
       CAST(net AS DOUBLE) / 1000000.0 AS net_m,
       net >= 0 AS is_profit
FROM ({ledger.PROFIT_CENTRE_PNL_SQL})
"""

DOC_TYPE_SHARE_SQL = f"""
SELECT *, round_even(CAST(doc_count AS DOUBLE) / CAST(SUM(doc_count) OVER () AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 + 0.0
          AS share_pct
FROM ({ledger.DOC_TYPE_DISTRIBUTION_SQL})
"""

COST_CENTRE_HEATMAP_DATA_SQL = "SELECT cost_centre, " + ", ".join(
    f'CAST("{name}" AS DOUBLE) / 1000000.0 AS "{name}"' for name in MONTH_ABBREVIATIONS
) + f" FROM ({ledger.COST_CENTRE_MONTH_EXPENSE_SQL})"

AGEING_COLLECTION_CHART_DATA_SQL = f"""
SELECT a.profit_centre,
       CAST(a.current_amt AS DOUBLE) / 1000000.0 AS current_m,
       CAST(a.days_1_30 AS DOUBLE) / 1000000.0 AS days_1_30_m,
       CAST(a.days_31_60 AS DOUBLE) / 1000000.0 AS days_31_60_m,
       CAST(a.over_60 AS DOUBLE) / 1000000.0 AS over_60_m,
       s.collection_rate,
       CAST(CAST(round_even(s.collection_rate, 0) AS BIGINT) AS VARCHAR) || '%' AS rate_label,
       s.collection_rate >= 80.0 AS meets_target
FROM ({receivables.AR_AGEING_BUCKETS_SQL}) a
JOIN ({receivables.COLLECTION_SCORECARD_SQL}) s ON a.profit_centre IS NOT DISTINCT FROM s.profit_centre
"""
