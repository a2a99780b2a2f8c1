"""Default row order of the grouped reports, as positions.

Text keys compare by Unicode code point (Spark compares UTF-8 bytes, which
orders the same way), so ' CC_SLS' precedes 'CC_FIN' and upper case precedes
lower case. Null measures and null keys come last; ties go to the smaller key.
Positions are numbered over each small report, never over journal lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.order import report_order
from closebook.operators import ledger, receivables
from closebook.operators.summary import ledger_summary


def _positions(report: DataFrame, name: str, key: str, order: list[Column]) -> DataFrame:
    return report.select(
        F.lit(name).alias("report"),
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        F.col(key).cast("string").alias("row_key"),
    )


def report_row_order(journal: DataFrame, invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per row of each of the six grouped reports: report, position from 1, row_key.

    The journal is summarised once and the small summary checkpointed; the
    five journal reports derive from it, so the journal is scanned once.
    """
    summary = ledger_summary(journal).checkpoint(eager=True)
    parts = [
        _positions(
            ledger.period_measures_of(summary), "pnl_by_period", "period",
            report_order(["fiscal_year", "month_num"]),
        ),
        _positions(
            ledger.account_balances_of(summary), "trial_balance", "gl_account",
            report_order("gl_account"),
        ),
        _positions(
            receivables.receivables_by_centre(invoices, as_of), "ar_ageing_buckets", "profit_centre",
            report_order("profit_centre"),
        ),
        _positions(
            ledger.cost_centre_expenses_of(summary), "cost_centre_expenses", "cost_centre",
            report_order("cost_centre", "total_expense"),
        ),
        _positions(
            ledger.profit_centre_pnl_of(summary), "profit_centre_pnl", "profit_centre",
            report_order("profit_centre", "revenue"),
        ),
        _positions(
            ledger.doc_type_distribution_of(summary), "doc_type_distribution", "doc_type",
            report_order("doc_type", "doc_count"),
        ),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Reference SQL (DuckDB) for the default row order.
REPORT_ROW_ORDER_SQL = f"""
SELECT 'pnl_by_period' AS report,
       CAST(ROW_NUMBER() OVER (ORDER BY fiscal_year NULLS LAST, month_num NULLS LAST) AS INTEGER) AS position,
       period AS row_key
FROM ({ledger.PNL_BY_PERIOD_SQL})
UNION ALL
SELECT 'trial_balance', CAST(ROW_NUMBER() OVER (ORDER BY gl_account NULLS LAST) AS INTEGER), gl_account
FROM (SELECT DISTINCT gl_account FROM gl_postings)
UNION ALL
SELECT 'ar_ageing_buckets', CAST(ROW_NUMBER() OVER (ORDER BY profit_centre NULLS LAST) AS INTEGER), profit_centre
FROM (SELECT DISTINCT profit_centre FROM ar_invoices)
UNION ALL
SELECT 'cost_centre_expenses',
       CAST(ROW_NUMBER() OVER (ORDER BY total_expense DESC NULLS LAST, cost_centre NULLS LAST) AS INTEGER),
       cost_centre
FROM ({ledger.COST_CENTRE_EXPENSES_SQL})
UNION ALL
SELECT 'profit_centre_pnl',
       CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, profit_centre NULLS LAST) AS INTEGER),
       profit_centre
FROM ({ledger.PROFIT_CENTRE_PNL_SQL})
UNION ALL
SELECT 'doc_type_distribution',
       CAST(ROW_NUMBER() OVER (ORDER BY doc_count DESC NULLS LAST, doc_type NULLS LAST) AS INTEGER),
       doc_type
FROM ({ledger.DOC_TYPE_DISTRIBUTION_SQL})
"""
