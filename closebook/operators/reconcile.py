"""Cross-checks that the close reports agree with each other.

Each side of each check is a total over one report. The sides are stacked as
(check, side, value) rows and folded by one small aggregate, so no join is
needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators import kpis, ledger, receivables
from closebook.operators.summary import REPORT_PARTS, ledger_summary

TOTAL = "decimal(38,2)"


def _side(report: DataFrame, check: str, side: str, value) -> DataFrame:
    return report.agg(F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL).alias("value")).select(
        F.lit(check).alias("check_name"), F.lit(side).alias("side"), "value"
    )


def close_reconciliation(journal: DataFrame, invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per check: check_name, left_value, right_value, passed (exact equality).

    Nulls in a sum count as 0. On consistent reports every check passes. The
    journal is summarised and the invoices aggregated per centre once; every
    report side derives from those two small results.
    """
    summary = ledger_summary(journal, (*REPORT_PARTS, "cost_centre_month")).checkpoint(eager=True)
    by_centre = receivables.receivables_by_centre(invoices, as_of).checkpoint(eager=True)
    periods = ledger.period_measures_of(summary)
    bucket_total = (
        F.col("current_amt") + F.col("days_1_30") + F.col("days_31_60") + F.col("over_60")
    )
    sides = [
        _side(periods, "net_period_vs_account", "left", F.col("net_profit")),
        _side(ledger.account_balances_of(summary), "net_period_vs_account", "right", F.col("balance")),
        _side(periods, "net_period_vs_profit_centre", "left", F.col("net_profit")),
        _side(ledger.profit_centre_pnl_of(summary), "net_period_vs_profit_centre", "right", F.col("net")),
        _side(periods, "expense_period_vs_cost_centre", "left", F.col("total_expense")),
        _side(ledger.cost_centre_expenses_of(summary), "expense_period_vs_cost_centre", "right", F.col("total_expense")),
        _side(periods, "expense_period_vs_kpi", "left", F.col("total_expense")),
        _side(kpis.executive_kpis_of(summary, by_centre), "expense_period_vs_kpi", "right", F.col("total_expense")),
        _side(periods.filter(F.col("period").isNotNull()), "expense_dated_vs_pivot", "left", F.col("total_expense")),
        _side(_matrix_totals(summary), "expense_dated_vs_pivot", "right", F.col("cells")),
        _side(by_centre, "ageing_vs_invoices", "left", bucket_total),
        _side(invoices.filter(F.col("due_date").isNotNull()), "ageing_vs_invoices", "right", F.col("invoice_amt")),
    ]
    stacked = sides[0]
    for part in sides[1:]:
        stacked = stacked.unionByName(part)
    folded = stacked.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "left", F.col("value"))).alias("left_value"),
        F.max(F.when(F.col("side") == "right", F.col("value"))).alias("right_value"),
    )
    return folded.withColumn("passed", F.col("left_value") == F.col("right_value")).orderBy("check_name")


def _matrix_totals(summary: DataFrame) -> DataFrame:
    """Sum of every cell of the cost centre by month matrix, one row per centre."""
    matrix = ledger.expense_matrix_of(summary, months=list(range(1, 13)))
    cells = [F.col(c) for c in matrix.columns if c != "cost_centre"]
    total = cells[0]
    for cell in cells[1:]:
        total = total + cell
    return matrix.select(total.alias("cells"))


# Reference SQL (DuckDB) for the cross-checks.
_MONTH_SUM = " + ".join(f'"{m}"' for m in ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"))

CLOSE_RECONCILIATION_SQL = f"""
WITH p AS ({ledger.PNL_BY_PERIOD_SQL}),
tb AS ({ledger.TRIAL_BALANCE_SQL}),
pc AS ({ledger.PROFIT_CENTRE_PNL_SQL}),
cc AS ({ledger.COST_CENTRE_EXPENSES_SQL}),
k AS ({kpis.EXECUTIVE_KPIS_SQL}),
m AS ({ledger.COST_CENTRE_MONTH_EXPENSE_SQL}),
ag AS ({receivables.AR_AGEING_BUCKETS_SQL}),
checks AS (
  SELECT 'net_period_vs_account' AS check_name,
         (SELECT COALESCE(SUM(net_profit), 0) FROM p) AS l, (SELECT COALESCE(SUM(balance), 0) FROM tb) AS r
  UNION ALL SELECT 'net_period_vs_profit_centre',
         (SELECT COALESCE(SUM(net_profit), 0) FROM p), (SELECT COALESCE(SUM(net), 0) FROM pc)
  UNION ALL SELECT 'expense_period_vs_cost_centre',
         (SELECT COALESCE(SUM(total_expense), 0) FROM p), (SELECT COALESCE(SUM(total_expense), 0) FROM cc)
  UNION ALL SELECT 'expense_period_vs_kpi',
         (SELECT COALESCE(SUM(total_expense), 0) FROM p), (SELECT COALESCE(SUM(total_expense), 0) FROM k)
  UNION ALL SELECT 'expense_dated_vs_pivot',
         (SELECT COALESCE(SUM(total_expense), 0) FROM p WHERE period IS NOT NULL),
         (SELECT COALESCE(SUM({_MONTH_SUM}), 0) FROM m)
  UNION ALL SELECT 'ageing_vs_invoices',
         (SELECT COALESCE(SUM(current_amt + days_1_30 + days_31_60 + over_60), 0) FROM ag),
         (SELECT COALESCE(SUM(invoice_amt), 0) FROM ar_invoices WHERE due_date IS NOT NULL)
)
SELECT check_name, CAST(l AS DECIMAL(38,2)) AS left_value, CAST(r AS DECIMAL(38,2)) AS right_value, l = r AS passed
FROM checks ORDER BY check_name
"""
