"""Period trend: margin, previous-period revenue, month-over-month change, rolling revenue.

The windows run over the monthly aggregate, one row per calendar month, never
over journal lines; that input is bounded by the calendar, so ordering it in
one partition is cheap at any journal size. Steps count rows, not calendar
months: a month without lines is skipped and December is followed by the
next January.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.accounts import DEFAULT_REVENUE_PREFIX, is_expense_account
from closebook.functions.calendar import period_label
from closebook.functions.numeric import mean_of, ratio_pct, round_half_even
from closebook.functions.order import report_order
from closebook.operators.ledger import period_measures, period_measures_of

MONTH_ORDER = ["fiscal_year", "month_num"]

PNL_TREND_COLUMNS = [
    "fiscal_year", "period", "month_num", "total_revenue", "total_expense", "net_profit",
    "margin_pct", "prev_revenue", "mom_variance", "mom_pct", "rolling_3m_rev",
]


def _order() -> Window:
    return Window.orderBy(*MONTH_ORDER)


def with_margin(pnl: DataFrame) -> DataFrame:
    """margin_pct = net_profit / total_revenue * 100, half to even at 2 places; null for zero revenue."""
    return pnl.withColumn("margin_pct", round_half_even(ratio_pct("net_profit", "total_revenue"), 2))


def with_previous_revenue(pnl: DataFrame) -> DataFrame:
    """prev_revenue = revenue of the preceding month present, null on the first."""
    return pnl.withColumn("prev_revenue", F.lag("total_revenue").over(_order()))


def with_mom_variance(pnl: DataFrame) -> DataFrame:
    """mom_variance = revenue - previous; mom_pct = variance / previous * 100 at 2 places, null for 0 or null."""
    if "prev_revenue" not in pnl.columns:
        pnl = with_previous_revenue(pnl)
    variance = F.col("total_revenue") - F.col("prev_revenue")
    return pnl.withColumns(
        {
            "mom_variance": variance,
            "mom_pct": round_half_even(ratio_pct(variance, "prev_revenue"), 2),
        }
    )


def with_rolling_revenue(pnl: DataFrame, periods: int = 3) -> DataFrame:
    """rolling_3m_rev = mean revenue of this row and up to ``periods - 1`` before it, at 0 places."""
    frame = _order().rowsBetween(-(periods - 1), Window.currentRow)
    mean = mean_of(F.sum("total_revenue").over(frame), F.count("total_revenue").over(frame))
    return pnl.withColumn(f"rolling_{periods}m_rev", round_half_even(mean, 0))


def dated_periods(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Monthly P&L rows with a date; the filter reaches the scan before aggregation."""
    return period_measures(journal.filter(F.col("post_date").isNotNull()), revenue_prefix)


def dated_periods_of(summary: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Monthly P&L rows with a date, from a ledger summary."""
    return period_measures_of(summary.filter(F.col("fiscal_year").isNotNull()), revenue_prefix)


def trend_from_periods(periods: DataFrame) -> DataFrame:
    """The full period report from monthly rows: margin, lag, variance and rolling mean."""
    report = with_rolling_revenue(with_mom_variance(with_margin(periods)))
    return report.select(*PNL_TREND_COLUMNS).orderBy(*MONTH_ORDER)


def pnl_trend(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Full period report: monthly P&L with margin, month-over-month change and rolling revenue."""
    return trend_from_periods(dated_periods(journal, revenue_prefix))


def pnl_trend_of(summary: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """The full period report from a ledger summary."""
    return trend_from_periods(dated_periods_of(summary, revenue_prefix))


def previous_period_revenue(journal: DataFrame) -> DataFrame:
    """Each month's revenue next to the preceding present month's revenue."""
    return (
        with_previous_revenue(dated_periods(journal))
        .select("fiscal_year", "period", "month_num", "total_revenue", "prev_revenue")
        .orderBy(*MONTH_ORDER)
    )


def mom_revenue_variance(journal: DataFrame) -> DataFrame:
    """Month-over-month revenue change, absolute and in percent."""
    return (
        with_mom_variance(dated_periods(journal))
        .select("fiscal_year", "period", "month_num", "total_revenue", "prev_revenue", "mom_variance", "mom_pct")
        .orderBy(*MONTH_ORDER)
    )


def rolling_revenue(journal: DataFrame, periods: int = 3) -> DataFrame:
    """Rolling mean of monthly revenue over ``periods`` rows."""
    return (
        with_rolling_revenue(dated_periods(journal), periods)
        .select("fiscal_year", "period", "month_num", "total_revenue", f"rolling_{periods}m_rev")
        .orderBy(*MONTH_ORDER)
    )


def period_margin(journal: DataFrame) -> DataFrame:
    """Net margin of every P&L row, the null-date row included."""
    return (
        with_margin(period_measures(journal))
        .select("fiscal_year", "period", "month_num", "total_revenue", "net_profit", "margin_pct")
        .orderBy(*report_order(["fiscal_year", "month_num"]))
    )


def with_share(report: DataFrame, count_col: str = "doc_count", places: int = 1) -> DataFrame:
    """share_pct = this row's count over the report's total count * 100, half to even.

    The total is a window over the whole report, which has one row per group.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return report.withColumn("share_pct", round_half_even(ratio_pct(count_col, total), places))


def cost_centre_expense_trend(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Monthly expense per cost centre with the change from the centre's previous month present.

    One row per cost centre as stored (null included) and calendar month with
    dated expense lines: expense (absolute amounts on expense accounts),
    prev_expense, expense_variance and variance_pct (half to even at 2
    places, null when the previous month is 0 or absent). The window is
    partitioned by cost centre over the per-centre monthly aggregate.
    """
    expense_lines = journal.filter(is_expense_account("gl_account", revenue_prefix) & F.col("post_date").isNotNull())
    monthly = expense_lines.groupBy(
        "cost_centre", F.year("post_date").alias("fiscal_year"), F.month("post_date").alias("month_num")
    ).agg(F.coalesce(F.sum(F.abs("amount_lc")), F.lit(0)).cast("decimal(28,2)").alias("expense"))
    order = Window.partitionBy("cost_centre").orderBy(*MONTH_ORDER)
    previous = F.lag("expense").over(order)
    return (
        monthly.withColumn("prev_expense", previous)
        .withColumn("expense_variance", F.col("expense") - F.col("prev_expense"))
        .withColumn("variance_pct", round_half_even(ratio_pct("expense_variance", "prev_expense"), 2))
        .select(
            "cost_centre", "fiscal_year", period_label("fiscal_year", "month_num").alias("period"), "month_num",
            "expense", "prev_expense", "expense_variance", "variance_pct",
        )
        .orderBy(*report_order(["cost_centre", *MONTH_ORDER]))
    )


# Reference SQL (DuckDB) for the trend reports.
_REV = "starts_with(gl_account, '4')"
_EXP = "gl_account IS NOT NULL AND NOT starts_with(gl_account, '4')"


def _monthly_sql(where: str) -> str:
    return f"""
SELECT CAST(year(post_date) AS INTEGER) AS fiscal_year,
       strftime(post_date, 'P%m/%Y') AS period,
       CAST(month(post_date) AS INTEGER) AS month_num,
       CAST(COALESCE(SUM(amount_lc) FILTER (WHERE {_REV}), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(COALESCE(SUM(abs(amount_lc)) FILTER (WHERE {_EXP}), 0) AS DECIMAL(28,2)) AS total_expense,
       CAST(SUM(amount_lc) AS DECIMAL(28,2)) AS net_profit
FROM gl_postings {where}
GROUP BY 1, 2, 3"""


def _round_sql(expr: str, places: int) -> str:
    scale = f"{10 ** places}.0"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


_PCT = "CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) * 100.0"

PNL_TREND_SQL = f"""
WITH m AS ({_monthly_sql("WHERE post_date IS NOT NULL")}),
w AS (
  SELECT *,
         LAG(total_revenue) OVER (ORDER BY fiscal_year, month_num) AS prev_revenue,
         CAST(SUM(total_revenue) OVER r AS DOUBLE) / COUNT(total_revenue) OVER r AS roll
  FROM m
  WINDOW r AS (ORDER BY fiscal_year, month_num ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT fiscal_year, period, month_num, total_revenue, total_expense, net_profit,
       {_round_sql(_PCT.format(a="net_profit", b="total_revenue"), 2)} AS margin_pct,
       prev_revenue,
       CAST(total_revenue - prev_revenue AS DECIMAL(29,2)) AS mom_variance,
       {_round_sql(_PCT.format(a="total_revenue - prev_revenue", b="prev_revenue"), 2)} AS mom_pct,
       {_round_sql("roll", 0)} AS rolling_3m_rev
FROM w
ORDER BY fiscal_year, month_num
"""

PREVIOUS_PERIOD_REVENUE_SQL = f"""
SELECT fiscal_year, period, month_num, total_revenue, prev_revenue FROM ({PNL_TREND_SQL})
"""

MOM_REVENUE_VARIANCE_SQL = f"""
SELECT fiscal_year, period, month_num, total_revenue, prev_revenue, mom_variance, mom_pct FROM ({PNL_TREND_SQL})
"""

ROLLING_3M_REVENUE_SQL = f"""
SELECT fiscal_year, period, month_num, total_revenue, rolling_3m_rev FROM ({PNL_TREND_SQL})
"""

PERIOD_MARGIN_SQL = f"""
SELECT fiscal_year, period, month_num, total_revenue, net_profit,
       {_round_sql(_PCT.format(a="net_profit", b="total_revenue"), 2)} AS margin_pct
FROM ({_monthly_sql("")})
ORDER BY fiscal_year NULLS LAST, month_num NULLS LAST
"""

COST_CENTRE_EXPENSE_TREND_SQL = f"""
WITH m AS (
  SELECT cost_centre, CAST(year(post_date) AS INTEGER) AS fiscal_year, CAST(month(post_date) AS INTEGER) AS month_num,
         CAST(COALESCE(SUM(abs(amount_lc)), 0) AS DECIMAL(28,2)) AS expense
  FROM gl_postings WHERE {_EXP} AND post_date IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT *, LAG(expense) OVER (PARTITION BY cost_centre ORDER BY fiscal_year, month_num) AS prev_expense FROM m)
SELECT cost_centre, fiscal_year, strftime(make_date(fiscal_year, month_num, 1), 'P%m/%Y') AS period, month_num,
       expense, prev_expense, CAST(expense - prev_expense AS DECIMAL(29,2)) AS expense_variance,
       {_round_sql(_PCT.format(a="expense - prev_expense", b="prev_expense"), 2)} AS variance_pct
FROM w
ORDER BY cost_centre NULLS LAST, fiscal_year, month_num
"""
