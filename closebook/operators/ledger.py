"""Grouped ledger reports: P&L by period, trial balance, centre and document-type breakdowns.

Each report is defined over summary rows (``closebook.operators.summary``):
``*_of(summary)`` computes it from the aggregated ledger summary or from
per-line summary rows alike, and the journal-level function of the same name
aggregates the lines directly in one grouped aggregate. Spark aggregates each
input partition before the shuffle, so a hot account or centre costs one row
per partition.
Reports come back in their default row order; they have one row per key, so
that final sort is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.accounts import DEFAULT_REVENUE_PREFIX, is_expense_account, is_revenue_account
from closebook.functions.calendar import MONTH_ABBREVIATIONS, period_label
from closebook.functions.labels import doc_type_label
from closebook.functions.numeric import mean_of
from closebook.functions.order import report_order
from closebook.operators.lookup import lookup_join
from closebook.operators.summary import part_of, summary_rows
from closebook.sources.schemas import MONEY_SUM


def _money(total) -> F.Column:
    return total.cast(MONEY_SUM)


def _zero_if_none(total) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)


def _revenue(prefix: str) -> F.Column:
    """Signed revenue of a summary row, null on other accounts."""
    return F.when(is_revenue_account("gl_account", prefix), F.col("amount_sum"))


def _expense(prefix: str, measure: str = "abs_sum") -> F.Column:
    """A measure of a summary row on an expense account, null on other accounts."""
    return F.when(is_expense_account("gl_account", prefix), F.col(measure))


# Period P&L


def period_measures_of(summary: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Revenue, expense and net per calendar year and month, unordered.

    Revenue sums signed amounts on revenue accounts; expense sums absolute
    amounts on expense accounts, so a positive expense line adds; net is the
    signed sum of every line, null-account lines included. Null dates form one
    group with null keys.
    """
    return (
        part_of(summary, "period").groupBy("fiscal_year", "month_num")
        .agg(
            _zero_if_none(F.sum(_revenue(revenue_prefix))).alias("total_revenue"),
            _zero_if_none(F.sum(_expense(revenue_prefix))).alias("total_expense"),
            _money(F.sum("amount_sum")).alias("net_profit"),
        )
        .select(
            "fiscal_year",
            period_label("fiscal_year", "month_num").alias("period"),
            "month_num",
            "total_revenue",
            "total_expense",
            "net_profit",
        )
    )


def period_measures(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Monthly P&L rows of a journal, unordered."""
    return period_measures_of(summary_rows(journal), revenue_prefix)


def pnl_by_period(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Profit and loss per calendar month, in year and month order, the null-date row last."""
    return period_measures(journal, revenue_prefix).orderBy(*report_order(["fiscal_year", "month_num"]))


# Trial balance


def account_balances_of(summary: DataFrame) -> DataFrame:
    """Balance, posting count and mean absolute posting per account code as stored, unordered."""
    return part_of(summary, "account").groupBy("gl_account").agg(
        _money(F.sum("amount_sum")).alias("balance"),
        F.sum("line_count").cast("long").alias("posting_count"),
        mean_of(F.sum("abs_sum"), F.sum("amount_count")).alias("avg_posting_amt"),
    )


def account_balances(journal: DataFrame) -> DataFrame:
    return account_balances_of(summary_rows(journal))


def trial_balance_of(summary: DataFrame, accounts: DataFrame) -> DataFrame:
    """Trial balance from a summary; only the per-account result meets the chart of accounts."""
    balances = lookup_join(account_balances_of(summary), accounts.select("gl_account", "gl_desc"), "gl_account")
    return balances.select(
        "gl_account", "gl_desc", "balance", "posting_count", "avg_posting_amt"
    ).orderBy(*report_order("gl_account"))


def trial_balance(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Signed balance, count and mean absolute posting per account, with its description.

    Postings are single-sided, so balances need not total zero.
    """
    return trial_balance_of(summary_rows(journal), accounts)


# Cost centres


def cost_centre_expenses_of(summary: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Expense total, count and mean per cost centre as stored, largest total first.

    Every centre appears, including ones with only revenue or null-account
    lines: their total and mean are null and their count 0. Ties go to the
    smaller code.
    """
    return (
        part_of(summary, "cost_centre").groupBy("cost_centre")
        .agg(
            _money(F.sum(_expense(revenue_prefix))).alias("total_expense"),
            _zero_if_none(F.sum(_expense(revenue_prefix, "line_count"))).cast("long").alias("posting_count"),
            mean_of(F.sum(_expense(revenue_prefix)), F.sum(_expense(revenue_prefix, "amount_count"))).alias(
                "avg_expense"
            ),
        )
        .orderBy(*report_order("cost_centre", "total_expense"))
    )


def cost_centre_expenses(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    return cost_centre_expenses_of(summary_rows(journal), revenue_prefix)


def top_cost_centre_of(summary: DataFrame, n: int = 1, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """The ``n`` cost centres with the highest expense, ranked from 1.

    Null totals rank last and ties go to the smaller code, a null code last.
    The rank filter runs over the small per-centre result.
    """
    order = Window.orderBy(*report_order("cost_centre", "total_expense"))
    ranked = cost_centre_expenses_of(summary, revenue_prefix).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select(
        "rank", "cost_centre", "total_expense", "posting_count", "avg_expense"
    )


def top_cost_centre(journal: DataFrame, n: int = 1, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    return top_cost_centre_of(summary_rows(journal), n, revenue_prefix)


# Profit centres


def profit_centre_pnl_of(summary: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Revenue, expense and net per profit centre as stored, highest revenue first.

    Net is the signed sum of every line and need not equal revenue - expense.
    """
    return (
        part_of(summary, "profit_centre").groupBy("profit_centre")
        .agg(
            _zero_if_none(F.sum(_revenue(revenue_prefix))).alias("revenue"),
            _zero_if_none(F.sum(_expense(revenue_prefix))).alias("expense"),
            _money(F.sum("amount_sum")).alias("net"),
        )
        .orderBy(*report_order("profit_centre", "revenue"))
    )


def profit_centre_pnl(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    return profit_centre_pnl_of(summary_rows(journal), revenue_prefix)


# Document types


def doc_type_distribution_of(summary: DataFrame) -> DataFrame:
    """Line count and absolute volume per document type as stored, most frequent first."""
    return (
        part_of(summary, "doc_type").groupBy("doc_type")
        .agg(
            F.sum("line_count").cast("long").alias("doc_count"),
            _money(F.sum("abs_sum")).alias("total_amount"),
        )
        .select("doc_type", doc_type_label("doc_type").alias("doc_desc"), "doc_count", "total_amount")
        .orderBy(*report_order("doc_type", "doc_count"))
    )


def doc_type_distribution(journal: DataFrame) -> DataFrame:
    return doc_type_distribution_of(summary_rows(journal))


def doc_type_labels(journal: DataFrame) -> DataFrame:
    """Each document type code present, null included, with its label."""
    return journal.select("doc_type").distinct().select("doc_type", doc_type_label("doc_type").alias("doc_desc"))


# Duplicates


def journal_duplicates(journal: DataFrame) -> DataFrame:
    """Document numbers delivered more than once, with their row counts."""
    return journal.groupBy("doc_no").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def unmapped_accounts(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account codes posted to but missing from the chart of accounts, with their lines and amounts.

    Codes compare exactly as stored, so '401000 ' and '4O1000' are unmapped;
    null codes are listed as one row. The journal is aggregated per code
    first; only that small result meets the chart, in an anti join.
    """
    per_code = journal.groupBy("gl_account").agg(
        F.count(F.lit(1)).alias("line_count"),
        _money(F.sum("amount_lc")).alias("balance"),
        _money(F.sum(F.abs("amount_lc"))).alias("abs_amount"),
    )
    chart = accounts.select("gl_account")
    return per_code.join(chart, on="gl_account", how="left_anti").orderBy(*report_order("gl_account"))


# Expense matrix


def expense_matrix_of(
    summary: DataFrame,
    revenue_prefix: str = DEFAULT_REVENUE_PREFIX,
    months: list[int] | None = None,
) -> DataFrame:
    """Absolute expense by cost centre (rows) and month name (columns, calendar order).

    A month keys on its name only, so the same month of different years adds
    up. Centres without dated expense lines are absent; a cell with no expense
    is 0. With ``months=None`` the columns are the months that have any dated
    expense line: per centre, twelve conditional sums and twelve line counts
    are computed in one aggregate, that small result is checkpointed and the
    counts decide which month columns to keep.
    """
    expense_rows = part_of(summary, "cost_centre_month").filter(
        is_expense_account("gl_account", revenue_prefix) & F.col("month_num").isNotNull()
    )
    measures = []
    for m in range(1, 13):
        in_month = F.col("month_num") == m
        measures.append(F.sum(F.when(in_month, F.col("abs_sum"))).alias(f"amount_{m}"))
        measures.append(F.sum(F.when(in_month, F.col("line_count"))).alias(f"lines_{m}"))
    per_centre = expense_rows.groupBy("cost_centre").agg(*measures)
    if months is None:
        per_centre = per_centre.checkpoint(eager=True)
        totals = per_centre.agg(*[F.sum(f"lines_{m}").alias(f"m{m}") for m in range(1, 13)]).first()
        months = [m for m in range(1, 13) if totals is not None and (totals[f"m{m}"] or 0) > 0]
    cells = [
        _zero_if_none(F.col(f"amount_{m}")).alias(MONTH_ABBREVIATIONS[m - 1]) for m in sorted(months)
    ]
    return per_centre.select("cost_centre", *cells).orderBy(*report_order("cost_centre"))


def expense_matrix(
    journal: DataFrame,
    revenue_prefix: str = DEFAULT_REVENUE_PREFIX,
    months: list[int] | None = None,
) -> DataFrame:
    return expense_matrix_of(summary_rows(journal), revenue_prefix, months)


# Reference SQL (DuckDB) for the grouped ledger reports.
_REV = "starts_with(gl_account, '4')"
_EXP = "gl_account IS NOT NULL AND NOT starts_with(gl_account, '4')"

PNL_BY_PERIOD_SQL = f"""
SELECT CAST(year(post_date) AS INTEGER) AS fiscal_year,
       strftime(post_date, 'P%m/%Y') AS period,
       CAST(month(post_date) AS INTEGER) AS month_num,
       CAST(COALESCE(SUM(amount_lc) FILTER (WHERE {_REV}), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(COALESCE(SUM(abs(amount_lc)) FILTER (WHERE {_EXP}), 0) AS DECIMAL(28,2)) AS total_expense,
       CAST(SUM(amount_lc) AS DECIMAL(28,2)) AS net_profit
FROM gl_postings
GROUP BY 1, 2, 3
ORDER BY fiscal_year NULLS LAST, month_num NULLS LAST
"""

TRIAL_BALANCE_SQL = """
SELECT t.gl_account, a.gl_desc, t.balance, t.posting_count, t.avg_posting_amt
FROM (SELECT gl_account,
             CAST(SUM(amount_lc) AS DECIMAL(28,2)) AS balance,
             COUNT(doc_no) AS posting_count,
             CAST(SUM(abs(amount_lc)) AS DOUBLE) / NULLIF(COUNT(amount_lc), 0) AS avg_posting_amt
      FROM gl_postings GROUP BY gl_account) t
LEFT JOIN gl_accounts a ON t.gl_account = a.gl_account
ORDER BY t.gl_account NULLS LAST
"""

COST_CENTRE_EXPENSES_SQL = f"""
SELECT cost_centre,
       CAST(SUM(abs(amount_lc)) FILTER (WHERE {_EXP}) AS DECIMAL(28,2)) AS total_expense,
       COUNT(*) FILTER (WHERE {_EXP}) AS posting_count,
       CAST(SUM(abs(amount_lc)) FILTER (WHERE {_EXP}) AS DOUBLE)
           / NULLIF(COUNT(amount_lc) FILTER (WHERE {_EXP}), 0) AS avg_expense
FROM gl_postings
GROUP BY cost_centre
ORDER BY total_expense DESC NULLS LAST, cost_centre NULLS LAST
"""

TOP_COST_CENTRE_SQL = f"""
SELECT CAST(1 AS INTEGER) AS rank, * FROM ({COST_CENTRE_EXPENSES_SQL}) LIMIT 1
"""

PROFIT_CENTRE_PNL_SQL = f"""
SELECT profit_centre,
       CAST(COALESCE(SUM(amount_lc) FILTER (WHERE {_REV}), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COALESCE(SUM(abs(amount_lc)) FILTER (WHERE {_EXP}), 0) AS DECIMAL(28,2)) AS expense,
       CAST(SUM(amount_lc) AS DECIMAL(28,2)) AS net
FROM gl_postings
GROUP BY profit_centre
ORDER BY revenue DESC NULLS LAST, profit_centre NULLS LAST
"""

_DOC_DESC = """CASE doc_type WHEN 'SA' THEN 'GL Transfer' WHEN 'DR' THEN 'Customer Invoice'
            WHEN 'KR' THEN 'Vendor Invoice' WHEN 'AB' THEN 'Asset Posting' END"""

DOC_TYPE_DISTRIBUTION_SQL = f"""
SELECT doc_type, {_DOC_DESC} AS doc_desc,
       COUNT(doc_no) AS doc_count,
       CAST(SUM(abs(amount_lc)) AS DECIMAL(28,2)) AS total_amount
FROM gl_postings
GROUP BY doc_type
ORDER BY doc_count DESC, doc_type NULLS LAST
"""

DOC_TYPE_LABELS_SQL = f"SELECT doc_type, {_DOC_DESC} AS doc_desc FROM (SELECT DISTINCT doc_type FROM gl_postings)"

JOURNAL_DUPLICATE_CHECK_SQL = """
SELECT doc_no, COUNT(*) AS copies FROM gl_postings GROUP BY doc_no HAVING COUNT(*) > 1
"""

_MONTH_CELLS = ",\n       ".join(
    f"CAST(COALESCE(SUM(abs(amount_lc)) FILTER (WHERE month(post_date) = {m}), 0) AS DECIMAL(28,2)) AS \"{name}\""
    for m, name in enumerate(MONTH_ABBREVIATIONS, start=1)
)

COST_CENTRE_MONTH_EXPENSE_SQL = f"""
SELECT cost_centre,
       {_MONTH_CELLS}
FROM gl_postings
WHERE {_EXP} AND post_date IS NOT NULL
GROUP BY cost_centre
ORDER BY cost_centre NULLS LAST
"""

UNMAPPED_ACCOUNTS_SQL = """
SELECT gl_account, COUNT(*) AS line_count,
       CAST(SUM(amount_lc) AS DECIMAL(28,2)) AS balance,
       CAST(SUM(abs(amount_lc)) AS DECIMAL(28,2)) AS abs_amount
FROM gl_postings
WHERE gl_account IS NULL OR gl_account NOT IN (SELECT gl_account FROM gl_accounts)
GROUP BY gl_account
ORDER BY gl_account NULLS LAST
"""
