"""Row-level enrichment of journal lines and invoices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.accounts import DEFAULT_REVENUE_PREFIX, is_revenue_account
from closebook.functions.calendar import month_label, period_label
from closebook.operators.lookup import lookup_join
from closebook.sources.schemas import ENRICHED_INVOICE_COLUMNS, ENRICHED_JOURNAL_COLUMNS, MONEY


def with_calendar(journal: DataFrame, date_col: str = "post_date") -> DataFrame:
    """Add period ('P03/2024'), fiscal_year, month ('Mar-2024') and month_num from the posting date.

    The fiscal year is the calendar year of the date. All four are null for a
    null date.
    """
    year = F.year(date_col)
    month = F.month(date_col)
    return journal.withColumns(
        {
            "period": period_label(year, month),
            "fiscal_year": year,
            "month": month_label(year, month),
            "month_num": month,
        }
    )


def with_ledger_defaults(journal: DataFrame, company_code: str = "1000", currency: str = "INR") -> DataFrame:
    """Stamp a constant company code and currency on lines from a source that lacks them."""
    return journal.withColumns({"company_code": F.lit(company_code), "currency": F.lit(currency)})


def classify_accounts(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Add is_revenue (1 when the code starts with the prefix, else 0) and is_expense = 1 - is_revenue.

    Both are null for a null account.
    """
    revenue = is_revenue_account("gl_account", revenue_prefix).cast("int")
    return journal.withColumns({"is_revenue": revenue, "is_expense": F.lit(1) - revenue})


def sign_amounts(
    postings: DataFrame,
    magnitude_col: str = "magnitude",
    revenue_prefix: str = DEFAULT_REVENUE_PREFIX,
) -> DataFrame:
    """Turn unsigned magnitudes into amount_lc: positive on revenue accounts, negative otherwise.

    A null account counts as expense; a null magnitude gives a null amount.
    """
    magnitude = F.col(magnitude_col).cast(MONEY)
    revenue = F.coalesce(is_revenue_account("gl_account", revenue_prefix), F.lit(False))
    return postings.withColumn("amount_lc", F.when(revenue, magnitude).otherwise(-magnitude))


def overdue_days(as_of: dt.date | str, due_col: str = "due_date"):
    """Days from the due date to ``as_of``, floored at 0; null for a null due date."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col(due_col))
    # when/otherwise keeps a null due date null, where greatest() would give 0.
    return F.when(days < 0, F.lit(0)).otherwise(days)


def with_overdue_days(invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Add overdue_days at ``as_of`` for every invoice, paid ones included."""
    return invoices.withColumn("overdue_days", overdue_days(as_of))


def paid_amount():
    """The full invoice amount when the status is exactly 'PAID', otherwise 0."""
    return F.when(F.col("status") == "PAID", F.col("invoice_amt")).otherwise(F.lit(0).cast(MONEY))


def with_paid_amount(invoices: DataFrame) -> DataFrame:
    """Add paid_amt: all of the invoice when paid, otherwise nothing."""
    return invoices.withColumn("paid_amt", paid_amount())


def with_account_description(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach gl_desc by exact account code, keeping lines whose code is unknown or null.

    Output keeps the journal's column order with gl_desc appended.
    """
    chart = accounts.select("gl_account", "gl_desc")
    joined = lookup_join(journal, chart, "gl_account")
    return joined.select(*journal.columns, "gl_desc")


def enrich_journal(journal: DataFrame, accounts: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """The 17-column journal fact: description, calendar labels and revenue/expense flags."""
    described = with_account_description(journal, accounts)
    return classify_accounts(with_calendar(described), revenue_prefix).select(*ENRICHED_JOURNAL_COLUMNS)


def enrich_invoices(invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The 8-column invoice fact: paid amount and days overdue at ``as_of``."""
    return with_overdue_days(with_paid_amount(invoices), as_of).select(*ENRICHED_INVOICE_COLUMNS)


# Reference SQL (DuckDB) for the enrichment steps over the input tables.
JOURNAL_CALENDAR_LABELS_SQL = """
SELECT doc_no, post_date,
       strftime(post_date, 'P%m/%Y') AS period,
       CAST(year(post_date) AS INTEGER) AS fiscal_year,
       strftime(post_date, '%b-%Y') AS month,
       CAST(month(post_date) AS INTEGER) AS month_num
FROM gl_postings
"""

ACCOUNT_CLASSIFICATION_SQL = """
SELECT doc_no, gl_account,
       CAST(starts_with(gl_account, '4') AS INTEGER) AS is_revenue,
       1 - CAST(starts_with(gl_account, '4') AS INTEGER) AS is_expense
FROM gl_postings
"""

INVOICE_OVERDUE_DAYS_SQL = """
SELECT invoice_no, due_date,
       CAST(CASE WHEN date_diff('day', due_date, DATE '2024-12-31') < 0 THEN 0
                 ELSE date_diff('day', due_date, DATE '2024-12-31') END AS INTEGER) AS overdue_days
FROM ar_invoices
"""

INVOICE_PAID_AMOUNT_SQL = """
SELECT invoice_no, status,
       CAST(CASE WHEN status = 'PAID' THEN invoice_amt ELSE 0 END AS DECIMAL(18,2)) AS paid_amt
FROM ar_invoices
"""

ACCOUNT_DESCRIPTION_LOOKUP_SQL = """
SELECT p.doc_no, p.gl_account, a.gl_desc
FROM gl_postings p LEFT JOIN gl_accounts a ON p.gl_account = a.gl_account
"""

ENRICHED_JOURNAL_SQL = """
SELECT p.doc_no, p.post_date,
       strftime(p.post_date, 'P%m/%Y') AS period,
       CAST(year(p.post_date) AS INTEGER) AS fiscal_year,
       p.company_code, p.gl_account, a.gl_desc, p.cost_centre, p.profit_centre, p.amount_lc,
       p.currency, p.doc_type, p.cleared,
       strftime(p.post_date, '%b-%Y') AS month,
       CAST(month(p.post_date) AS INTEGER) AS month_num,
       CAST(starts_with(p.gl_account, '4') AS INTEGER) AS is_revenue,
       1 - CAST(starts_with(p.gl_account, '4') AS INTEGER) AS is_expense
FROM gl_postings p LEFT JOIN gl_accounts a ON p.gl_account = a.gl_account
"""

ENRICHED_INVOICES_SQL = """
SELECT invoice_no, post_date, due_date, profit_centre, invoice_amt,
       CAST(CASE WHEN status = 'PAID' THEN invoice_amt ELSE 0 END AS DECIMAL(18,2)) AS paid_amt,
       status,
       CAST(CASE WHEN date_diff('day', due_date, DATE '2024-12-31') < 0 THEN 0
                 ELSE date_diff('day', due_date, DATE '2024-12-31') END AS INTEGER) AS overdue_days
FROM ar_invoices
"""
