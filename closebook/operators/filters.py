"""Row selections of the journal and the invoice list.

Each is a plain filter, so Spark pushes it toward the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.accounts import DEFAULT_REVENUE_PREFIX, is_expense_account, is_revenue_account


def revenue_postings(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Lines on revenue accounts (code starts with the prefix as stored), sign ignored."""
    return journal.filter(is_revenue_account("gl_account", revenue_prefix))


def expense_postings(journal: DataFrame, revenue_prefix: str = DEFAULT_REVENUE_PREFIX) -> DataFrame:
    """Lines on non-null accounts that do not start with the revenue prefix."""
    return journal.filter(is_expense_account("gl_account", revenue_prefix))


def invoices_by_status(invoices: DataFrame, status: str = "OVERDUE") -> DataFrame:
    """Invoices whose status equals ``status`` exactly (case and spaces matter)."""
    return invoices.filter(F.col("status") == status)


# Reference SQL (DuckDB) for the selections.
REVENUE_POSTINGS_SQL = "SELECT * FROM gl_postings WHERE starts_with(gl_account, '4')"

EXPENSE_POSTINGS_SQL = (
    "SELECT * FROM gl_postings WHERE gl_account IS NOT NULL AND NOT starts_with(gl_account, '4')"
)

INVOICES_BY_STATUS_SQL = "SELECT * FROM ar_invoices WHERE status = 'OVERDUE'"
