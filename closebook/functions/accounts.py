"""Account classification.

An account is revenue when its code, exactly as stored, starts with the
revenue prefix; every other non-null code is expense. There is no third class
and no trimming or case folding, so ``'401000 '`` is revenue and ``'0400'`` is
expense. A null code is neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_REVENUE_PREFIX = "4"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_revenue_account(account: str | Column = "gl_account", prefix: str = DEFAULT_REVENUE_PREFIX) -> Column:
    """True for revenue codes, false for expense codes, null for a null code."""
    return _col(account).startswith(prefix)


def is_expense_account(account: str | Column = "gl_account", prefix: str = DEFAULT_REVENUE_PREFIX) -> Column:
    """True only for a non-null code that does not start with the prefix."""
    code = _col(account)
    return code.isNotNull() & ~code.startswith(prefix)
