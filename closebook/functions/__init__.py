"""Column expressions shared by the close reports.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from closebook.functions.accounts import is_expense_account, is_revenue_account
from closebook.functions.calendar import month_abbrev, month_label, period_label
from closebook.functions.labels import (
    count_label,
    doc_type_label,
    millions_label,
    money_label,
    percent_label,
)
from closebook.functions.numeric import in_millions, mean_of, ratio_pct, round_half_even
from closebook.functions.order import report_order

__all__ = [
    "count_label",
    "doc_type_label",
    "in_millions",
    "is_expense_account",
    "is_revenue_account",
    "mean_of",
    "millions_label",
    "money_label",
    "month_abbrev",
    "month_label",
    "percent_label",
    "period_label",
    "ratio_pct",
    "report_order",
    "round_half_even",
]
