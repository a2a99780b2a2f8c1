"""Declared schemas of the close inputs.

Inputs are always read by column name into these types; nothing is inferred.
Money is ``decimal(18,2)`` in local currency, dates are ``date`` and entry
stamps are ``timestamp_ntz`` (no time zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of money widen to 28 digits, as Spark's sum of decimal(18,2) does.
MONEY_SUM = T.DecimalType(28, 2)

JOURNAL = T.StructType(
    [
        T.StructField("doc_no", T.StringType()),
        T.StructField("post_date", T.DateType()),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("gl_account", T.StringType()),
        T.StructField("cost_centre", T.StringType()),
        T.StructField("profit_centre", T.StringType()),
        T.StructField("amount_lc", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("cleared", T.StringType()),
        T.StructField("line_text", T.StringType()),
    ]
)

INVOICES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("post_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("profit_centre", T.StringType()),
        T.StructField("invoice_amt", MONEY),
        T.StructField("status", T.StringType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("gl_account", T.StringType()),
        T.StructField("gl_desc", T.StringType()),
    ]
)

# Image columns a journal change carries: every journal column but line_text.
CHANGE_IMAGE = [f.name for f in JOURNAL.fields if f.name not in ("doc_no", "line_text")]

JOURNAL_CHANGES = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("doc_no", T.StringType()),
    ]
    + [JOURNAL[name] for name in CHANGE_IMAGE]
)

STATUS_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

FX_RATES = T.StructType(
    [
        T.StructField("rate_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("rate", T.DecimalType(18, 6)),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("paid_on", T.DateType()),
        T.StructField("paid_amt", MONEY),
    ]
)

# Enriched journal fact, in export order.
ENRICHED_JOURNAL_COLUMNS = [
    "doc_no", "post_date", "period", "fiscal_year", "company_code", "gl_account", "gl_desc",
    "cost_centre", "profit_centre", "amount_lc", "currency", "doc_type", "cleared",
    "month", "month_num", "is_revenue", "is_expense",
]

# Enriched invoice fact, in export order.
ENRICHED_INVOICE_COLUMNS = [
    "invoice_no", "post_date", "due_date", "profit_centre", "invoice_amt", "paid_amt",
    "status", "overdue_days",
]

INVOICE_STATUSES = ("OPEN", "PAID", "OVERDUE")
