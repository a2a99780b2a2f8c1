"""The ledger summary: one aggregate over the journal that serves several reports.

The summary has one part per report key (period, account, cost centre, profit
centre, document type), each with additive measures: the signed amount sum, the
absolute amount sum, the line count and the count of lines with an amount.
Every ledger report is a small second aggregate over its part. Except in the
account part, ``gl_account`` only tells revenue, expense and unknown accounts
apart, so a part has at most three rows per row of its report, however many
lines or key combinations the journal has.

All parts come from one scan with grouping sets, and partial aggregation before
the shuffle keeps a hot account cheap. A single report needs no summary:
``summary_rows`` presents each line as a summary row, and the report
aggregates the lines directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.accounts import DEFAULT_REVENUE_PREFIX, is_expense_account, is_revenue_account
from closebook.sources.schemas import MONEY_SUM

# The keys of each part; account_class is null, the revenue prefix or empty (expense).
PARTS = {
    "period": ["fiscal_year", "month_num", "account_class"],
    "account": ["gl_account"],
    "cost_centre": ["cost_centre", "account_class"],
    "profit_centre": ["profit_centre", "account_class"],
    "doc_type": ["doc_type"],
    "cost_centre_month": ["cost_centre", "month_num", "account_class"],
}
REPORT_PARTS = ("period", "account", "cost_centre", "profit_centre", "doc_type")


def summary_rows(journal: DataFrame) -> DataFrame:
    """Each journal line as a summary row, with no aggregation and no shuffle.

    Reports accept these rows as well as the aggregated summary, so a single
    report over a journal is one aggregate straight over the lines.
    """
    amount = F.col("amount_lc")
    return journal.select(
        F.year("post_date").alias("fiscal_year"),
        F.month("post_date").alias("month_num"),
        "gl_account",
        "cost_centre",
        "profit_centre",
        "doc_type",
        amount.alias("amount_sum"),
        F.abs(amount).alias("abs_sum"),
        F.lit(1).cast("long").alias("line_count"),
        F.when(amount.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("amount_count"),
    )


def ledger_summary(
    journal: DataFrame, parts: tuple[str, ...] = REPORT_PARTS, revenue_prefix: str = DEFAULT_REVENUE_PREFIX
) -> DataFrame:
    """Aggregate journal lines once for every part; works on a batch or a stream."""
    account_class = F.when(is_revenue_account("gl_account", revenue_prefix), F.lit(revenue_prefix)).when(
        is_expense_account("gl_account", revenue_prefix), F.lit("")
    )
    keys = list(dict.fromkeys(key for part in parts for key in PARTS[part]))
    part_name = F.coalesce(*[
        F.when(F.grouping_id(*keys) == _grouping_id(keys, PARTS[part]), F.lit(part)) for part in parts
    ])
    summary = summary_rows(journal).withColumn("account_class", account_class).groupingSets(
        [[F.col(key) for key in PARTS[part]] for part in parts], *[F.col(key) for key in keys]
    ).agg(
        part_name.alias("part"),
        F.sum("amount_sum").cast(MONEY_SUM).alias("amount_sum"),
        F.sum("abs_sum").cast(MONEY_SUM).alias("abs_sum"),
        F.sum("line_count").alias("line_count"),
        F.sum("amount_count").alias("amount_count"),
    )
    return summary.withColumn("gl_account", F.coalesce("gl_account", "account_class")).drop("account_class")


def _grouping_id(keys: list[str], grouped: list[str]) -> int:
    """Spark's number of a grouping set: a bit per key, the last key lowest, set where the key is left out."""
    return sum(1 << place for place, key in enumerate(reversed(keys)) if key not in grouped)


def part_of(summary: DataFrame, part: str) -> DataFrame:
    """The rows of a summary that one report adds up; rows that stand for single lines serve every report."""
    return summary.where(F.col("part") == part) if "part" in summary.columns else summary
