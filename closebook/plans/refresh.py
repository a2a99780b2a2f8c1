"""Incremental refresh of the period P&L product after a change feed.

The product table stores the monthly measures (revenue, expense, net per
calendar month). A refresh recomputes measures only for the periods the feed
touched (the old period of every changed line and the period of its new
image) and keeps the stored rows of every other period. Margin, lag, variance
and rolling revenue depend on neighbouring months, so they are derived from
the stored measures on read; that input has one row per month.

Each refresh is a function of the pre-feed journal, the feed and the stored
product: re-running it after a stop recomputes the same touched periods and
writes the same product. A missing product is built in full from the current
journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from closebook.functions.accounts import DEFAULT_REVENUE_PREFIX
from closebook.operators import merge, trend
from closebook.operators.trend import PNL_TREND_SQL
from closebook.sources import readers

PERIOD_KEYS = ["fiscal_year", "month_num"]


def _period_keys(df: DataFrame, *others: str) -> DataFrame:
    return df.filter(F.col("post_date").isNotNull()).select(
        F.year("post_date").alias("fiscal_year"), F.month("post_date").alias("month_num"), *others
    )


def touched_periods(journal: DataFrame, changes: DataFrame) -> DataFrame:
    """Calendar months a feed touches: where changed lines were and where their images go."""
    changed = merge.changed_doc_numbers(changes)
    before = _period_keys(journal.join(changed, "doc_no", "left_semi"))
    after = _period_keys(changes.filter(F.col("op") != "D"))
    return before.unionByName(after).distinct()


def source_marks(journal: DataFrame) -> DataFrame:
    """A mark per calendar month that changes when lines come, go or change in it.

    Line hashes are added up, so lines that are stored twice do not cancel out.
    """
    content = F.xxhash64("doc_no", "gl_account", "amount_lc").cast("decimal(28,0)")
    return (
        _period_keys(journal.withColumn("mark", content), "mark")
        .groupBy(*PERIOD_KEYS)
        .agg(F.count("*").alias("lines"), F.sum("mark").alias("mark"))
    )


def _read_product(spark: SparkSession, product_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(product_path)
    except AnalysisException:
        return None


def refresh_pnl_product(
    spark: SparkSession,
    journal: DataFrame,
    changes: DataFrame,
    journal_table_path: str,
    product_path: str,
    revenue_prefix: str = DEFAULT_REVENUE_PREFIX,
) -> DataFrame:
    """Merge the feed, refresh only the touched periods of the product, return the period report.

    The current journal is written to ``journal_table_path`` once and the
    touched periods are summarised from that written table. Months whose own
    lines changed since the stored run are refreshed too. The returned rows
    equal ``pnl_trend`` over the current journal. Without a stored product the
    first run builds every period; periods no changed line touches hold the
    same lines before and after the feed.
    """
    merge.apply_journal_changes(journal, changes).write.mode("overwrite").parquet(journal_table_path)
    current = readers.read_journal(spark, journal_table_path)

    stored = _read_product(spark, product_path)
    marks = source_marks(journal).checkpoint(eager=True)
    marks_path = f"{product_path}_sources"
    known_marks = _read_product(spark, marks_path)
    if stored is None:
        measures = trend.dated_periods(current, revenue_prefix)
    else:
        touched = touched_periods(journal, changes)
        if known_marks is not None:
            moved = marks.exceptAll(known_marks).union(known_marks.exceptAll(marks))
            touched = touched.union(moved.select(*PERIOD_KEYS)).distinct()
        touched = touched.checkpoint(eager=True)
        in_touched = (F.year("post_date") == touched["fiscal_year"]) & (F.month("post_date") == touched["month_num"])
        fresh = trend.dated_periods(current.join(touched, in_touched, "left_semi"), revenue_prefix)
        measures = stored.join(touched, PERIOD_KEYS, "left_anti").unionByName(fresh)
    # Cut the lineage to the stored product before overwriting it.
    measures.checkpoint(eager=True).write.mode("overwrite").parquet(product_path)
    marks.write.mode("overwrite").parquet(marks_path)
    return trend.trend_from_periods(spark.read.parquet(product_path))


# Reference SQL (DuckDB): the period report over the journal with the feed applied.
INCREMENTAL_PNL_REFRESH_SQL = merge._over_current_journal(PNL_TREND_SQL)
