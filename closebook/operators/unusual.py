"""Journal lines far above what is usual for their account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USUAL_SHARE = 0.99
# A quantile sketch of this accuracy is off by at most one line in 20,000.
SKETCH_ACCURACY = 20_000


def usual_limits(journal: DataFrame) -> DataFrame:
    """``usual_max`` per company and account: the amount that 99% of its lines do not exceed.

    It comes from a quantile sketch, which tasks build for their lines and merge, so a hot
    account never meets in one task. The share is exact to 0.01 percentage points, and
    exact altogether for accounts of up to some thousand lines. The sign of an amount does not count.
    """
    lines = journal.where("amount_lc is not null").dropDuplicates(["doc_no"])
    limit = F.percentile_approx(F.abs("amount_lc"), USUAL_SHARE, SKETCH_ACCURACY)
    return lines.groupBy("company_code", "gl_account").agg(limit.alias("usual_max"))


def unusual_postings(journal: DataFrame, factor: int = 3) -> DataFrame:
    """Lines above ``factor`` times the usual maximum of their company and account.

    Codes count as stored and a missing account is one of its own. Replayed lines
    count and appear once. Accounts with few lines have none, since their maximum is usual.
    """
    limits = usual_limits(journal).toDF("limit_company", "limit_account", "usual_max")
    same_account = F.col("company_code").eqNullSafe(F.col("limit_company")) & F.col("gl_account").eqNullSafe(F.col("limit_account"))
    return (
        journal.join(limits, same_account & (F.abs("amount_lc") > factor * F.col("usual_max")))
        .select("doc_no", "post_date", "company_code", "gl_account", "amount_lc", "usual_max")
        .dropDuplicates(["doc_no"])
    )


# Reference SQL (DuckDB), with exact shares.
UNUSUAL_POSTINGS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM gl_postings WHERE amount_lc IS NOT NULL),
ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY company_code, gl_account ORDER BY ABS(amount_lc)) AS up_to,
         COUNT(*) OVER (PARTITION BY company_code, gl_account) AS n FROM lines),
limited AS (
  SELECT *, MIN(ABS(amount_lc)) FILTER (100 * up_to >= 99 * n) OVER (PARTITION BY company_code, gl_account) AS usual_max FROM ranked)
SELECT doc_no, post_date, company_code, gl_account, amount_lc, usual_max FROM limited WHERE ABS(amount_lc) > 3 * usual_max
"""
