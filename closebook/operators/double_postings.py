"""Journal lines that were probably entered twice under different document numbers.

Lines are never paired. They are counted per day and group of equal lines, a
window over the days finds what lies close, and the lines of those days look up their
result. A group with very many lines costs one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAME = ["company_code", "gl_account", "cost_centre", "amount_lc"]


def possible_double_postings(journal: DataFrame, max_days: int = 3) -> DataFrame:
    """Lines with another line of the same company, account, cost centre and amount at most ``max_days`` days away.

    ``match_count`` says how many such lines there are, ``nearest_doc_no`` names the one
    with the fewest days between (of several the lowest number). Null codes equal each other; lines without a
    date or with a null or zero amount match nothing. Replayed lines count once.
    """
    lines = (
        journal.where("post_date is not null and amount_lc != 0")
        .select("doc_no", "post_date", *SAME)
        .dropDuplicates(["doc_no"])
    )
    by_day = Window.partitionBy(*SAME).orderBy("day")
    nearby = by_day.rangeBetween(-max_days, max_days)
    days = (
        lines.groupBy(*SAME, "post_date")
        .agg(F.count("*").alias("lines"), F.min("doc_no").alias("lowest"))
        .withColumn("day", F.unix_date("post_date"))
        .withColumn("nearby", F.sum("lines").over(nearby))
        .withColumn("earlier", F.struct((F.col("day") - F.lag("day").over(by_day)).alias("days"), F.lag("lowest").over(by_day).alias("doc_no")))
        .withColumn("later", F.struct((F.lead("day").over(by_day) - F.col("day")).alias("days"), F.lead("lowest").over(by_day).alias("doc_no")))
        .where("nearby > 1")
    )
    other_day = F.array_min(F.filter(F.array("earlier", "later"), lambda other: other["days"].isNotNull()))["doc_no"]
    keys = [*SAME, "post_date"]
    found = _join_equal(lines, days.select(*keys, "lines", "nearby", "lowest", other_day.alias("other_day")), keys)
    # The lowest line of a day with several needs the second lowest as its partner.
    second = found.where("doc_no != lowest").groupBy(*keys).agg(F.min("doc_no").alias("second"))
    same_day = F.when(F.col("doc_no") != F.col("lowest"), F.col("lowest")).otherwise(F.col("second"))
    return _join_equal(found, second, keys, "left").select(
        "doc_no",
        "post_date",
        *SAME,
        (F.col("nearby") - 1).alias("match_count"),
        F.coalesce(same_day, "other_day").alias("nearest_doc_no"),
    )


def _join_equal(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, null equal to null."""
    renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    equal = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return left.join(renamed, equal, how).drop(*(f"_{key}" for key in keys))


# Reference SQL (DuckDB): every pair of lines.
POSSIBLE_DOUBLE_POSTINGS_SQL = """
WITH lines AS (SELECT DISTINCT ON (doc_no) * FROM gl_postings WHERE post_date IS NOT NULL AND amount_lc <> 0)
SELECT a.doc_no, a.post_date, a.company_code, a.gl_account, a.cost_centre, a.amount_lc, COUNT(*),
       arg_min(b.doc_no, (abs(a.post_date - b.post_date), b.doc_no))
FROM lines a JOIN lines b ON a.amount_lc = b.amount_lc AND a.company_code IS NOT DISTINCT FROM b.company_code
  AND a.gl_account IS NOT DISTINCT FROM b.gl_account AND a.cost_centre IS NOT DISTINCT FROM b.cost_centre
  AND a.doc_no <> b.doc_no AND abs(a.post_date - b.post_date) <= 3
GROUP BY ALL
"""
