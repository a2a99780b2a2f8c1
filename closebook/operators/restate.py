"""Monthly profit and loss restated: by replicated changes, or in one group currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.accounts import is_expense_account, is_revenue_account
from closebook.functions.calendar import period_label
from closebook.functions.numeric import ratio_pct, round_half_even
from closebook.operators.merge import latest_journal_changes
from closebook.sources.schemas import MONEY_SUM


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def period_restatement(journal: DataFrame, changes: DataFrame) -> DataFrame:
    """Revenue, expense and net of every month before and after the change feed.

    ``lines_in`` and ``lines_out`` count lines that the month gained or lost; a
    line moved to another month is one of each. Replayed lines count once.
    """
    image = ["post_date", "gl_account", "amount_lc"]
    line = F.struct(*image)
    before = journal.select("doc_no", *image).dropDuplicates(["doc_no"]).select("doc_no", line.alias("before"))
    latest = latest_journal_changes(changes, image).select("doc_no", "op", line.alias("image"))
    after = F.when(F.col("op").isNull(), F.col("before")).when(F.col("op") != "D", F.col("image"))
    month = lambda side: F.trunc(F.col(side)["post_date"], "month")
    stays = F.col("before").isNotNull() & F.col("after").isNotNull() & month("before").eqNullSafe(month("after"))
    sides = (
        before.join(latest, "doc_no", "full_outer")
        .withColumn("after", after)
        .withColumn("moved", ~stays)
        .select("moved", F.posexplode(F.array("before", "after")).alias("side", "line"))
        .where("line is not null")
        .select("moved", (F.col("side") == 1).alias("is_after"), "line.*")
    )
    amount, sums = F.col("amount_lc"), []
    for name, value in (
        ("revenue", F.when(is_revenue_account(), amount)),
        ("expense", F.when(is_expense_account(), F.abs(amount))),
        ("net", amount),
    ):
        sums.append(_total(F.when(~F.col("is_after"), value)).alias(f"{name}_before"))
        sums.append(_total(F.when(F.col("is_after"), value)).alias(f"{name}_after"))
    differs = [F.col(f"{name}_before") != F.col(f"{name}_after") for name in ("revenue", "expense", "net")]
    return (
        sides.groupBy(F.year("post_date").alias("fiscal_year"), F.month("post_date").alias("month_num"))
        .agg(
            *sums,
            F.count_if(F.col("moved") & F.col("is_after")).alias("lines_in"),
            F.count_if(F.col("moved") & ~F.col("is_after")).alias("lines_out"),
        )
        .select(
            "fiscal_year",
            period_label("fiscal_year", "month_num").alias("period"),
            "month_num",
            *(f"{name}_{side}" for name in ("revenue", "expense", "net") for side in ("before", "after")),
            "lines_in",
            "lines_out",
            (differs[0] | differs[1] | differs[2]).alias("restated"),
        )
    )


def in_group_currency(journal: DataFrame, rates: DataFrame, group_currency: str) -> DataFrame:
    """Add ``group_amt``: the line's amount at its month's rate, rounded half to even to cents.

    Of rates published again the highest ``rate_id`` counts. Lines without a
    currency, date or rate get null, unless they are in the group currency.
    """
    latest = rates.groupBy("currency", "month").agg(F.max_by("rate", "rate_id").alias("rate"))
    converted = F.bround(F.col("amount_lc") * F.col("rate"), 2).cast(MONEY_SUM)
    amount = F.when(F.col("currency") == group_currency, F.col("amount_lc")).otherwise(converted)
    return (
        journal.withColumn("month", F.trunc("post_date", "month"))
        .join(latest, ["currency", "month"], "left")
        .select(*journal.columns, amount.alias("group_amt"))
    )


def unconverted_lines(journal: DataFrame, rates: DataFrame, group_currency: str) -> DataFrame:
    """Journal lines with an amount that has no value in the group currency."""
    converted = in_group_currency(journal, rates, group_currency)
    return converted.where("amount_lc is not null and group_amt is null").drop("group_amt")


def group_currency_close(journal: DataFrame, rates: DataFrame, group_currency: str) -> DataFrame:
    """Monthly profit and loss of all companies in one currency.

    Lines that cannot be converted are left out of the sums and counted in
    ``unconverted_lines``.
    """
    amount = F.col("group_amt")
    return (
        in_group_currency(journal, rates, group_currency)
        .groupBy(F.year("post_date").alias("fiscal_year"), F.month("post_date").alias("month_num"))
        .agg(
            _total(F.when(is_revenue_account(), amount)).alias("total_revenue"),
            _total(F.when(is_expense_account(), F.abs(amount))).alias("total_expense"),
            _total(amount).alias("net_profit"),
            F.count_if(F.col("amount_lc").isNotNull() & amount.isNull()).alias("unconverted_lines"),
        )
        .select(
            "fiscal_year",
            period_label("fiscal_year", "month_num").alias("period"),
            "month_num",
            "total_revenue",
            "total_expense",
            "net_profit",
            round_half_even(ratio_pct("net_profit", "total_revenue"), 2).alias("margin_pct"),
            "unconverted_lines",
        )
    )


# Reference SQL (DuckDB).
PERIOD_RESTATEMENT_SQL = """
WITH b AS (SELECT DISTINCT ON (doc_no) doc_no, post_date, gl_account, amount_lc FROM gl_postings),
c AS (SELECT DISTINCT ON (doc_no) * FROM gl_changes ORDER BY doc_no, change_seq DESC),
a AS (
  SELECT * FROM b WHERE doc_no NOT IN (SELECT doc_no FROM c)
  UNION ALL SELECT doc_no, post_date, gl_account, amount_lc FROM c WHERE op <> 'D'),
s AS (
  SELECT 0 AS side, *, date_trunc('month', post_date) AS mon FROM b
  UNION ALL SELECT 1, *, date_trunc('month', post_date) FROM a),
t AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM s o WHERE o.doc_no = s.doc_no AND o.side <> s.side
                        AND o.mon IS NOT DISTINCT FROM s.mon) AS moved FROM s),
g AS (
  SELECT year(mon) AS y, month(mon) AS m,
    COALESCE(SUM(amount_lc) FILTER (side = 0 AND gl_account LIKE '4%'), 0) AS r0,
    COALESCE(SUM(amount_lc) FILTER (side = 1 AND gl_account LIKE '4%'), 0) AS r1,
    COALESCE(SUM(ABS(amount_lc)) FILTER (side = 0 AND gl_account NOT LIKE '4%'), 0) AS e0,
    COALESCE(SUM(ABS(amount_lc)) FILTER (side = 1 AND gl_account NOT LIKE '4%'), 0) AS e1,
    COALESCE(SUM(amount_lc) FILTER (side = 0), 0) AS n0,
    COALESCE(SUM(amount_lc) FILTER (side = 1), 0) AS n1,
    COUNT(*) FILTER (side = 1 AND moved) AS lines_in, COUNT(*) FILTER (side = 0 AND moved) AS lines_out
  FROM t GROUP BY 1, 2)
SELECT y, CASE WHEN y IS NOT NULL THEN printf('P%02d/%04d', m, y) END, m, r0, r1, e0, e1, n0, n1,
       lines_in, lines_out, r0 <> r1 OR e0 <> e1 OR n0 <> n1
FROM g
"""

# Rounds half to even in whole numbers: cents times millionths, so nothing is lost before the rounding.
GROUP_CURRENCY_CLOSE_SQL = """
WITH r AS (SELECT DISTINCT ON (currency, month) * FROM fx_rates ORDER BY currency, month, rate_id DESC),
x AS (
  SELECT p.post_date, p.gl_account, p.amount_lc, p.currency,
         CAST(ABS(p.amount_lc) * 100 AS HUGEINT) * CAST(r.rate * 1000000 AS HUGEINT) AS n
  FROM gl_postings p
  LEFT JOIN r ON r.currency = p.currency AND r.month = date_trunc('month', p.post_date)),
v AS (
  SELECT *, CASE WHEN currency = 'INR' THEN amount_lc
    ELSE SIGN(amount_lc) * CAST(n // 1000000 + CASE WHEN n % 1000000 > 500000
      OR (n % 1000000 = 500000 AND (n // 1000000) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(28,0)) * 0.01 END AS a
  FROM x),
g AS (
  SELECT year(post_date) AS y, month(post_date) AS m,
    COALESCE(SUM(a) FILTER (gl_account LIKE '4%'), 0) AS revenue,
    COALESCE(SUM(ABS(a)) FILTER (gl_account NOT LIKE '4%'), 0) AS expense,
    COALESCE(SUM(a), 0) AS net, COUNT(*) FILTER (amount_lc IS NOT NULL AND a IS NULL) AS unconverted
  FROM v GROUP BY 1, 2)
SELECT y, CASE WHEN y IS NOT NULL THEN printf('P%02d/%04d', m, y) END, m, revenue, expense, net,
       ROUND_EVEN(CASE WHEN revenue <> 0 THEN CAST(net AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END, 2), unconverted
FROM g
"""
