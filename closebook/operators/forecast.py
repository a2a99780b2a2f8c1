"""Estimates of what is still to come: cash for open invoices and expense that is posted late.

Both learn how long things take from all lines so far, those still waiting included. The
lines are reduced to sums per age in days or months first; all that follows works on those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.accounts import is_expense_account
from closebook.functions.calendar import period_label
from closebook.operators.payments import settlement_dates
from closebook.sources.schemas import MONEY_SUM


def _still_open_curve(ages: DataFrame) -> DataFrame:
    """``age`` and the share of invoices still unpaid after it, from ``age``, ``settled`` and ``counted``.

    At every age the share falls by the settled part of the invoices that reached that age.
    """
    reached = F.sum("counted").over(Window.orderBy(F.desc("age")))
    left = F.when(F.col("settled") > 0, 1 - F.col("settled") / F.col("reached")).otherwise(1.0)
    return (
        ages.groupBy("age")
        .agg(F.sum("settled").alias("settled"), F.sum("counted").alias("counted"))
        .withColumn("reached", reached)
        .select("age", F.product(left).over(Window.orderBy("age")).alias("unpaid"))
    )


def cash_forecast(invoices: DataFrame, payments: DataFrame, as_of: dt.date, months: int = 3) -> DataFrame:
    """When open invoices will probably be paid: expected cash per profit centre in each of the next ``months``.

    Counts invoices with a positive amount posted up to ``as_of`` and payments up to then.
    An open invoice is expected to be paid in a month with the share of invoices paid at the
    ages it has in that month, among those that stayed unpaid as long as it has.
    ``open_amt`` is the centre's unpaid amount at ``as_of``. Replayed rows count once.
    """
    today = F.lit(as_of)
    billed = invoices.where((F.col("invoice_amt") > 0) & (F.col("post_date") <= today)).dropDuplicates(["invoice_no"])
    cash = payments.where((F.col("paid_on") <= today) & F.col("paid_amt").isNotNull()).dropDuplicates(["payment_id"])
    paid = cash.groupBy("invoice_no").agg(F.sum("paid_amt").alias("paid"))
    age = F.greatest(F.datediff(F.coalesce("settled_on", today), "post_date"), F.lit(0))
    by_age = (
        billed.join(settlement_dates(billed, cash), "invoice_no", "left")
        .join(paid, "invoice_no", "left")
        .groupBy("profit_centre", age.alias("age"), F.col("settled_on").isNotNull().alias("is_settled"))
        .agg(F.count("*").alias("counted"), F.sum(F.col("invoice_amt") - F.coalesce("paid", F.lit(0))).alias("open_amt"))
        .checkpoint()
    )
    first_day = F.add_months(F.trunc(today, "month"), F.col("ahead"))
    open_items = (
        by_age.where("not is_settled")
        .select("profit_centre", "age", "open_amt", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead"))
        .withColumn("month_start", first_day)
        .withColumn("age_before", F.col("age") + F.datediff("month_start", today) - 1)
        .withColumn("age_after", F.col("age") + F.datediff(F.last_day("month_start"), today))
    )
    asked = open_items.select(F.explode(F.array("age", "age_before", "age_after")).alias("age")).distinct()
    curve = _still_open_curve(
        by_age.select("age", F.when(F.col("is_settled"), F.col("counted")).otherwise(0).alias("settled"), "counted")
        .union(asked.select("age", F.lit(0), F.lit(0)))
    )
    for name in ("age", "age_before", "age_after"):
        open_items = open_items.join(curve.select(F.col("age").alias(name), F.col("unpaid").alias(f"unpaid_{name}")), name)
    chance = (F.col("unpaid_age_before") - F.col("unpaid_age_after")) / F.col("unpaid_age")
    return (
        open_items.groupBy("profit_centre", F.year("month_start").alias("fiscal_year"), F.month("month_start").alias("month_num"))
        .agg(F.sum("open_amt").cast(MONEY_SUM).alias("open_amt"), F.sum(F.col("open_amt").cast("double") * chance).alias("expected_amt"))
        .select("profit_centre", "fiscal_year", period_label("fiscal_year", "month_num").alias("period"), "month_num", "open_amt", "expected_amt")
    )


def _months_until(day: str | Column, later: str | Column) -> Column:
    """Number of calendar months from the month of ``day`` to that of ``later``."""
    return 12 * (F.year(later) - F.year(day)) + F.month(later) - F.month(day)


def late_expense_accrual(journal: DataFrame, as_of: dt.date) -> DataFrame:
    """Expense of each posting month that will probably still arrive after ``as_of``.

    Expense counts by absolute amount and by how many months after its posting month it was
    entered. A month is expected to grow from each such delay to the next as the months
    that are already past it grew in total. The oldest month is taken as complete.
    """
    today = F.lit(as_of)
    entered = F.col("entered_at") < F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    parts = (
        journal.where(is_expense_account("gl_account") & (F.col("post_date") <= today) & entered)
        .groupBy(
            F.year("post_date").alias("fiscal_year"),
            F.month("post_date").alias("month_num"),
            _months_until("post_date", today).alias("age"),
            F.greatest(_months_until("post_date", "entered_at"), F.lit(0)).alias("delay"),
        )
        .agg(F.sum(F.coalesce(F.abs("amount_lc"), F.lit(0))).alias("amount"))
        .checkpoint()
    )
    first = F.greatest(F.col("delay") - 1, F.lit(0))
    growth = (
        parts.where("age > 0")
        .select("delay", "amount", F.explode(F.sequence(first, F.col("age") - 1)).alias("step"))
        .groupBy("step")
        .agg(F.sum("amount").alias("after"), F.sum(F.when(F.col("delay") <= F.col("step"), F.col("amount"))).alias("before"))
        .select("step", F.coalesce(F.try_divide(F.col("after").cast("double"), F.col("before").cast("double")), F.lit(1.0)).alias("growth"))
    )
    months = parts.groupBy("fiscal_year", "month_num", "age").agg(F.sum("amount").cast(MONEY_SUM).alias("booked"))
    still = (
        growth.union(months.select("age", F.lit(1.0)))
        .groupBy("step")
        .agg(F.product("growth").alias("growth"))
        .select(F.col("step").alias("age"), F.product("growth").over(Window.orderBy(F.desc("step"))).alias("factor"))
    )
    booked = F.col("booked").cast("double")
    return months.join(still, "age").select(
        "fiscal_year",
        period_label("fiscal_year", "month_num").alias("period"),
        "month_num",
        "booked",
        (booked * F.col("factor")).alias("expected_total"),
        (booked * F.col("factor") - booked).alias("accrual"),
    )


# Reference SQL (DuckDB), straight from the definitions, as of 2024-12-31.
CASH_FORECAST_SQL = """
WITH pay AS (SELECT DISTINCT * FROM ar_payments WHERE paid_on <= DATE '2024-12-31' AND paid_amt IS NOT NULL),
inv AS (SELECT DISTINCT * FROM ar_invoices WHERE invoice_amt > 0 AND post_date <= DATE '2024-12-31'),
paid_by AS (
  SELECT invoice_no, invoice_amt, paid_on, SUM(SUM(paid_amt)) OVER (PARTITION BY invoice_no ORDER BY paid_on) AS total
  FROM inv JOIN pay USING (invoice_no) GROUP BY 1, 2, 3),
short AS (SELECT invoice_no, MAX(paid_on) AS last_short FROM paid_by WHERE total < invoice_amt GROUP BY 1),
settled AS (
  SELECT b.invoice_no, MIN(b.paid_on) AS settled_on
  FROM paid_by b LEFT JOIN short s ON s.invoice_no = b.invoice_no
  WHERE s.last_short IS NULL OR b.paid_on > s.last_short GROUP BY 1),
life AS MATERIALIZED (
  SELECT inv.*, settled_on, GREATEST(COALESCE(settled_on, DATE '2024-12-31') - post_date, 0) AS age,
         invoice_amt - COALESCE(paid, 0) AS open_amt
  FROM inv LEFT JOIN settled USING (invoice_no)
  LEFT JOIN (SELECT invoice_no, SUM(paid_amt) AS paid FROM pay GROUP BY 1) USING (invoice_no)),
days AS (
  SELECT t, COUNT(settled_on) AS settled, COUNT(age) AS ended
  FROM range(0, 2000) r(t) LEFT JOIN life ON age = t GROUP BY t),
steps AS (SELECT t, settled, SUM(ended) OVER (ORDER BY t DESC) AS reached FROM days),
points AS (SELECT t, PRODUCT(CASE WHEN settled > 0 THEN 1 - settled / reached ELSE 1 END) OVER (ORDER BY t) AS s FROM steps),
curve AS (SELECT LIST(s ORDER BY t) AS s FROM points),
months AS (SELECT m, make_date(2025, m, 1) AS first_day, last_day(make_date(2025, m, 1)) AS last_day FROM (VALUES (1), (2), (3)) v(m))
SELECT profit_centre, 2025, printf('P%02d/2025', m), m, SUM(open_amt),
       SUM(open_amt::DOUBLE * (s[first_day - post_date] - s[last_day - post_date + 1]) / s[age + 1])
FROM life CROSS JOIN months CROSS JOIN curve
WHERE settled_on IS NULL GROUP BY profit_centre, m
"""

LATE_EXPENSE_ACCRUAL_SQL = """
WITH lines AS (
  SELECT year(post_date) AS y, month(post_date) AS m, 12 * (2024 - year(post_date)) + 12 - month(post_date) AS age,
         GREATEST(12 * (year(entered_at) - year(post_date)) + month(entered_at) - month(post_date), 0) AS delay,
         COALESCE(ABS(amount_lc), 0) AS amount
  FROM gl_postings
  WHERE NOT starts_with(gl_account, '4') AND post_date <= DATE '2024-12-31' AND entered_at < TIMESTAMP '2025-01-01'),
growth AS (
  SELECT k, COALESCE((SELECT SUM(amount) FROM lines WHERE age >= k + 1 AND delay <= k + 1)::DOUBLE
                     / NULLIF((SELECT SUM(amount) FROM lines WHERE age >= k + 1 AND delay <= k), 0), 1) AS g
  FROM range(0, (SELECT COALESCE(MAX(age), 0) FROM lines)) r(k)),
months AS (SELECT y, m, age, SUM(amount) AS booked FROM lines GROUP BY 1, 2, 3),
totals AS (SELECT *, booked::DOUBLE * COALESCE((SELECT PRODUCT(g) FROM growth WHERE k >= age), 1) AS total FROM months)
SELECT y, printf('P%02d/%04d', m, y), m, booked, total, total - booked::DOUBLE FROM totals
"""
