"""Suggestions for payments that name an unknown invoice.

Such a payment probably belongs to an invoice whose open amount it settles exactly
and whose number looks like the one given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.sources.schemas import MONEY_SUM


def _open_amounts(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """``invoice_no`` and ``open_amt`` of the invoices that are not settled exactly."""
    paid = payments.groupBy("invoice_no").agg(F.sum("paid_amt").alias("paid"))
    open_amt = (F.col("invoice_amt") - F.coalesce("paid", F.lit(0))).cast(MONEY_SUM)
    return invoices.join(paid, "invoice_no", "left").select("invoice_no", open_amt.alias("open_amt")).where("open_amt != 0")


def best_matches(pairs: DataFrame) -> DataFrame:
    """Match payments and invoices one to one, always the best pair of those left.

    ``pairs`` holds ``number_distance``, ``payment_id`` and ``invoice_no``; a pair is better by these,
    in this order. A pair that is the best of both its payment and its invoice is matched
    whatever happens elsewhere, so each round matches all such pairs at once.
    """
    order = ["number_distance", "payment_id", "invoice_no"]
    left = pairs.select(*order).checkpoint()
    matched = left.limit(0)
    while not left.isEmpty():
        best = [left.groupBy(key).agg(F.min(F.struct(*order)).alias("best")).select("best.*") for key in order[1:]]
        mutual = best[0].intersect(best[1]).checkpoint()
        matched = matched.union(mutual)
        for key in order[1:]:
            left = left.join(mutual.select(key), key, "left_anti")
        left = left.select(*order).checkpoint()
    return matched


def payment_match_suggestions(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """The invoice that each payment for an unknown invoice probably belongs to.

    Candidates are invoices whose open amount (invoiced minus paid) equals the payment. Of all
    candidates the pair with the fewest characters changed between the two invoice
    numbers is matched first; no invoice is suggested twice. Payments without a match have
    null in ``suggested_invoice_no`` and ``number_distance``. Replayed rows count once.
    """
    invoices = invoices.dropDuplicates(["invoice_no"])
    payments = payments.dropDuplicates(["payment_id"])
    unapplied = payments.join(invoices.select("invoice_no"), "invoice_no", "left_anti").select(
        "payment_id", F.col("invoice_no").alias("given_invoice_no"), "paid_amt"
    ).checkpoint()
    pairs = _open_amounts(invoices, payments).join(
        unapplied.withColumn("open_amt", F.col("paid_amt").cast(MONEY_SUM)), "open_amt"
    ).select("payment_id", "invoice_no", F.levenshtein("given_invoice_no", "invoice_no").alias("number_distance"))
    return unapplied.join(best_matches(pairs), "payment_id", "left").select(
        "payment_id", "given_invoice_no", "paid_amt", F.col("invoice_no").alias("suggested_invoice_no"), "number_distance"
    )


# Reference SQL (DuckDB). A recursive query takes the best pair of those left, one at a time.
PAYMENT_MATCH_SUGGESTIONS_SQL = """
WITH RECURSIVE inv AS (SELECT DISTINCT invoice_no, invoice_amt FROM ar_invoices),
pay AS (SELECT DISTINCT * FROM ar_payments),
unapplied AS (SELECT * FROM pay WHERE invoice_no NOT IN (SELECT invoice_no FROM inv)),
balances AS (
  SELECT i.invoice_no, invoice_amt - COALESCE(SUM(paid_amt), 0) AS open_amt
  FROM inv i LEFT JOIN pay p ON p.invoice_no = i.invoice_no GROUP BY i.invoice_no, invoice_amt),
pairs AS (
  SELECT payment_id, b.invoice_no, levenshtein(u.invoice_no, b.invoice_no) AS distance,
         ROW_NUMBER() OVER (ORDER BY levenshtein(u.invoice_no, b.invoice_no), payment_id, b.invoice_no) AS place
  FROM unapplied u JOIN balances b ON b.open_amt = u.paid_amt AND b.open_amt <> 0),
taken AS (
  SELECT 0::BIGINT AS place, []::BIGINT[] AS payments, []::VARCHAR[] AS invoices
  UNION ALL
  SELECT p.place, list_append(t.payments, p.payment_id), list_append(t.invoices, p.invoice_no)
  FROM taken t, LATERAL (
    SELECT * FROM pairs q WHERE q.place > t.place AND NOT list_contains(t.payments, q.payment_id)
      AND NOT list_contains(t.invoices, q.invoice_no) ORDER BY q.place LIMIT 1) p)
SELECT u.payment_id, u.invoice_no, u.paid_amt, m.invoice_no, m.distance
FROM unapplied u LEFT JOIN (SELECT * FROM pairs WHERE place IN (SELECT place FROM taken)) m USING (payment_id)
"""
