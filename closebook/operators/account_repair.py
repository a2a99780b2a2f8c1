"""Repair of stray account codes: codes in the journal that the chart of accounts lacks.

A stray code is usually one keystroke away from the right one. Codes are
looked up by what remains when a character is left out, so stray codes meet only
the accounts they resemble instead of the whole chart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _remainders(code: Column, place: bool, kind: str) -> Column:
    """Keys for ``code`` with each character left out, tied to its ``place`` or not."""
    positions = F.when(F.length(code) > 0, F.sequence(F.lit(1), F.length(code))).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, lambda i: F.struct(
        F.lit(kind).alias("kind"),
        (i if place else F.lit(0)).alias("place"),
        F.concat(code.substr(F.lit(1), i - 1), code.substr(i + 1, F.length(code))).alias("rest"),
    ))


def _whole(code: Column, kind: str) -> Column:
    return F.array(F.struct(F.lit(kind).alias("kind"), F.lit(0).alias("place"), code.alias("rest")))


def account_code_repair(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """The account that each stray code was meant to be.

    One row per code of the journal that is not in the chart: ``candidates`` are the accounts
    that differ by exactly one character inserted, removed or replaced, in ascending order;
    ``suggested_account`` is the only candidate; ``ambiguous`` marks codes with several.
    """
    chart = accounts.select("gl_account").distinct()
    strays = journal.select("gl_account").where("gl_account is not null").distinct().join(chart, "gl_account", "left_anti")
    code, stray = F.col("code"), F.col("gl_account")
    index = chart.select(F.col("gl_account").alias("code")).select("code", F.explode(F.concat(
        _remainders(code, True, "replaced"), _remainders(code, False, "missing"), _whole(code, "added")
    )).alias("key"))
    probes = strays.select("gl_account", F.explode(F.concat(
        _remainders(stray, True, "replaced"), _whole(stray, "missing"), _remainders(stray, False, "added")
    )).alias("key"))
    found = probes.join(index, "key").groupBy("gl_account").agg(F.array_sort(F.collect_set("code")).alias("candidates"))
    candidates = F.coalesce("candidates", F.array().cast("array<string>"))
    return strays.join(found, "gl_account", "left").select(
        "gl_account",
        candidates.alias("candidates"),
        F.when(F.size(candidates) == 1, F.get(candidates, F.lit(0))).alias("suggested_account"),
        (F.size(candidates) > 1).alias("ambiguous"),
    )


def corrected_journal(journal: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every journal line, with stray accounts replaced by the suggested ones of ``repairs``."""
    known = repairs.where("suggested_account is not null").select("gl_account", "suggested_account")
    account = F.coalesce("suggested_account", "gl_account").alias("gl_account")
    return journal.join(known, "gl_account", "left").select(*(account if c == "gl_account" else c for c in journal.columns))


# Reference SQL (DuckDB). Its levenshtein counts bytes, which are the characters of ASCII codes.
ACCOUNT_CODE_REPAIR_SQL = """
WITH strays AS (
  SELECT DISTINCT gl_account FROM gl_postings
  WHERE gl_account IS NOT NULL AND gl_account NOT IN (SELECT gl_account FROM gl_accounts)),
found AS (
  SELECT s.gl_account, COALESCE(list(a.gl_account ORDER BY a.gl_account) FILTER (a.gl_account IS NOT NULL), []) AS candidates
  FROM strays s LEFT JOIN gl_accounts a ON levenshtein(a.gl_account, s.gl_account) = 1 GROUP BY 1)
SELECT gl_account, candidates, CASE WHEN len(candidates) = 1 THEN candidates[1] END, len(candidates) > 1 FROM found
"""
