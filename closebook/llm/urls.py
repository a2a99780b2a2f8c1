"""URL filtering by listed rules and by association rules mined from them.

Listed rules decide the URLs they fit. The tokens of those URLs, together with
the verdict, are mined with FP-growth; token combinations that imply a verdict
with enough support and confidence decide the URLs that no listed rule fits.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Verdict and host/path; a rule fits the host, its subdomains and every path below.
RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
DEFAULT = "allow"
SALTS = 32  # shares into which the pages of one token pattern, or of none, are split
_VERDICT = "verdict="


def _url_part(number: int) -> Column:
    """Group 1: host; 2: path; 3: query. Empty for a null URL or one without a scheme."""
    return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)\??([^#]*)", number), F.lit(""))


def _listed_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, path = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(path)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting)


def _tokens() -> Column:
    """Host labels, path segments and query parameters, each marked with its kind."""
    marked = [
        F.transform(F.split(text, separator), lambda t, kind=kind: F.concat(F.lit(kind), t))
        for kind, text, separator in (("host:", "host", r"\."), ("path:", "path", "/"), ("query:", "query", "&"))
    ]
    return F.array_distinct(F.filter(F.concat(*marked), lambda t: ~t.endswith(":")))


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that imply a verdict: ``antecedent``, ``implied``, ``confidence``, ``support``.

    ``judged`` holds ``tokens`` (distinct strings) and ``verdict``.
    """
    baskets = judged.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    implied = F.col("consequent")[0]
    return model.associationRules.where(implied.startswith(_VERDICT)).select(
        "antecedent", F.substring(implied, len(_VERDICT) + 1, 100).alias("implied"), "confidence", "support"
    )


def _judge_patterns(patterns: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident mined rule whose tokens a pattern all has, found by an inverted index over tokens."""
    index = rules.select(
        F.explode("antecedent").alias("token"), F.size("antecedent").alias("needed"), "antecedent", "implied",
        "confidence", "support",
    )
    better = F.struct("confidence", "support", F.size("antecedent"), "antecedent", "implied")
    return (
        patterns.select("pattern", F.explode("pattern").alias("token"))
        .join(index, "token")
        .groupBy("pattern", "antecedent", "implied", "confidence", "support", "needed")
        .count()
        .where("count = needed")
        .groupBy("pattern")
        .agg(F.max(better)["implied"].alias("implied"))
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every URL.

    Reads ``page_id`` and ``url``; other columns are ignored. Returns one row per input row: ``page_id``, ``host``
    (A-Z in lower case), ``path``, ``rule`` (the listed rule that decided, else null) and ``verdict``. Without a
    listed or mined rule the verdict is ``allow``; so it is for a null URL or one without ``://``.
    """
    lower_host = F.translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)
    parsed = (
        pages.select("page_id", lower_host.alias("host"), _url_part(2).alias("path"), _url_part(3).alias("query"))
        .withColumn("listed", _listed_rule(rules))
        .withColumn("tokens", _tokens())
    )
    mined = mine_rules(parsed.where("listed is not null").select("tokens", "listed.verdict"))
    # Few tokens are frequent enough: at most the mean number of tokens in a URL, divided by the support.
    frequent = [row.token for row in mined.select(F.explode("antecedent").alias("token")).distinct().collect()]
    known = F.array(*map(F.lit, frequent)).cast("array<string>")
    open_pattern = F.when(F.col("listed").isNull(), F.array_sort(F.array_intersect("tokens", known)))
    salt = F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(SALTS))
    patterned = parsed.withColumn("pattern", open_pattern).withColumn("salt", salt)
    judged = _judge_patterns(patterned.select("pattern").distinct(), mined).withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    )
    return patterned.join(judged, ["pattern", "salt"], "left").select(
        "page_id", "host", "path", "listed.rule", F.coalesce("listed.verdict", "implied", F.lit(DEFAULT)).alias("verdict")
    )
