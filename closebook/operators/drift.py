"""Where two copies of the journal differ, found by comparing digests before lines.

Both copies are divided into parts by document number. Only the digests of parts are compared at
first, then those of the smaller parts inside the ones that differ. Lines are
exchanged only for the smallest parts that differ, so equal regions never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.merge import JOURNAL_COLUMNS

# Parts of the journal at each level; each level divides those of the one before. In the last, few lines
# share a part even when there are hundreds of millions, so lines that agree stay where they are.
LEVELS = (1 << 10, 1 << 18, 1 << 27)
SUMS = ("lines", "high", "low")


def _part(parts: int):
    return F.pmod(F.xxhash64("doc_no"), F.lit(parts)).alias("part")


def _digests(copy: DataFrame, parts: int, sign: int) -> DataFrame:
    """Each line's part, a count of one and a hash of all its values in two halves, times ``sign``."""
    nulls = [F.col(c).isNull() for c in JOURNAL_COLUMNS]  # hashes skip nulls, so that values could change places
    line = F.xxhash64(*JOURNAL_COLUMNS, *nulls)
    halves = F.shiftright(line, 32), line.bitwiseAND(F.lit(0xFFFFFFFF))  # their sums cannot overflow
    return copy.select(_part(parts), *((sign * value).alias(name) for name, value in zip(SUMS, (F.lit(1), *halves))))


def differing_parts(source: DataFrame, replica: DataFrame, parts: int) -> DataFrame:
    """``part`` of those parts whose lines are not all the same in both copies."""
    both = _digests(source, parts, 1).union(_digests(replica, parts, -1))
    sums = both.groupBy("part").agg(*(F.sum(name).alias(name) for name in SUMS))
    return sums.where(" or ".join(f"{name} != 0" for name in SUMS)).select("part")


def _lines_in(copy: DataFrame, marks: DataFrame, parts: int) -> DataFrame:
    """Lines of the parts that ``marks`` names."""
    lines = copy.withColumn("part", _part(parts)).withColumn("word", F.expr("part div 64"))
    return lines.join(F.broadcast(marks), "word").where(F.getbit("bits", F.col("part") % 64) == 1).select(*JOURNAL_COLUMNS)


def replica_drift(source: DataFrame, replica: DataFrame, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Lines that are not the same in two copies of the journal, each with one row per ``doc_no``.

    ``drift`` is 'missing' for a line that only the source has, 'extra' for one that only
    the replica has and 'changed' if any other column differs; ``differing_columns`` names those.
    Values compare exactly; null equals null. The copies are read once per level, so they should be stored tables.
    """
    for parts in levels:
        # One bit for each part, so that the list stays small enough to send to every task.
        marks = (
            differing_parts(source, replica, parts)
            .groupBy(F.expr("part div 64").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(part % 64 as int))")).alias("bits"))
            .checkpoint()
        )
        source, replica = _lines_in(source, marks, parts), _lines_in(replica, marks, parts)
    differs = [
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in JOURNAL_COLUMNS if c != "doc_no"
    ]
    there = F.lit(True).alias("there")
    return (
        source.select("*", there).alias("s")
        .join(replica.select("*", there).alias("r"), "doc_no", "full_outer")
        .withColumn("drift", F.when(F.col("r.there").isNull(), "missing").when(F.col("s.there").isNull(), "extra").otherwise("changed"))
        .withColumn("differing_columns", F.when(F.col("drift") == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")))
        .where("drift != 'changed' or size(differing_columns) > 0")
        .select("doc_no", "drift", "differing_columns")
    )
