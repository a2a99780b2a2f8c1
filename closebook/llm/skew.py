"""Joining rows with values of their own group when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64  # one bit each of a long


def part_of(column: str) -> Column:
    """The part of its group that a row belongs to, by a hash of ``column``."""
    return F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int")


def parts_held(part: str = "part") -> Column:
    """Aggregate: the parts that a group has rows in, as the bits of a long."""
    return F.bit_or(F.expr(f"shiftleft(1L, {part})"))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``groups`` (one row per key) to ``rows``, a large group in up to PARTS tasks.

    ``rows`` has its ``part`` and ``groups`` the ``parts`` it holds. Each group is repeated only
    for parts it has rows in, so there are never more copies than rows. Both columns are dropped.
    """
    held = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda bit: F.getbit("parts", bit) == 1)
    spread = groups.withColumn("part", F.explode(held)).drop("parts")
    return rows.join(spread, [*keys, "part"]).drop("part")
