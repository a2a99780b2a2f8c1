"""Chat formatting: drop logged snapshots of longer conversations, then render the rest.

Chat logs often store a conversation again after every turn. A rolling hash
over the turns identifies every prefix of every conversation; a conversation
whose whole hash is the prefix of a longer one is a snapshot and goes. Only
DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.storage import cut_lineage

PART_TURNS = 1000
ROW_BYTES = 64_000_000
_LAST = 1 << 40


def _rolling_hashes(turns: DataFrame) -> DataFrame:
    """For every turn, the hash of the turns before it (``before``), in two levels.

    Hashes are combined by exclusive or within parts of PART_TURNS turns and
    then over parts, so a very long conversation is spread over many tasks.
    """
    earlier = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv_id", "part").agg(F.bit_xor("hash_a").alias("a"), F.bit_xor("hash_b").alias("b"))
    offsets = totals.select("conv_id", "part", *(F.bit_xor(c).over(parts).alias(f"parts_{c}") for c in "ab"))
    within = turns.select("conv_id", "part", "turn", *(F.bit_xor(f"hash_{c}").over(earlier).alias(f"turns_{c}") for c in "ab"))
    zero = F.lit(0).cast("long")
    before = [F.coalesce(f"parts_{c}", zero).bitwiseXOR(F.coalesce(f"turns_{c}", zero)).alias(c) for c in "ab"]
    return (
        within.join(offsets, ["conv_id", "part"])
        .where("parts_a is not null or turns_a is not null")
        .select(*before)
    )


def render_conversations(conversations: DataFrame, row_bytes: int = ROW_BYTES) -> DataFrame:
    """Render every conversation that is not a snapshot of a longer one.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Of equal conversations the one with the smallest ``conv_id`` stays.
    Returns ``conv_id``, ``part``, ``n_turns`` and ``text``: one row per
    conversation with part 0. Only one with more than ``row_bytes`` of text has a
    row per PART_TURNS turn numbers, in the order of ``part``.
    A turn is rendered as ``<|role|>``, its text and ``<|end|>``, on lines of
    their own. ``<|`` and ``|>`` within texts and roles get a space between the two
    signs, so that no text can pass for a turn.

    A row that repeats another counts once. Turns without a number come last, a
    null role is ``unknown`` and a null text is empty. Rows without a
    conversation id are left out.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST))
    turns = cut_lineage(
        conversations.where("conv_id is not null")
        .select(
            "conv_id",
            turn.alias("turn"),
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .distinct()
        .withColumn("part", F.floor(F.col("turn") / PART_TURNS))
        .withColumn("hash_a", F.xxhash64("turn", "role", "text"))
        .withColumn("hash_b", F.xxhash64("text", F.lit(1), "role", "turn"))
    )
    whole = turns.groupBy("conv_id").agg(
        F.bit_xor("hash_a").alias("a"), F.bit_xor("hash_b").alias("b"), F.sum(F.octet_length("text")).alias("bytes")
    )
    kept = (
        whole.groupBy("a", "b")
        .agg(F.min("conv_id").alias("conv_id"), F.max("bytes").alias("bytes"))
        .join(_rolling_hashes(turns).distinct(), ["a", "b"], "left_anti")
        .select("conv_id", "bytes")
    )

    def plain(words: Column) -> Column:
        return F.replace(F.replace(words, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))

    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    rendered = F.transform(ordered, lambda t: F.concat(
        F.lit("<|"), plain(t["role"]), F.lit("|>\n"), plain(t["text"]), F.lit("\n<|end|>\n")
    ))
    return (
        turns.join(kept, "conv_id")
        .withColumn("part", F.when(F.col("bytes") > row_bytes, F.col("part")).otherwise(0))
        .groupBy("conv_id", "part")
        .agg(F.count("*").alias("n_turns"), F.array_join(rendered, "").alias("text"))
    )
