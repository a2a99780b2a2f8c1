"""Connected components of a link table, computed with joins on Spark.

Alternating star contraction: every node points its larger neighbours to the
smallest neighbour, until each component is a star around its smallest node.
Each step is one aggregate and one join; the number of steps grows with the
logarithm of the longest chain, not with the size of a component. The links of
a node that has very many are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.skew import join_groups, part_of, parts_held
from closebook.llm.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds node ids in its first two columns; direction, repeats,
    self-links and nulls do not matter. Returns ``node``, ``component``; nodes
    that appear in no link between two different nodes are left out.
    """
    left, right = links.columns[:2]
    stars = cut_lineage(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .distinct()
    )
    before = None
    while True:
        stars = cut_lineage(_point_down(_point_across(stars)))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state


def _point_across(stars: DataFrame) -> DataFrame:
    """Point all larger neighbours of a node to the smallest node around it."""
    both = stars.union(stars.select("component", "node")).withColumn("part", part_of("component"))
    lowest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("low"), parts_held().alias("parts"))
    return (
        join_groups(both.where("component > node"), lowest, ["node"])
        .select(F.col("component").alias("node"), F.col("low").alias("component"))
        .distinct()
    )


def _point_down(stars: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them."""
    stars = stars.withColumn("part", part_of("component"))
    lowest = stars.groupBy("node").agg(F.min("component").alias("low"), parts_held().alias("parts"))
    return (
        join_groups(stars, lowest, ["node"])
        .select(F.explode(F.array("node", "component")).alias("node"), F.col("low").alias("component"))
        .where("node != component")
        .distinct()
    )
