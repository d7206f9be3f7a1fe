"""Connected components of a graph given as links, by repeated contraction.

In each round every node points to the neighbour, or itself, that comes first
in a fixed pseudo-random order, and the links are redrawn between what their
ends point to.  Pointers only lead forward in that order, so they form no
circle, and the number of nodes that still have links shrinks by a constant
share a round, whatever the shape of the graph.  A node with very many
neighbours needs only the first of them, which is found before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of ``links`` (``a``, ``b``), both long.

    Nodes have the same root if and only if a path of links joins them; the
    root is one of them.  The session needs a checkpoint folder.
    """
    links = links.where("a <> b").distinct().checkpoint()
    steps: list[DataFrame] = []
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        place = lambda c: F.struct(F.xxhash64(c).alias("place"), F.col(c).alias("id"))
        step = (
            ends.groupBy("node")
            .agg(F.min(place("other")).alias("first"))
            .select("node", F.least("first", place("node"))["id"].alias("next"))
            .checkpoint()
        )
        steps.append(step)
        links = (
            links.join(step.select(F.col("node").alias("a"), F.col("next").alias("next_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("next").alias("next_b")), "b")
            .where("next_a <> next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        onward = step.select(F.col("node").alias("root"), F.col("next").alias("onward"))
        return found.join(onward, "root", "left").select("node", F.coalesce("onward", "root").alias("root"))

    return reduce(follow, steps[1:], steps[0].withColumnRenamed("next", "root"))
