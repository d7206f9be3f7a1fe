"""A trie of conversations: which of them begin alike, how far, and what sharing their beginnings saves.

A node stands for a sequence of turns that at least one conversation begins with;
the root stands for none.  A node is known by a 128-bit hash of its turns and
their places, so no text is moved after hashing.

Sums over all that lies below a node are made in bands of fixed height.  A node
adds its values only to the nodes above it in its own band.  The bands' topmost
nodes then form a trie of their own, which is summed in the same way, and their
totals are added to the band above.  A trie of any depth takes as many rounds as
its depth has digits to the base of a band's height, and no node is ever copied
more often than a band is high.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.numeric import floor_div
from clickpulse.sources.workspace import written

BAND = 32
#: A long conversation is put in order in stretches of so many turn numbers.
STRETCH = 1_000
_BEFORE_ALL = -(1 << 63)


class Trie(NamedTuple):
    """``nodes``, and for each conversation (``conv_id``) the ``node`` that it ends at."""

    nodes: DataFrame
    ends: DataFrame


def _scan(
    rows: DataFrame, order: list[str], values: dict[str, Column], total: Callable[..., Column], add: Callable[[Column, Column], Column]
) -> DataFrame:
    """``rows`` with the running ``total`` of ``values`` in each conversation, by ``stretch`` and within it by ``order``."""
    within = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("conv_id", "stretch").agg(*(total(x).alias(name) for name, x in values.items()))
    carried = stretches.select("conv_id", "stretch", *(F.coalesce(total(x).over(earlier), F.lit(0)).alias(f"before_{x}") for x in values))
    scanned = rows.select("*", *(total(x).over(within).alias(name) for name, x in values.items())).join(carried, ["conv_id", "stretch"])
    return scanned.withColumns({x: add(F.col(x), F.col(f"before_{x}")) for x in values}).drop("stretch", *(f"before_{x}" for x in values))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of each turn, by ``turn``.

    Null turn numbers come first, and turns with equal numbers are ordered by
    role and text.  A null role or text becomes empty.  Turns without
    ``conv_id`` are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")),
        F.coalesce(floor_div(F.col("turn"), STRETCH), F.lit(_BEFORE_ALL)).alias("stretch"),
    )
    placed = _scan(rows, ["turn", "role", "text"], {"place": F.lit(1)}, F.sum, lambda x, before: x + before)
    return placed.select("conv_id", "place", "role", "text")


def _steps(turns: DataFrame) -> DataFrame:
    """For each turn of a conversation its ``depth``, ``node``, that node's ``parent`` and the text's ``size`` in bytes."""
    role, text, place = F.col("role"), F.col("text"), F.col("place")
    rows = numbered_turns(turns).select(
        "conv_id", place.alias("depth"), F.octet_length(text).cast("long").alias("size"), floor_div(place, STRETCH).alias("stretch"),
        F.xxhash64(place, role, text).alias("own_a"), F.xxhash64(text, place, role).alias("own_b"),
    )
    hashed = _scan(
        rows, ["depth"], {"a": F.col("own_a"), "b": F.col("own_b")}, F.bit_xor, lambda x, before: x.bitwiseXOR(before)
    )
    parent = F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b"))
    return hashed.select("conv_id", "depth", "size", F.struct("a", "b").alias("node"), parent.alias("parent"))


def subtree_totals(nodes: DataFrame, steps: DataFrame, values: tuple[str, ...], band: int = BAND) -> DataFrame:
    """``node`` and ``values``, each summed over the node itself and all below it.

    ``nodes`` has ``node``, ``depth``, the ``conv_id`` of a conversation through it,
    and ``values``.  ``steps`` has the ``parent`` at each ``depth`` from 1 of these
    conversations.
    """
    depth = F.col("depth")
    in_band = Window.partitionBy("conv_id", floor_div(depth - 1, band)).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    lines = steps.select("conv_id", "depth", F.collect_list("parent").over(in_band).alias("above"))  # band nodes at most
    placed = written(nodes.join(lines, ["conv_id", "depth"], "left"), "trie-nodes")

    def with_added(rows: DataFrame, below: DataFrame) -> DataFrame:
        sums = below.groupBy("node").agg(*(F.sum(x).alias(f"more_{x}") for x in values))
        added = {x: F.col(x) + F.coalesce(f"more_{x}", F.lit(0)) for x in values}
        return rows.join(sums, "node", "left").withColumns(added).select(*rows.columns)

    deepest = placed.agg(F.max("depth")).first()[0] or 0
    sending = placed if deepest <= band else placed.where(depth % band != 0)
    summed = with_added(placed, sending.select(F.explode("above").alias("node"), *values))
    if deepest <= band:
        return summed.select("node", *values)
    summed = written(summed, "trie-bands")
    tops = summed.where(depth % band == 0)
    higher = lines.where(depth % band == 0).select("conv_id", floor_div(depth, band).alias("depth"), F.get("above", F.lit(0)).alias("parent"))
    done = written(subtree_totals(tops.select("node", floor_div(depth, band).alias("depth"), "conv_id", *values), higher, values, band), "trie-tops")
    # The topmost node above is complete already.
    received = tops.select("node", "above").join(done, "node").select(F.explode(F.slice("above", 2, band)).alias("node"), *values)
    return with_added(summed.where(depth % band != 0), received).select("node", *values).unionByName(done)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` can name more of them by ``conv_id``, which have no turns.
    Each node has ``node``, ``depth``, ``conv_id`` (the smallest of its
    conversations), ``parent`` and ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children from here
    down) and ``saved_bytes``: what is saved from here down if each node's last
    text is stored once instead of once a conversation.  Order and nulls are
    those of ``numbered_turns``; without conversations there are no nodes.
    """
    steps = written(_steps(turns), "trie-steps")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast(ids.schema["conv_id"].dataType)).where("conv_id is not null"))
    none = F.lit(0).cast("long")
    root = F.struct(none.alias("a"), none.alias("b"))
    last = steps.groupBy("conv_id").agg(F.max("depth").alias("depth")).join(steps.select("conv_id", "depth", "node"), ["conv_id", "depth"])
    ends = written(ids.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node")), "trie-ends")

    counts = (F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    first = ends.agg(*counts).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"), none.alias("depth"), none.alias("size"), "conv_id", "n_convs"
    )
    nodes = written(steps.groupBy("node", "parent", "depth", "size").agg(*counts).unionByName(first), "trie-shared")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", none))
    own = nodes.select(
        "node", "depth", "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes"),
    )
    totals = subtree_totals(own, steps, ("n_leaves", "saved_bytes"), band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(parents, "parent", "left")
    return Trie(found.select("node", "depth", "conv_id", "parent", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends)
