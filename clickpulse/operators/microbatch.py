"""Micro-batch state semantics evaluated as one batch computation.

A streaming job that runs a micro-batch every ``interval`` seconds keeps, per
key ``(product, timestamp_hour)``, running counts (or a visitor sketch).  A
key that gets no rows for longer than ``timeout`` seconds is evicted in the
first batch where ``(batch - last batch with rows) * interval > timeout``;
later rows restart it from empty.

Given rows tagged with the index (``slot``) of the batch they arrived in,
everything the job would publish follows from per-(key, slot) partial
aggregates and window functions over each key's slots:

* a key restarts at slot ``s`` when its previous active slot ``p`` satisfies
  ``(s - 1 - p) * interval > timeout``;
* a running sum of restarts numbers the key's life segments;
* running aggregates within a segment give the state after each batch;
* a segment ending at slot ``l`` is evicted at ``l + timeout // interval + 1``.

Rows are pre-aggregated per (key, slot) before any window, so a window
partition holds at most one row per batch of a key, however hot the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions import metrics as M
from clickpulse.functions import sketches as H
from clickpulse.functions.calendar import slot_start
from clickpulse.operators.scan import prefix_aggregate

KEY = M.KEY_COLUMNS
NEVER = None  # timeout meaning "state never expires"


def _key_window():
    return Window.partitionBy(*KEY).orderBy("slot")


def _running(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def batch_counts(rows: DataFrame) -> DataFrame:
    """Action counts of each batch alone, per key and slot."""
    return rows.groupBy(*KEY, "slot").agg(*M.action_count_aggs())


def batch_sketches(rows: DataFrame) -> DataFrame:
    """Visitor sketch of each batch alone, per key and slot."""
    return rows.groupBy(*KEY, "slot").agg(H.visitor_sketch(F.col("visitor")).alias("sketch"))


def segment(per_batch: DataFrame, timeout_seconds: int | None, interval_seconds: int) -> DataFrame:
    """Number each key's life segments and mark where each segment ends.

    Adds ``seg``, ``ends_segment``, ``evict_slot`` (the slot that evicts the
    segment if nothing arrives) and ``restart`` (1 on a segment's first row).
    """
    w = _key_window()
    prev = F.lag("slot").over(w)
    nxt = F.lead("slot").over(w)
    if timeout_seconds is None:
        restart = prev.isNull()
        ends = nxt.isNull()
        evict = F.lit(None).cast("bigint")
    else:
        limit = F.lit(timeout_seconds)
        restart = prev.isNull() | ((F.col("slot") - 1 - prev) * interval_seconds > limit)
        ends = nxt.isNull() | ((nxt - 1 - F.col("slot")) * interval_seconds > limit)
        evict = F.col("slot") + F.lit(timeout_seconds // interval_seconds + 1)
    marked = per_batch.select(
        "*",
        restart.cast("int").alias("restart"),
        ends.alias("ends_segment"),
        nxt.alias("next_slot"),
        evict.cast("bigint").alias("evict_slot"),
    )
    return marked.withColumn("seg", F.sum("restart").over(_running(w)))


def _segment_window():
    return _running(Window.partitionBy(*KEY, "seg").orderBy("slot"))


def running_counts(segmented: DataFrame) -> DataFrame:
    """Replace per-batch counts with counts since the segment started, after each batch."""
    w = _segment_window()
    return segmented.select(
        *[c for c in segmented.columns if c not in M.COUNT_COLUMNS],
        *[F.sum(c).over(w).cast("bigint").alias(c) for c in M.COUNT_COLUMNS],
        F.col("purchase_count").alias("_batch_purchases"),
        F.col("add_to_cart_count").alias("_batch_cart_adds"),
        F.col("page_view_count").alias("_batch_page_views"),
    )


def running_sketches(segmented: DataFrame) -> DataFrame:
    """Replace per-batch sketches with the union since the segment started, plus its estimate."""
    w = _segment_window()
    union = H.merge_sketches(F.col("sketch")).over(w)
    return segmented.withColumn("sketch", union).withColumn("unique_visitors", H.estimate(F.col("sketch")))


def _final(segmented: DataFrame, values: list[Column], upto_slot: int | None) -> DataFrame:
    """Each key's ``values`` over its newest life segment, as of batch ``upto_slot`` (default: the end).

    Only the final state is wanted here, so rows are aggregated per life
    segment (combined map-side) rather than after every batch.  The result has
    the shape of a key's latest state: ``slot`` of its last batch with rows,
    and no ``next_slot``.
    """
    rows = segmented if upto_slot is None else segmented.where(F.col("slot") <= F.lit(upto_slot))
    per_segment = rows.groupBy(*KEY, "seg").agg(*values, F.max("slot").alias("slot"))
    held = [c for c in per_segment.columns if c not in (*KEY, "seg")]
    latest = per_segment.groupBy(*KEY).agg(F.max_by(F.struct(*held), F.col("seg")).alias("_s"))
    return latest.select(*KEY, "_s.*", F.lit(None).cast("bigint").alias("next_slot"))


def final_counts(segmented: DataFrame, upto_slot: int | None = None) -> DataFrame:
    """Each key's counts since its last restart."""
    return _final(segmented, M.sum_count_aggs(), upto_slot)


def final_sketches(segmented: DataFrame, upto_slot: int | None = None) -> DataFrame:
    """Each key's visitor sketch since its last restart, and its estimate."""
    final = _final(segmented, [H.merge_sketches(F.col("sketch")).alias("sketch")], upto_slot)
    return final.withColumn("unique_visitors", H.estimate(F.col("sketch")))


def final_states(segmented: DataFrame, upto_slot: int | None = None) -> DataFrame:
    """Each key's counts and visitors since its last restart."""
    final = _final(segmented, [*M.sum_count_aggs(), H.merge_sketches(F.col("sketch")).alias("sketch")], upto_slot)
    return final.withColumn("unique_visitors", H.estimate(F.col("sketch")))


def window_end(first_slot: int, last_slot: int, slide_batches: int = 1) -> int:
    """Last batch of the newest published window."""
    return last_slot - (last_slot - first_slot) % slide_batches


def with_batch_time(df: DataFrame, interval_seconds: int, slot: str = "slot", name: str = "batch_time") -> DataFrame:
    return df.withColumn(name, slot_start(F.col(slot), interval_seconds))


def live_after(state: DataFrame, last_slot: int | Column, timeout_seconds: int | None, interval_seconds: int) -> DataFrame:
    """Keys live after batch ``last_slot``, with their state as of their latest batch."""
    latest = state.where(F.col("next_slot").isNull())
    if timeout_seconds is None:
        return latest
    return latest.where((F.lit(last_slot) - F.col("slot")) * interval_seconds <= F.lit(timeout_seconds))


def evictions(state: DataFrame, last_slot: int) -> DataFrame:
    """One row per eviction up to ``last_slot``: the evicting slot and the state dropped."""
    return state.where(F.col("ends_segment") & (F.col("evict_slot") <= F.lit(last_slot)))


def latest_in_window(
    state: DataFrame,
    first_slot: int,
    last_slot: int,
    window_batches: int,
    timeout_seconds: int | None,
    interval_seconds: int,
    slide_batches: int = 1,
) -> DataFrame:
    """The published view after ``last_slot``: keys live after a batch of the newest window.

    Windows of ``window_batches`` batches end every ``slide_batches``
    batches counted from ``first_slot``; the newest is the last one ending by
    ``last_slot``.  Each key shows its state as of the latest batch of that
    window after which it was live.
    """
    end = window_end(first_slot, last_slot, slide_batches)
    start = max(end - window_batches + 1, first_slot)
    upto = state.where(F.col("slot") <= F.lit(end))
    latest = upto.where(F.col("next_slot").isNull() | (F.col("next_slot") > F.lit(end)))
    if timeout_seconds is None:
        return latest
    return latest.where(F.col("slot") + F.lit(timeout_seconds // interval_seconds) >= F.lit(start))


def sliding_latest(state: DataFrame, last_slot: int, window_batches: int) -> DataFrame:
    """For every window of ``window_batches`` batches ending at ``e``, each key's latest state in it.

    A state row at slot ``s`` is the latest of its key for windows ending at
    ``s`` up to the key's next change or ``s + window_batches - 1``, so each
    row fans out to at most ``window_batches`` windows.
    """
    upper = F.least(
        F.col("slot") + F.lit(window_batches - 1),
        F.coalesce(F.col("next_slot") - 1, F.lit(last_slot)),
        F.lit(last_slot),
    )
    return state.withColumn("window_slot", F.explode(F.sequence(F.col("slot"), upper)))


def held_events(state: DataFrame) -> DataFrame:
    """``state`` with the events each key holds after a batch (``held``) and got in it (``gained``)."""
    gained = F.col("_batch_purchases") + F.col("_batch_cart_adds") + F.col("_batch_page_views")
    return state.withColumns({"held": M.held_events(), "gained": gained})


def held_sketch_bytes(state: DataFrame) -> DataFrame:
    """``state`` with the size of each key's sketch after a batch (``held``) and its growth in it (``gained``)."""
    sized = state.withColumn("held", F.octet_length("sketch").cast("bigint")).drop("sketch")
    before = F.when(F.col("restart") == 0, F.lag("held").over(_key_window()))
    return sized.withColumn("gained", F.col("held") - F.coalesce(before, F.lit(0)))


def state_size(
    spark: SparkSession, state: DataFrame, first_slot: int, last_slot: int, interval_seconds: int, name: str,
    block_batches: int = 360,
) -> DataFrame:
    """Per batch (empty ones included): live keys, and as ``name`` the sum of what they hold.

    Each state row adds what its key ``gained`` at its slot (and one live key if
    it starts a segment); a row that ends a segment evicted by ``last_slot``
    also removes the key and what it ``held`` at the eviction slot.  Both
    changes come from one pass over the state, are summed per slot and
    accumulated with a blocked prefix sum.
    """
    add = F.struct(F.col("slot").alias("slot"), F.col("restart").cast("bigint").alias("d_keys"),
                   F.col("gained").cast("bigint").alias("d_held"))
    drop = F.struct(F.col("evict_slot").alias("slot"), F.lit(-1).cast("bigint").alias("d_keys"),
                    (-F.col("held")).cast("bigint").alias("d_held"))
    evicted = F.col("ends_segment") & (F.col("evict_slot") <= F.lit(last_slot))
    deltas = state.select(F.inline(F.when(evicted, F.array(add, drop)).otherwise(F.array(add))))
    changes = deltas.groupBy("slot").agg(F.sum("d_keys").alias("d_keys"), F.sum("d_held").alias("d_held"))
    slots = spark.range(first_slot, last_slot + 1).withColumnRenamed("id", "slot")
    filled = slots.join(changes, on="slot", how="left").withColumn(
        "_block", F.call_function("div", F.col("slot") - F.lit(first_slot), F.lit(block_batches))
    )
    totals = prefix_aggregate(filled, "slot", "_block", {"d_keys": "live_keys", "d_held": name}, kind="sum")
    return with_batch_time(totals, interval_seconds).select("batch_time", "live_keys", name)
