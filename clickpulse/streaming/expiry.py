"""Running totals with idle expiry, kept as a log of counts per key and arrival slot.

Each micro-batch adds the counts of its rows per (product, hour) and arrival
slot, the interval in which their file landed.  What the totals are after any
slot, which keys are live and which have expired follows from the log by the
same rules as in batch replays.  So the answers don't depend on how files are
dealt over micro-batches: several files of a slot may come in different
batches, late files count in the slot they landed in, and a retried batch
replaces its own part of the log.

A key that gets no rows for more than ``timeout`` seconds is dropped; later
rows restart it from zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions import metrics as M
from clickpulse.functions.calendar import slot_start
from clickpulse.operators import logs as L
from clickpulse.operators import microbatch as B
from clickpulse.streaming import changelog as CL
from clickpulse.streaming import state_partitions

KEY = M.KEY_COLUMNS
COUNTS = M.COUNT_COLUMNS
LOG_SCHEMA = "product string, timestamp_hour bigint, slot bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)


def start_expiring_totals(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint_dir: str,
    log_dir: str,
    timeout_seconds: int = 7200,
    interval_seconds: int = 10,
    view: str | None = "statefulActivityByProduct",
    trigger_seconds: int | None = 10,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Log the counts of every batch, and publish the live keys as ``view``."""
    defined = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        CL.write_batch(B.batch_counts(batch).select(*KEY, "slot", *COUNTS), log_dir, batch_id)
        if view and not defined:
            define_live_view(spark, view, log_dir, timeout_seconds, interval_seconds)
            defined.append(view)

    activity = L.parse_lines(lines, keep=("slot",), fields=("action", "product"))
    writer = activity.writeStream.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    with state_partitions(spark, partitions):
        return writer.foreachBatch(handle).start()


def slot_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """The logged counts, one row for each key and slot."""
    log = CL.read_log(spark, log_dir, LOG_SCHEMA)
    return log.groupBy(*KEY, "slot").agg(*(F.sum(c).alias(c) for c in COUNTS))


def _last_slot(spark: SparkSession, log_dir: str, as_of_slot: int | None) -> int:
    if as_of_slot is not None:
        return as_of_slot
    newest = CL.read_log(spark, log_dir, LOG_SCHEMA).agg(F.max("slot")).first()[0]
    return -1 if newest is None else int(newest)


def _with_ratio(totals: DataFrame) -> DataFrame:
    return totals.withColumn("under_exposed", M.under_exposed(F.col("page_view_count"), F.col("purchase_count")))


def define_live_view(spark: SparkSession, view: str, log_dir: str, timeout_seconds: int, interval_seconds: int = 10) -> None:
    """Define ``view`` as what ``live_keys`` returns, resolved afresh by every query."""
    location = log_dir.replace("`", "``")
    sums = ", ".join(f"sum({c}) AS {c}" for c in COUNTS)
    idle = f"(slot - 1 - lag(slot) OVER (PARTITION BY product, timestamp_hour ORDER BY slot)) * {int(interval_seconds)}"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW `{view}` AS
        WITH slots AS (
            SELECT product, timestamp_hour, slot, {sums} FROM parquet.`{location}` GROUP BY product, timestamp_hour, slot
        ), starts AS (
            SELECT *, CASE WHEN coalesce({idle} > {int(timeout_seconds)}, true) THEN slot END AS start FROM slots
        ), lives AS (
            SELECT *, max(start) OVER (PARTITION BY product, timestamp_hour) AS last_start FROM starts
        ), totals AS (
            SELECT product, timestamp_hour, {sums}, max(slot) AS slot
            FROM lives WHERE slot >= last_start GROUP BY product, timestamp_hour
        )
        SELECT product, timestamp_hour, {", ".join(COUNTS)},
               CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count div purchase_count END AS under_exposed
        FROM totals
        WHERE ((SELECT max(slot) FROM parquet.`{location}`) - slot) * {int(interval_seconds)} <= {int(timeout_seconds)}"""
    )


def live_keys(
    spark: SparkSession, log_dir: str, timeout_seconds: int | None, interval_seconds: int = 10, as_of_slot: int | None = None
) -> DataFrame:
    """Totals of the keys live after slot ``as_of_slot`` (default: the newest logged), with views per purchase.

    Without a timeout every key is live.
    """
    last = _last_slot(spark, log_dir, as_of_slot)
    counts = slot_counts(spark, log_dir).where(F.col("slot") <= last)
    totals = B.final_counts(B.segment(counts, timeout_seconds, interval_seconds))
    return _with_ratio(B.live_after(totals, last, timeout_seconds, interval_seconds).select(*KEY, *COUNTS))


def live_keys_by_timeout(
    spark: SparkSession, log_dir: str, timeouts: Sequence[int], interval_seconds: int = 10, as_of_slot: int | None = None
) -> DataFrame:
    """What ``live_keys`` gives under each of ``timeouts``, marked with ``timeout_seconds``."""
    found = [
        live_keys(spark, log_dir, t, interval_seconds, as_of_slot).select(F.lit(t).cast("bigint").alias("timeout_seconds"), "*")
        for t in timeouts
    ]
    return reduce(DataFrame.unionByName, found)


def _states(spark: SparkSession, log_dir: str, timeout_seconds: int | None, interval_seconds: int) -> DataFrame:
    return B.running_counts(B.segment(slot_counts(spark, log_dir), timeout_seconds, interval_seconds))


def evictions(
    spark: SparkSession, log_dir: str, timeout_seconds: int, interval_seconds: int = 10, as_of_slot: int | None = None
) -> DataFrame:
    """Every key dropped so far, with the slot that dropped it and the totals it held."""
    dropped = B.evictions(_states(spark, log_dir, timeout_seconds, interval_seconds), _last_slot(spark, log_dir, as_of_slot))
    return dropped.select(*KEY, slot_start(F.col("evict_slot"), interval_seconds).alias("evicted_at"), *COUNTS)


def updates(spark: SparkSession, log_dir: str, timeout_seconds: int | None, interval_seconds: int = 10) -> DataFrame:
    """Each key's totals after every slot that has rows of it, with views per purchase."""
    states = _states(spark, log_dir, timeout_seconds, interval_seconds)
    return _with_ratio(B.with_batch_time(states, interval_seconds).select("batch_time", *KEY, *COUNTS))


def sliding_latest(
    spark: SparkSession, log_dir: str, window_batches: int = 5, timeout_seconds: int | None = None, interval_seconds: int = 10
) -> DataFrame:
    """Each key's latest totals in every window of ``window_batches`` slots, moving one slot at a time."""
    fanned = B.sliding_latest(
        _states(spark, log_dir, timeout_seconds, interval_seconds), _last_slot(spark, log_dir, None), window_batches
    )
    return fanned.select(slot_start(F.col("window_slot") + 1, interval_seconds).alias("window_end"), *KEY, *COUNTS)
