"""Hourly totals that leave out late rows, by a watermark on event time.

The watermark trails the newest event time of all earlier arrival slots by
``delay_seconds``.  An hour is closed once the watermark has passed its end, and
rows that arrive for it later are late.  The clock moves by arrival slots, so
the answer doesn't depend on how files are dealt over micro-batches.

Event times further ahead of their file's arrival than ``margin_seconds`` come
from a wrong clock.  Such rows are counted, but don't move the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions import metrics as M
from clickpulse.functions.numeric import floor_div
from clickpulse.operators import logs as L
from clickpulse.operators.scan import prefix_aggregate
from clickpulse.streaming import changelog as CL
from clickpulse.streaming import state_partitions
from clickpulse.streaming.totals import _trigger

KEY = M.KEY_COLUMNS
HOUR_MS = 3_600_000
SLOTS_PER_BLOCK = 360
LOG_SCHEMA = "product string, timestamp_hour bigint, slot bigint, newest_ms bigint, " + ", ".join(
    f"{c} bigint" for c in M.COUNT_COLUMNS
)


def start_watermarked_hourly(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint_dir: str,
    log_dir: str,
    margin_seconds: int = 86_400,
    interval_seconds: int = 10,
    trigger_seconds: int | None = 10,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Log each batch's counts per key and arrival slot, with the newest event time that moves the clock."""
    activity = L.parse_lines(lines, keep=("slot",), with_ms=True)
    latest_ms = (F.col("slot") + 1) * (interval_seconds * 1000) + margin_seconds * 1000
    newest = F.max(F.when(F.col("ms") <= latest_ms, F.col("ms"))).alias("newest_ms")

    def handle(batch: DataFrame, batch_id: int) -> None:
        CL.write_batch(batch.groupBy(*KEY, "slot").agg(newest, *M.action_count_aggs()), log_dir, batch_id)

    writer = _trigger(activity.writeStream.option("checkpointLocation", checkpoint_dir), trigger_seconds, available_now)
    with state_partitions(spark, partitions):
        return writer.foreachBatch(handle).start()


def hourly_totals(spark: SparkSession, log_dir: str, delay_seconds: int = 7200) -> DataFrame:
    """Counts per product and hour without the rows that came after their hour was closed."""
    log = CL.read_log(spark, log_dir, LOG_SCHEMA)
    slots = log.groupBy("slot").agg(F.max("newest_ms").alias("newest_ms"))
    slots = slots.withColumn("block", floor_div(F.col("slot"), SLOTS_PER_BLOCK))
    clock = prefix_aggregate(slots, "slot", "block", {"newest_ms": "clock_ms"}, kind="max", inclusive=False)
    in_time = F.coalesce(F.col("timestamp_hour") + HOUR_MS > F.col("clock_ms") - delay_seconds * 1000, F.lit(True))
    return (
        log.join(clock.select("slot", "clock_ms"), "slot")
        .where(in_time)
        .groupBy(*KEY)
        .agg(*(F.sum(c).alias(c) for c in M.COUNT_COLUMNS))
    )
