"""The latest totals of each key in sliding windows, kept live over a change log.

The job streams the log that a totals job writes, one row for each key and change
with the time of its batch.  A watermark on that time closes windows, and closed
windows leave the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions import metrics as M
from clickpulse.streaming import changelog as CL
from clickpulse.streaming import state_partitions

KEY = M.KEY_COLUMNS
COUNTS = M.COUNT_COLUMNS
CHANGES_SCHEMA = "batch_time timestamp, product string, timestamp_hour bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)


def latest_in_windows(changes: DataFrame, window_seconds: int = 50, slide_seconds: int = 10, delay_seconds: int = 60) -> DataFrame:
    """Each key's last change in every window of ``batch_time``; changes that come later than the delay allows are left out."""
    window = F.window("batch_time", f"{window_seconds} seconds", f"{slide_seconds} seconds")
    timed = changes.withWatermark("batch_time", f"{delay_seconds} seconds")
    latest = timed.groupBy(window, *KEY).agg(F.max_by(F.struct(*COUNTS), "batch_time").alias("latest"))
    return latest.select(F.col("window.end").alias("window_end"), *KEY, "latest.*")


def start_sliding_latest(
    spark: SparkSession,
    changes_dir: str,
    checkpoint_dir: str,
    log_dir: str,
    window_seconds: int = 50,
    slide_seconds: int = 10,
    delay_seconds: int = 60,
    trigger_seconds: int = 10,
    available_now: bool = False,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the change log in ``changes_dir``, and log every window's changed keys.

    The state holds the windows of a batch and those still open.  A long log that is
    there at the start needs ``max_files_per_trigger``, with its files in time order.
    """
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    changes = reader.parquet(changes_dir)
    writer = latest_in_windows(changes, window_seconds, slide_seconds, delay_seconds).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    with state_partitions(spark, partitions):
        return writer.foreachBatch(lambda rows, batch_id: CL.write_batch(rows, log_dir, batch_id)).start()


def windows(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every window so far, with each key's latest totals in it."""
    log = CL.read_log(spark, log_dir, CHANGES_SCHEMA.replace("batch_time", "window_end", 1) + ", batch_id bigint")
    return CL.latest_per_key(log, ("window_end", *KEY)).select("window_end", *KEY, *COUNTS)
