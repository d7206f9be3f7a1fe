"""Running totals and distinct visitors over the landing stream.

The never-expiring jobs are plain streaming aggregations: Spark keeps the
per-key totals (or sketches) in its checkpointed state store, combines each
batch's rows map-side before touching state, and in update mode emits only
the keys a batch changed.  Those changes go to a change log per batch; the
latest row per key is the current table, republished as a temporary view
after every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions import metrics as M
from clickpulse.functions import sketches as H
from clickpulse.functions.calendar import MAX_TIMESTAMP_MS, MIN_TIMESTAMP_MS, slot_start
from clickpulse.operators import logs as L
from clickpulse.operators.microbatch import batch_counts, with_batch_time
from clickpulse.streaming import changelog as CL
from clickpulse.streaming import state_partitions
from clickpulse.streaming.handover import continued_counts

KEY = M.KEY_COLUMNS


def running_counts(activity: DataFrame) -> DataFrame:
    """Totals per key, with the latest arrival slot that changed each key."""
    return activity.groupBy(*KEY).agg(*M.action_count_aggs(), F.max("slot").alias("last_slot"))


def running_visitor_sketches(activity: DataFrame) -> DataFrame:
    """Visitor sketch per key (state never expires) and its estimate."""
    sketches = activity.groupBy(*KEY).agg(H.visitor_sketch(F.col("visitor")).alias("sketch"))
    return sketches.select(*KEY, H.estimate(F.col("sketch")).alias("unique_visitors"))


def exact_visitors(activity: DataFrame, hour_watermark: str | None = None) -> DataFrame:
    """Exact distinct visitors per key: each (key, visitor) is kept once in state, then counted.

    Without ``hour_watermark`` the state keeps every (key, visitor) seen.
    With it (for example ``"2 hours"``), hours that fall behind the newest
    hour by more than the delay are finalised and their entries dropped, so
    state stays bounded; rows for such hours arriving later are ignored.
    """
    if hour_watermark is None:
        firsts = activity.select(*KEY, "visitor").dropDuplicates([*KEY, "visitor"])
        return firsts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("unique_visitors"))
    ms = F.col("timestamp_hour")
    timed = activity.where(ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS)).select(
        "product", "visitor", F.timestamp_millis(ms).alias("hour_time")
    )
    firsts = timed.withWatermark("hour_time", hour_watermark).dropDuplicates(["product", "hour_time", "visitor"])
    counted = firsts.groupBy("product", "hour_time").agg(F.count(F.lit(1)).alias("unique_visitors"))
    return counted.select("product", F.unix_millis("hour_time").alias("timestamp_hour"), "unique_visitors")


def _trigger(writer, trigger_seconds: int | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger_seconds:
        return writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer


def publish_changes(
    spark: SparkSession,
    log_dir: str,
    view: str | None,
    preview_rows: int = 0,
    interval_seconds: int = 10,
    keys: tuple[str, ...] = KEY,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler: log the batch's changed keys, keep the view current, print a preview.

    The view is defined over the change log once per run (see
    ``changelog.define_latest_view``), so publishing costs nothing per batch.
    """
    defined = []

    def handle(changed: DataFrame, batch_id: int) -> None:
        rows = changed
        if "last_slot" in changed.columns:
            rows = changed.withColumn("batch_time", slot_start(F.col("last_slot"), interval_seconds))
        if preview_rows:
            rows = rows.persist()  # written and shown: compute the batch once
        CL.write_batch(rows, log_dir, batch_id)
        if view and not defined:
            CL.define_latest_view(spark, view, log_dir, keys, rows.columns)
            defined.append(view)
        if preview_rows:
            rows.show(preview_rows, truncate=False)
            rows.unpersist()

    return handle


def start_changes_query(
    aggregated: DataFrame,
    spark: SparkSession,
    checkpoint_dir: str,
    log_dir: str,
    view: str | None = None,
    trigger_seconds: int | None = 10,
    available_now: bool = False,
    preview_rows: int = 0,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run an aggregation in update mode, logging each batch's changed keys.

    ``partitions`` sets the state partition count on the first start (see
    ``streaming.state_partitions``); a restarted query keeps its checkpoint's.
    """
    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = _trigger(writer, trigger_seconds, available_now)
    with state_partitions(spark, partitions):
        return writer.foreachBatch(publish_changes(spark, log_dir, view, preview_rows)).start()


def current_table(spark: SparkSession, log_dir: str, keys: tuple[str, ...] = KEY) -> DataFrame:
    """The latest row of every key in a change log."""
    return CL.latest_per_key(CL.read_log(spark, log_dir), keys).drop("batch_id")


def start_ingest(
    lines: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    trigger_seconds: int | None = 10,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse every new line once and append the activity rows to a Parquet folder.

    The file sink records committed batches in the checkpoint and the output
    folder's log, so a restarted job never writes a file's rows twice.
    """
    activity = L.parse_lines(lines, keep=("file_name", "line_no"))
    writer = activity.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", output_dir)
    return _trigger(writer, trigger_seconds, available_now).start()


def start_running_totals(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint_dir: str,
    log_dir: str,
    view: str = "ActivityByProduct",
    trigger_seconds: int | None = 10,
    available_now: bool = False,
    preview_rows: int = 10,
    partitions: int | None = None,
    initial_dir: str | None = None,
) -> StreamingQuery:
    """Never-expiring hourly totals, republished as ``view`` after every batch.

    With ``initial_dir`` they begin with the totals stored there (see ``handover``); a restart needs it again.
    """
    activity = L.parse_lines(lines, keep=("slot",))
    counts = continued_counts(activity, initial_dir) if initial_dir else running_counts(activity)
    return start_changes_query(
        counts, spark, checkpoint_dir, log_dir, view, trigger_seconds, available_now, preview_rows,
        partitions=partitions,
    )


def start_running_visitors(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint_dir: str,
    log_dir: str,
    view: str | None = "VisitorsByProduct",
    exact: bool = False,
    trigger_seconds: int | None = 10,
    available_now: bool = False,
    hour_watermark: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Never-expiring distinct visitors per key: sketch estimates, or exact counts."""
    activity = L.parse_lines(lines)
    aggregated = exact_visitors(activity, hour_watermark) if exact else running_visitor_sketches(activity)
    return start_changes_query(
        aggregated, spark, checkpoint_dir, log_dir, view, trigger_seconds, available_now, partitions=partitions
    )


def start_batch_counts(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint_dir: str,
    log_dir: str,
    interval_seconds: int = 10,
    trigger_seconds: int | None = 10,
    available_now: bool = False,
    preview_rows: int = 10,
    partitions: int | None = None,
) -> StreamingQuery:
    """Action counts of each micro-batch alone, per key and arrival slot, before any state."""
    activity = L.parse_lines(lines, keep=("slot",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = with_batch_time(batch_counts(batch), interval_seconds).select("batch_time", *KEY, *M.COUNT_COLUMNS)
        if preview_rows:
            counts = counts.persist()
        CL.write_batch(counts, log_dir, batch_id)
        if preview_rows:
            counts.show(preview_rows, truncate=False)
            counts.unpersist()

    writer = _trigger(activity.writeStream.option("checkpointLocation", checkpoint_dir), trigger_seconds, available_now)
    with state_partitions(spark, partitions):
        return writer.foreachBatch(handle).start()
