"""What the streaming jobs publish, recomputed from the landed-line table.

Landed files are replayed as the file stream sees them: in arrival order,
one micro-batch per ``interval`` seconds of arrival time (``slot``), every
slot from the first to the last file being a batch, empty or not.  The
results are exact and deterministic, so they serve backfills, audits of the
live jobs and any question about past batches, and they run as ordinary
distributed batch plans (see ``operators.microbatch``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import metrics as M
from clickpulse.functions.calendar import batch_slot, slot_start
from clickpulse.operators import logs as L
from clickpulse.operators import microbatch as B
from clickpulse.sources.tables import read_table

KEY = M.KEY_COLUMNS
COUNTS = M.COUNT_COLUMNS
INTERVAL = 10  # seconds per micro-batch of the click jobs
MAIN_TIMEOUT = 7200  # idle timeout of the main job, seconds
SHORT_TIMEOUT = 34  # idle timeout of the short-timeout variant, seconds
WINDOW_SECONDS = 50  # length of the published snapshot window
SLIDE_SECONDS = 10  # slide of the published snapshot window


def idle_expiry_final(rows: DataFrame, timeout_seconds: int, interval_seconds: int, last_slot: int) -> DataFrame:
    """Counts of every key live after batch ``last_slot`` under idle expiry."""
    state = B.final_counts(B.segment(B.batch_counts(rows), timeout_seconds, interval_seconds))
    return B.live_after(state, last_slot, timeout_seconds, interval_seconds).select(*KEY, *COUNTS)


def _slotted_lines(spark: SparkSession, tables_dir: str, interval_seconds: int) -> DataFrame:
    return read_table(spark, tables_dir, "weblog_lines").withColumn("slot", batch_slot(F.col("arrived_at"), interval_seconds))


def _activity(spark: SparkSession, tables_dir: str, field: str = "action", interval_seconds: int = INTERVAL) -> DataFrame:
    """The key, batch slot and one more field of each valid line."""
    return L.parse_lines(_slotted_lines(spark, tables_dir, interval_seconds), keep=("slot",), fields=("product", field))


def _slotted_activity(
    spark: SparkSession, tables_dir: str, interval_seconds: int = INTERVAL, field: str = "action"
) -> tuple[DataFrame, int, int]:
    """Valid activity rows with their batch slot, and the first and last slot with files."""
    slots = _slotted_lines(spark, tables_dir, interval_seconds)
    bounds = slots.agg(F.min("slot").alias("first"), F.max("slot").alias("last")).first()
    rows = _activity(spark, tables_dir, field, interval_seconds)
    if bounds["first"] is None:  # no files, so no batches
        return rows, 0, -1
    return rows, int(bounds["first"]), int(bounds["last"])


def _count_state(spark, tables_dir, timeout_seconds, interval_seconds=INTERVAL):
    rows, first, last = _slotted_activity(spark, tables_dir, interval_seconds)
    state = B.running_counts(B.segment(B.batch_counts(rows), timeout_seconds, interval_seconds))
    return state, first, last


def _count_segments(spark, tables_dir, timeout_seconds, interval_seconds=INTERVAL):
    """Per-batch counts with their key's life segment, for final-state reports."""
    rows, first, last = _slotted_activity(spark, tables_dir, interval_seconds)
    return B.segment(B.batch_counts(rows), timeout_seconds, interval_seconds), first, last


def _sketch_state(spark, tables_dir, timeout_seconds, interval_seconds=INTERVAL):
    """Running visitor sketches after every batch of every key."""
    rows, first, last = _slotted_activity(spark, tables_dir, interval_seconds, "visitor")
    state = B.running_sketches(B.segment(B.batch_sketches(rows), timeout_seconds, interval_seconds))
    return state, first, last


def _sketch_segments(spark, tables_dir, timeout_seconds, interval_seconds=INTERVAL):
    """Per-batch visitor sketches with their key's life segment, for final-state reports."""
    rows, first, last = _slotted_activity(spark, tables_dir, interval_seconds, "visitor")
    return B.segment(B.batch_sketches(rows), timeout_seconds, interval_seconds), first, last


def stream_batch_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action counts of each micro-batch alone, before any state."""
    return B.with_batch_time(B.batch_counts(_activity(spark, tables_dir)), INTERVAL).select("batch_time", *KEY, *COUNTS)


def running_activity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each batch, the never-expiring totals of every key it touched."""
    state, _, _ = _count_state(spark, tables_dir, B.NEVER)
    return B.with_batch_time(state, INTERVAL).select("batch_time", *KEY, *COUNTS)


def stream_under_exposed_updates(spark: SparkSession, tables_dir: str, timeout_seconds: int = MAIN_TIMEOUT) -> DataFrame:
    """Per batch, each updated key's counts since its last restart and views per purchase."""
    state, _, _ = _count_state(spark, tables_dir, timeout_seconds)
    out = B.with_batch_time(state, INTERVAL).select("batch_time", *KEY, *COUNTS)
    return out.withColumn("under_exposed", M.under_exposed(F.col("page_view_count"), F.col("purchase_count")))


def stream_under_exposed(spark: SparkSession, tables_dir: str, timeout_seconds: int = MAIN_TIMEOUT) -> DataFrame:
    """Keys live after the last batch under the 120-minute timeout, with views per purchase."""
    segments, _, last = _count_segments(spark, tables_dir, timeout_seconds)
    live = B.live_after(B.final_counts(segments), last, timeout_seconds, INTERVAL).select(*KEY, *COUNTS)
    return live.withColumn("under_exposed", M.under_exposed(F.col("page_view_count"), F.col("purchase_count")))


def stream_idle_expiry_activity(spark: SparkSession, tables_dir: str, timeout_seconds: int = SHORT_TIMEOUT) -> DataFrame:
    """Keys live after the last batch under the 34-second timeout."""
    segments, _, last = _count_segments(spark, tables_dir, timeout_seconds)
    return B.live_after(B.final_counts(segments), last, timeout_seconds, INTERVAL).select(*KEY, *COUNTS)


def idle_expiry_evictions(spark: SparkSession, tables_dir: str, timeout_seconds: int = SHORT_TIMEOUT) -> DataFrame:
    """Every eviction with the batch that made it and the totals dropped."""
    state, _, last = _count_state(spark, tables_dir, timeout_seconds)
    gone = B.evictions(state, last)
    return gone.select(*KEY, slot_start(F.col("evict_slot"), INTERVAL).alias("evicted_at"), *COUNTS)


def idle_expiry_state_size(spark: SparkSession, tables_dir: str, timeout_seconds: int = SHORT_TIMEOUT) -> DataFrame:
    """Per batch, live keys and the events they hold under the 34-second timeout."""
    state, first, last = _count_state(spark, tables_dir, timeout_seconds)
    return B.state_size(spark, B.held_events(state), first, last, INTERVAL, "held_events")


def landing_visitor_state_size(spark: SparkSession, tables_dir: str, timeout_seconds: int = MAIN_TIMEOUT) -> DataFrame:
    """Per batch, live keys and the bytes of their visitor sketches under the 120-minute timeout."""
    state, first, last = _sketch_state(spark, tables_dir, timeout_seconds)
    return B.state_size(spark, B.held_sketch_bytes(state), first, last, INTERVAL, "sketch_bytes")


def sliding_latest_changes(
    spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Latest never-expiring totals per key in each sliding window of batches."""
    state, _, last = _count_state(spark, tables_dir, B.NEVER)
    fanned = B.sliding_latest(state, last, window_seconds // INTERVAL)
    return fanned.select(slot_start(F.col("window_slot") + 1, INTERVAL).alias("window_end"), *KEY, *COUNTS)


def published_activity_snapshots(
    spark: SparkSession,
    tables_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    timeout_seconds: int = MAIN_TIMEOUT,
    view: str = "ActivityByProduct",
) -> DataFrame:
    """The published view after the last batch: latest state per key over the newest window."""
    segments, first, last = _count_segments(spark, tables_dir, timeout_seconds)
    slide = slide_seconds // INTERVAL
    final = B.final_counts(segments, B.window_end(first, last, slide))
    shown = B.latest_in_window(final, first, last, window_seconds // INTERVAL, timeout_seconds, INTERVAL, slide)
    shown.select(*KEY, *COUNTS).createOrReplaceTempView(view)
    return spark.table(view)


def stream_state_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed totals table after the last batch, with the last batch that changed each key."""
    totals = _activity(spark, tables_dir).groupBy(*KEY).agg(*M.action_count_aggs(), F.max("slot").alias("slot"))
    return totals.select(*KEY, *COUNTS, slot_start(F.col("slot"), INTERVAL).alias("last_batch_time"))


def stream_running_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Never-expiring totals after the last batch."""
    return _activity(spark, tables_dir).groupBy(*KEY).agg(*M.action_count_aggs())


def stream_visitor_estimate_updates(
    spark: SparkSession, tables_dir: str, timeout_seconds: int = MAIN_TIMEOUT
) -> DataFrame:
    """Per batch, each updated key's running visitor estimate since its last restart."""
    state, _, _ = _sketch_state(spark, tables_dir, timeout_seconds)
    return B.with_batch_time(state, INTERVAL).select("batch_time", *KEY, "unique_visitors")


def stream_approx_visitors(spark: SparkSession, tables_dir: str, timeout_seconds: int = MAIN_TIMEOUT) -> DataFrame:
    """Visitor estimates of keys live after the last batch under the 120-minute timeout."""
    segments, _, last = _sketch_segments(spark, tables_dir, timeout_seconds)
    return B.live_after(B.final_sketches(segments), last, timeout_seconds, INTERVAL).select(*KEY, "unique_visitors")


def published_visitor_snapshots(
    spark: SparkSession,
    tables_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    timeout_seconds: int = MAIN_TIMEOUT,
    view: str = "VisitorsByProduct",
) -> DataFrame:
    """The published visitor view after the last batch: latest estimate per key over the newest window."""
    segments, first, last = _sketch_segments(spark, tables_dir, timeout_seconds)
    slide = slide_seconds // INTERVAL
    final = B.final_sketches(segments, B.window_end(first, last, slide))
    shown = B.latest_in_window(final, first, last, window_seconds // INTERVAL, timeout_seconds, INTERVAL, slide)
    shown.select(*KEY, "unique_visitors").createOrReplaceTempView(view)
    return spark.table(view)


def stream_running_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Never-expiring visitor estimates after the last batch."""
    segments, _, _ = _sketch_segments(spark, tables_dir, B.NEVER)
    return B.final_sketches(segments).select(*KEY, "unique_visitors")
