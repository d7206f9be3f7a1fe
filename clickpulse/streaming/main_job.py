"""The main job: action totals and visitors of each product and hour, from one read of the stream.

Each micro-batch adds one row per key and arrival slot to a log: its counts and
a sketch of its visitors.  What a key's totals and visitors are after any slot,
and whether it has expired, follows from the log.  So neither restarts nor the
number of files per batch change the answers.

The published views come from a table of the live keys, which every batch brings
up to date (see ``live_state``), so a batch costs the same however old the job is.
The log is compacted from time to time; it answers questions about past slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions import metrics as M
from clickpulse.functions import sketches as H
from clickpulse.operators import logs as L
from clickpulse.operators import microbatch as B
from clickpulse.streaming import changelog as CL
from clickpulse.streaming import live_state, state_partitions
from clickpulse.streaming.compaction import compact, read_compacted

KEY = M.KEY_COLUMNS
COUNTS = M.COUNT_COLUMNS
FIELDS = ("action", "visitor", "product")
LOG_SCHEMA = (
    "product string, timestamp_hour bigint, slot bigint, "
    + ", ".join(f"{c} bigint" for c in COUNTS)
    + ", line_count bigint, sketch binary"
)


def summarise(activity: DataFrame, *more_keys: str) -> DataFrame:
    """Counts, number of lines and visitor sketch per key."""
    return activity.groupBy(*KEY, *more_keys).agg(
        *M.action_count_aggs(), F.count(F.lit(1)).alias("line_count"), H.visitor_sketch(F.col("visitor")).alias("sketch")
    )


def start_main_job(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint_dir: str,
    log_dir: str,
    timeout_seconds: int | None = 7200,
    interval_seconds: int = 10,
    window_batches: int = 5,
    activity_view: str = "ActivityByProduct",
    visitors_view: str = "VisitorsByProduct",
    trigger_seconds: int | None = 10,
    available_now: bool = False,
    preview_rows: int = 10,
    partitions: int | None = None,
    compact_every: int | None = 360,
) -> StreamingQuery:
    """Log every batch, then publish both views and print their first rows.

    The log is compacted after every ``compact_every`` batches.  Without a timeout nothing
    expires, and the views are worked out from the log when they are queried.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        CL.write_batch(summarise(batch, "slot"), log_dir, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_log(spark, log_dir, batch_id)
        if timeout_seconds is None:
            state = published(spark, log_dir, None, interval_seconds, window_batches)
        else:
            rows = spark.read.schema(LOG_SCHEMA).parquet(f"{log_dir}/batch_id={batch_id}")
            earlier = lambda: read_compacted(spark, log_dir, LOG_SCHEMA, batch_id - 1)
            newest = live_state.write_version(rows, earlier, live_dir(log_dir), batch_id, timeout_seconds, interval_seconds)
            lives = live_state.read_version(spark, live_dir(log_dir), batch_id)
            state = live_state.published(lives, timeout_seconds, interval_seconds, window_batches, newest)
        state.drop("unique_visitors").createOrReplaceTempView(activity_view)
        state.select(*KEY, "unique_visitors").createOrReplaceTempView(visitors_view)
        if preview_rows:
            for view in (activity_view, visitors_view):
                spark.table(view).show(preview_rows, truncate=False)

    activity = L.parse_lines(lines, keep=("slot",), fields=FIELDS)
    writer = activity.writeStream.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    with state_partitions(spark, partitions):
        return writer.foreachBatch(handle).start()


def live_dir(log_dir: str) -> str:
    """Where a job keeps the versions of its live keys."""
    return f"{log_dir}/_live"


def live(
    spark: SparkSession, log_dir: str, timeout_seconds: int = 7200, interval_seconds: int = 10, window_batches: int = 5,
    as_of_slot: int | None = None,
) -> DataFrame:
    """What ``published`` returns for the newest slot or one after it, from the table of live keys alone."""
    lives = live_state.read_version(spark, live_dir(log_dir))
    return live_state.published(lives, timeout_seconds, interval_seconds, window_batches, as_of_slot)


def _per_slot(log: DataFrame) -> DataFrame:
    return log.groupBy(*KEY, "slot").agg(
        *M.sum_count_aggs(), F.sum("line_count").alias("line_count"), H.merge_sketches(F.col("sketch")).alias("sketch")
    )


def compact_log(spark: SparkSession, log_dir: str, upto: int | None = None) -> None:
    """Sum the log's entries of equal key and slot into few files, up to batch ``upto``; also while the job runs."""
    compact(spark, log_dir, LOG_SCHEMA, _per_slot, upto)


def read_slots(spark: SparkSession, log_dir: str) -> DataFrame:
    """The log with one row for each key and slot."""
    return _per_slot(read_compacted(spark, log_dir, LOG_SCHEMA))


def published(
    spark: SparkSession,
    log_dir: str,
    timeout_seconds: int | None = 7200,
    interval_seconds: int = 10,
    window_batches: int = 5,
    as_of_slot: int | None = None,
) -> DataFrame:
    """Counts, views per purchase and visitors of keys live after one of the last ``window_batches`` slots.

    The last slot is ``as_of_slot``, or else the newest in the log.  Without a
    timeout every key is live.
    """
    last = as_of_slot
    if last is None:
        last = read_compacted(spark, log_dir, LOG_SCHEMA).agg(F.max("slot")).first()[0] or 0
    final = B.final_states(B.segment(read_slots(spark, log_dir), timeout_seconds, interval_seconds), last)
    shown = B.latest_in_window(final, last - window_batches + 1, last, window_batches, timeout_seconds, interval_seconds)
    ratio = M.under_exposed(F.col("page_view_count"), F.col("purchase_count"))
    return shown.select(*KEY, *COUNTS, ratio.alias("under_exposed"), "unique_visitors")


def store_report(lines: DataFrame, path: str) -> None:
    """Write counts and visitor sketches of landed lines, to be continued by ``stored_and_live``."""
    summarise(L.parse_lines(lines, fields=FIELDS)).write.parquet(path)


def stored_and_live(spark: SparkSession, stored_dir: str, log_dir: str, view: str = "ActivityReport") -> DataFrame:
    """Publish never-expiring totals over a stored report and the log of the files that landed since."""
    columns = [*KEY, *COUNTS, "sketch"]
    live = read_compacted(spark, log_dir, LOG_SCHEMA).select(*columns, F.col("line_count").alias("live_lines"))
    stored = spark.read.schema(LOG_SCHEMA).parquet(stored_dir).select(*columns, F.lit(0).cast("bigint").alias("live_lines"))
    merged = stored.unionByName(live).groupBy(*KEY).agg(
        *M.sum_count_aggs(), H.estimate(H.merge_sketches(F.col("sketch"))).alias("unique_visitors"), F.sum("live_lines").alias("live_lines")
    )
    merged.createOrReplaceTempView(view)
    return spark.table(view)
