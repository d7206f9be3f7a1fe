"""The live keys of an expiring job as a table with a version for each batch.

A row is a life of a key: the slots in which rows of it arrived, without a gap
that is longer than the timeout, with the counts and the visitor sketch of all of
them.  A version is made of the one before and the batch's own rows, and leaves out
lives that ended too long ago to matter.  So a batch's cost and a version's size
follow the live keys, however long the job has run, and a repeated batch writes the
same version again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions import metrics as M
from clickpulse.functions import sketches as H
from clickpulse.operators import microbatch as B

KEY = M.KEY_COLUMNS
COUNTS = M.COUNT_COLUMNS
SCHEMA = "product string, timestamp_hour bigint, start bigint, slot bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", sketch binary"
#: How much older than the newest file a file may be that has yet to be read.
LATENESS_SECONDS = 3600


def merged_lives(lives: DataFrame, timeout_seconds: int, interval_seconds: int) -> DataFrame:
    """Join lives (``start`` to ``slot``) of a key that overlap or lie no further apart than the timeout allows."""
    in_order = Window.partitionBy(*KEY).orderBy("start", "slot")
    ended = F.max("slot").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    restart = F.coalesce((F.col("start") - 1 - ended) * interval_seconds > timeout_seconds, F.lit(True))
    numbered = lives.withColumn("restart", restart.cast("int")).withColumn(
        "life", F.sum("restart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    joined = numbered.groupBy(*KEY, "life").agg(
        F.min("start").alias("start"), F.max("slot").alias("slot"), *M.sum_count_aggs(), H.merge_sketches(F.col("sketch")).alias("sketch")
    )
    return joined.drop("life")


def write_version(
    slots: DataFrame,
    earlier: Callable[[], DataFrame],
    state_dir: str,
    batch_id: int,
    timeout_seconds: int,
    interval_seconds: int = 10,
    lateness_seconds: int = LATENESS_SECONDS,
) -> int:
    """Write the lives after a batch, given its rows by key and slot, and return the newest slot.

    ``earlier`` gives the rows of all batches before; it is only called if there is no version before this one.
    """
    spark = slots.sparkSession
    single = lambda rows: rows.select(*KEY, F.col("slot").alias("start"), "slot", *COUNTS, "sketch")
    try:
        before = spark.read.schema(SCHEMA).parquet(f"{state_dir}/version={batch_id - 1}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        before = single(earlier())
    lives = before.unionByName(single(slots))
    newest = lives.agg(F.max("slot")).first()[0] or 0
    needed = (newest - F.col("slot")) * interval_seconds <= timeout_seconds + lateness_seconds
    kept = merged_lives(lives, timeout_seconds, interval_seconds).where(needed)
    kept.write.mode("overwrite").parquet(f"{state_dir}/version={batch_id}")
    return newest


def read_version(spark: SparkSession, state_dir: str, batch_id: int | None = None) -> DataFrame:
    """The lives after a batch; without ``batch_id`` after the newest one."""
    if batch_id is None:
        versions = spark.read.schema(f"{SCHEMA}, version bigint").parquet(state_dir)
        batch_id = versions.agg(F.max("version")).first()[0]
        if batch_id is None:  # no version has rows
            return versions.drop("version")
    return spark.read.schema(SCHEMA).parquet(f"{state_dir}/version={batch_id}")


def published(
    lives: DataFrame, timeout_seconds: int, interval_seconds: int = 10, window_batches: int = 1, as_of_slot: int | None = None
) -> DataFrame:
    """Counts, views per purchase and visitors of the keys live after one of the last ``window_batches`` slots.

    The last slot is ``as_of_slot``, or else the newest with rows.
    """
    last = as_of_slot if as_of_slot is not None else lives.agg(F.max("slot")).first()[0] or 0
    values = [*COUNTS, "sketch"]
    latest = lives.groupBy(*KEY).agg(F.max("slot").alias("slot"), F.max_by(F.struct(*values), "slot").alias("held"))
    state = latest.select(*KEY, "slot", "held.*", F.lit(None).cast("bigint").alias("next_slot"))
    shown = B.latest_in_window(state, last - window_batches + 1, last, window_batches, timeout_seconds, interval_seconds)
    ratio = M.under_exposed(F.col("page_view_count"), F.col("purchase_count")).alias("under_exposed")
    return shown.select(*KEY, *COUNTS, ratio, H.estimate(F.col("sketch")).alias("unique_visitors"))
