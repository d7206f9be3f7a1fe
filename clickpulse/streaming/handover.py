"""Moving the running totals to a new job, for example one with more state partitions.

A streaming query keeps the number of its state partitions for life.  So a new one
is started from the totals that the old one left in its checkpoint, and reads the
files that the old one hasn't read.  Totals from elsewhere, such as a batch report,
can be the start as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import metrics as M

KEY = M.KEY_COLUMNS
TOTALS_SCHEMA = "product string, timestamp_hour bigint, " + ", ".join(f"{c} bigint" for c in M.COUNT_COLUMNS) + ", last_slot bigint"


def stored_totals(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The totals and last arrival slot of each key, from the state of a running-totals job; its log isn't needed."""
    state = spark.read.format("statestore").load(checkpoint_dir)
    held = ",".join(f"{c}:bigint" for c in (*M.COUNT_COLUMNS, "last_slot"))
    return state.select(*(f"key.{k}" for k in KEY), F.col("value").cast(f"struct<{held}>").alias("held")).select(*KEY, "held.*")


def continued_counts(activity: DataFrame, initial_dir: str) -> DataFrame:
    """Running totals over a stream of activity, on top of those stored as Parquet in ``initial_dir``."""
    marks = [(F.col("action") == action).cast("long").alias(name) for action, name in M.ACTION_COUNTS]
    initial = activity.sparkSession.readStream.schema(TOTALS_SCHEMA).parquet(initial_dir)
    rows = activity.select(*KEY, *marks, F.col("slot").alias("last_slot")).unionByName(initial)
    return rows.groupBy(*KEY).agg(*M.sum_count_aggs(), F.max("last_slot").alias("last_slot"))
