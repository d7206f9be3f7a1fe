"""How long messages take from their event to the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_MS = 60_000


def delay_summary(delays: DataFrame, late_ms: int) -> DataFrame:
    """Per ``send_hour``, messages, late ones, and the median and 99th percentile of ``delay``.

    A percentile is the least delay that at least so many percent of the hour's
    messages don't exceed.  Equal delays are counted first.  The counts are then
    summed in order by minute of delay, and within each minute, so no task
    orders all delays of a busy hour.
    """
    counts = delays.groupBy("send_hour", "delay").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "minute", F.floor(F.col("delay") / _BLOCK_MS)
    )
    minutes = counts.groupBy("send_hour", "minute").agg(F.sum("n").alias("in_minute"))
    hour = Window.partitionBy("send_hour")
    placed = minutes.select(
        "send_hour",
        "minute",
        (F.sum("in_minute").over(hour.orderBy("minute")) - F.col("in_minute")).alias("before"),
        F.sum("in_minute").over(hour).alias("total"),
    )
    within = F.sum("n").over(Window.partitionBy("send_hour", "minute").orderBy("delay"))
    ranked = counts.join(placed, ["send_hour", "minute"]).withColumn("reached", F.col("before") + within)
    least = lambda percent: F.min(F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("delay")))
    return ranked.groupBy("send_hour").agg(
        F.sum("n").alias("valid_messages"),
        F.coalesce(F.sum(F.when(F.col("delay") > late_ms, F.col("n"))), F.lit(0)).alias("late_messages"),
        least(50).alias("median_delay_ms"),
        least(99).alias("p99_delay_ms"),
    )
