"""The streaming word count: counts of each micro-batch alone, not cumulative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.words import decode_utf8
from clickpulse.plans.kafka_jobs import word_counts_per_batch
from clickpulse.sources import kafka as K
from clickpulse.streaming import changelog as CL
from clickpulse.streaming import state_partitions


def start_word_count(
    spark: SparkSession,
    records: DataFrame,
    checkpoint_dir: str,
    log_dir: str,
    topics: str | Sequence[str] = K.CHAT_TOPIC,
    interval_seconds: int = 2,
    trigger_seconds: int | None = 2,
    available_now: bool = False,
    preview_rows: int = 10,
    partitions: int | None = None,
) -> StreamingQuery:
    """Count each batch's words by message time slot and log them; print the first rows."""
    messages = (
        K.select_topics(records, topics)
        .where(F.col("value").isNotNull())
        .select("timestamp", decode_utf8(F.col("value")).alias("text"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = word_counts_per_batch(batch, interval_seconds)
        if preview_rows:
            counts = counts.persist()  # written and shown: compute the batch once
        CL.write_batch(counts, log_dir, batch_id)
        if preview_rows:
            counts.show(preview_rows, truncate=False)
            counts.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    with state_partitions(spark, partitions):
        return writer.foreachBatch(handle).start()


def batch_word_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """All logged per-batch counts (a batch slot split over triggers is summed)."""
    log = CL.read_log(spark, log_dir)
    return log.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))
