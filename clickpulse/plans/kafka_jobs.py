"""Jobs over broker records: click-line reports, quarantine and word counts.

They take a DataFrame of broker records, so the same code runs over a live
subscription (``sources.kafka.read_kafka``) or over archived records such as
the ``kafka_records`` table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.calendar import batch_slot, slot_start
from clickpulse.functions.numeric import floor_div
from clickpulse.functions.words import decode_utf8
from clickpulse.operators import activity as A
from clickpulse.operators import logs as L
from clickpulse.operators import words as W
from clickpulse.operators.delays import delay_summary
from clickpulse.sources import kafka as K
from clickpulse.sources.tables import read_table
from clickpulse.sources.workspace import fresh_dir

RECORD_POSITION = ("topic", "partition", "offset")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kafka_records")


def _messages(records: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Decoded text of non-null bodies of the chosen topics."""
    return (
        K.select_topics(records, topics)
        .where(F.col("value").isNotNull())
        .select(*RECORD_POSITION, "timestamp", decode_utf8(F.col("value")).alias("text"))
    )


def kafka_decoded_values(spark: SparkSession, tables_dir: str, topics: str = K.CLICK_TOPIC) -> DataFrame:
    """Each record of the chosen topics with its body as text."""
    return K.decoded_values(_records(spark, tables_dir), topics)


def kafka_hourly_activity(spark: SparkSession, tables_dir: str, topic: str = K.CLICK_TOPIC) -> DataFrame:
    """Hourly action counts per product from click messages."""
    return A.action_counts(L.parse_lines(K.click_lines(_records(spark, tables_dir), topic)))


def kafka_hourly_under_exposed(spark: SparkSession, tables_dir: str, topic: str = K.CLICK_TOPIC) -> DataFrame:
    """Hourly counts and page views per purchase from click messages."""
    return A.with_under_exposed(kafka_hourly_activity(spark, tables_dir, topic))


def kafka_hourly_visitors(spark: SparkSession, tables_dir: str, topic: str = K.CLICK_TOPIC) -> DataFrame:
    """Exact distinct visitors per product and hour from click messages."""
    return A.distinct_visitors(L.parse_lines(K.click_lines(_records(spark, tables_dir), topic)))


def kafka_event_delay(
    spark: SparkSession, tables_dir: str, topic: str = K.CLICK_TOPIC, late_ms: int = 7_200_000
) -> DataFrame:
    """Per hour of sending, how long after their event click messages were sent."""
    valid = L.parse_lines(K.click_lines(_records(spark, tables_dir), topic), keep=("timestamp",), with_ms=True, fields=())
    sent = floor_div(F.unix_micros("timestamp"), 1000).cast("decimal(20,0)")
    delays = valid.select(
        slot_start(batch_slot(F.col("timestamp"), 3600), 3600).alias("send_hour"),
        (sent - F.col("ms").cast("decimal(20,0)")).cast("decimal(20,0)").alias("delay"),
    )
    return delay_summary(delays, late_ms)


def kafka_rejected_messages(
    spark: SparkSession, tables_dir: str, topic: str = K.CLICK_TOPIC, quarantine_dir: str | None = None
) -> DataFrame:
    """Click messages whose line the parser refuses, written to a quarantine table and read back."""
    lines = K.click_lines(_records(spark, tables_dir), topic)
    rejected = L.reject_lines(lines, keep=RECORD_POSITION).withColumnRenamed("value", "line")
    target = quarantine_dir or fresh_dir(spark, "quarantine-messages")
    rejected.write.mode("append").parquet(target)
    return spark.read.schema(rejected.schema).parquet(target)


def kafka_word_count(spark: SparkSession, tables_dir: str, topics: str = K.CHAT_TOPIC) -> DataFrame:
    """Occurrences of each word over all messages of the chosen topics."""
    return W.word_counts(_messages(_records(spark, tables_dir), topics))


def word_tokens(spark: SparkSession, tables_dir: str, topics: str = K.CHAT_TOPIC) -> DataFrame:
    """Each word of each message with the message's position and the word's index."""
    return W.word_tokens(_messages(_records(spark, tables_dir), topics), keep=RECORD_POSITION)


def word_counts_per_batch(messages: DataFrame, interval_seconds: int = 2) -> DataFrame:
    """Word counts of each fixed-length micro-batch of messages alone (not cumulative)."""
    slotted = messages.withColumn(
        "batch_start", slot_start(batch_slot(F.col("timestamp"), interval_seconds), interval_seconds)
    )
    return W.word_counts(slotted, keys=("batch_start",))


def stream_word_count_batches(
    spark: SparkSession, tables_dir: str, topics: str = K.CHAT_TOPIC, interval_seconds: int = 2
) -> DataFrame:
    """Per two-second batch of messages (by broker timestamp), the count of each word in it."""
    return word_counts_per_batch(_messages(_records(spark, tables_dir), topics), interval_seconds)


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over documents, each line of text being one message."""
    return W.word_counts(W.text_lines(read_table(spark, tables_dir, "documents")))
