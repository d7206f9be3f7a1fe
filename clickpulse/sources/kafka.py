"""Broker records: topic selection, decoding and keyless log-line messages.

Reading and writing go through Spark's Kafka connector
(``format("kafka")``); the connector jar must be on the classpath.  Every
transformation below works on any DataFrame with the connector's record
columns (``key, value, topic, partition, offset, timestamp``), batch or
streaming, so jobs can also run over archived records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.parsing import strip_final_newline
from clickpulse.functions.words import decode_utf8

CLICK_TOPIC = "weblog-lines"
CHAT_TOPIC = "chat-messages"


def topic_list(topics: str | Sequence[str]) -> list[str]:
    """Exact topic names from a comma-separated string or a sequence."""
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t for t in topics if t != ""]


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topics: str | Sequence[str], stream: bool = True
) -> DataFrame:
    """Subscribe to topics from the earliest offsets, as a stream or a bounded batch."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topic_list(topics)))
        .option("startingOffsets", "earliest")
        .load()
    )


def select_topics(records: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    return records.where(F.col("topic").isin(topic_list(topics)))


def decoded_values(records: DataFrame, topics: str | Sequence[str] = CLICK_TOPIC) -> DataFrame:
    """Position and body text of each record of the chosen topics; the key is dropped."""
    return select_topics(records, topics).select(
        "topic", "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("value_text")
    )


def click_lines(records: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Log lines carried by click messages: decoded, null bodies skipped, final newline removed."""
    return (
        select_topics(records, topic)
        .where(F.col("value").isNotNull())
        .select("topic", "partition", "offset", "timestamp", strip_final_newline(decode_utf8(F.col("value"))).alias("value"))
    )


def line_messages(lines: DataFrame, topic: str = CLICK_TOPIC, column: str = "line") -> DataFrame:
    """Keyless messages whose body is the line's UTF-8 bytes plus one newline."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.concat(F.col(column), F.lit("\n")).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send messages, each acknowledged by all in-sync replicas."""
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .save()
    )


def write_kafka_stream(messages: DataFrame, bootstrap_servers: str, checkpoint_dir: str):
    """Continuously send a streaming DataFrame of messages with full acknowledgement."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )
