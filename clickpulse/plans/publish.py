"""Producers: turn activity into log lines and publish them to a landing folder or the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.parsing import strip_final_newline
from clickpulse.functions.words import decode_utf8
from clickpulse.operators.logs import encode_lines
from clickpulse.sources import kafka as K
from clickpulse.sources.landing import publish_lines
from clickpulse.sources.tables import read_table
from clickpulse.sources.workspace import fresh_dir


def _read_back(spark: SparkSession, folder: str) -> DataFrame:
    """A landing folder as UTF-8 text, one row per ``\\n``-terminated line."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)


def encode_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each structured event as a raw tab-separated log line."""
    return encode_lines(read_table(spark, tables_dir, "page_events"))


def kafka_click_publish(
    spark: SparkSession, tables_dir: str, topic: str = K.CLICK_TOPIC, bootstrap_servers: str | None = None
) -> DataFrame:
    """Keyless click messages for each structured event; sent when servers are given."""
    messages = K.line_messages(encode_log_lines(spark, tables_dir), topic)
    if bootstrap_servers:
        K.write_kafka(messages, bootstrap_servers)
    return messages


def landing_to_kafka_forward(
    spark: SparkSession, tables_dir: str, topic: str = K.CLICK_TOPIC, bootstrap_servers: str | None = None
) -> DataFrame:
    """Every landed line, bad ones included, as a keyless message; sent when servers are given."""
    lines = read_table(spark, tables_dir, "weblog_lines").select(F.col("value").alias("line"))
    messages = K.line_messages(lines, topic)
    if bootstrap_servers:
        K.write_kafka(messages, bootstrap_servers)
    return messages


def landing_file_publish(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Publish each event's log line into a landing folder and read the folder back."""
    target = landing_dir or fresh_dir(spark, "landing")
    publish_lines(encode_log_lines(spark, tables_dir), target)
    return _read_back(spark, target)


def kafka_archive_to_landing(
    spark: SparkSession, tables_dir: str, topic: str = K.CLICK_TOPIC, landing_dir: str | None = None
) -> DataFrame:
    """Archive click message bodies as text files, one line per message, and read them back."""
    records = K.select_topics(read_table(spark, tables_dir, "kafka_records"), topic).where(F.col("value").isNotNull())
    lines = records.select(strip_final_newline(decode_utf8(F.col("value"))).alias("line"))
    target = landing_dir or fresh_dir(spark, "archive")
    publish_lines(lines, target)
    return _read_back(spark, target)
