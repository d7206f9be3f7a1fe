"""Activity reports on the shared ``events`` feed, through the log-field adapter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import activity as A
from clickpulse.operators.adapter import events_as_activity
from clickpulse.plans.replay import idle_expiry_final
from clickpulse.sources.tables import read_table


def _activity(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return events_as_activity(read_table(spark, tables_dir, "events"), keep=keep)


def events_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly purchases, cart adds and page views per stand-in product."""
    return A.action_counts(_activity(spark, tables_dir))


def events_hourly_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct stand-in visitors per product and hour."""
    return A.distinct_visitors(_activity(spark, tables_dir))


def events_hourly_under_exposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts and page views per purchase per stand-in product."""
    return A.with_under_exposed(events_hourly_activity(spark, tables_dir))


def events_shifted_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-month-ahead batch report on the events feed."""
    view = A.reporting_view(_activity(spark, tables_dir))
    return A.action_counts(view)


def events_idle_expiry_activity(
    spark: SparkSession, tables_dir: str, batches: int = 12, interval_seconds: int = 10, timeout_seconds: int = 34
) -> DataFrame:
    """Idle-expiry totals after the last of ``batches`` micro-batches assigned by event id."""
    rows = _activity(spark, tables_dir, keep=("event_id",)).withColumn(
        "slot", F.pmod(F.col("event_id"), F.lit(batches)).cast("bigint")
    )
    return idle_expiry_final(rows, timeout_seconds=timeout_seconds, interval_seconds=interval_seconds, last_slot=batches - 1)
