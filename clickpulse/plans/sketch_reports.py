"""Approximate distinct visitors from mergeable sketches.

Hourly sketches are the unit of storage: any coarser report (day, product,
all time) merges them without rereading log lines, and per-file sketches
merge into the same hourly answer however lines are split into files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import sketches as H
from clickpulse.functions.calendar import utc_date
from clickpulse.operators import logs as L
from clickpulse.operators import sketches as S
from clickpulse.sources.tables import read_table
from clickpulse.sources.workspace import fresh_dir

HOUR_KEY = ("product", "timestamp_hour")


def _activity(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return L.parse_lines(read_table(spark, tables_dir, "weblog_lines"), keep=keep)


def hourly_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor sketch per product and event hour."""
    return S.build_sketches(_activity(spark, tables_dir), HOUR_KEY)


def approx_hourly_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct visitors per product and hour."""
    return S.estimates(hourly_sketches(spark, tables_dir), HOUR_KEY)


def hourly_visitor_sketches(spark: SparkSession, tables_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Write the hourly sketch table and read it back with estimates."""
    target = sketch_dir or fresh_dir(spark, "hourly-sketches")
    table = S.with_estimate(hourly_sketches(spark, tables_dir)).select(*HOUR_KEY, "sketch", "unique_visitors")
    table.write.mode("append").parquet(target)
    return spark.read.schema(table.schema).parquet(target)


def merged_hourly_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches per landed file merged into per-product, per-hour estimates."""
    per_file = S.build_sketches(_activity(spark, tables_dir, keep=("file_name",)), ("file_name", *HOUR_KEY))
    return S.estimates(S.merge(per_file, HOUR_KEY), HOUR_KEY)


def daily_visitors_from_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sketches merged per product and UTC day."""
    hourly = hourly_sketches(spark, tables_dir).withColumn("day", utc_date(F.col("timestamp_hour")))
    return S.estimates(S.merge(hourly, ("product", "day")), ("product", "day"))


def product_visitors_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sketches merged per product over the whole log."""
    return S.estimates(S.merge(hourly_sketches(spark, tables_dir), ("product",)), ("product",))


def total_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid line count and estimated distinct visitors over the whole log."""
    return _activity(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("lines"),
        H.estimate(H.visitor_sketch(F.col("visitor"))).alias("unique_visitors"),
    )
