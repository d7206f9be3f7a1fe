"""A published hourly report that late files keep changing, and the record of what they changed.

A run takes place at the end of every interval in which files arrived.  The
report and the history of its figures are partitioned by hour.  An update
replaces the hours that its files touch, and derives them from the stored counts
of those hours alone.  So an update that broke off is simply done again, several
missed runs are made up for in one pass, and files that reach the job late are put
in their place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.metrics import COUNT_COLUMNS, KEY_COLUMNS
from clickpulse.plans.report_store import load_files, stored_files, stored_rows
from clickpulse.sources.parquet_store import replace_hours

FIGURES = (*COUNT_COLUMNS, "unique_visitors")
_BIGINTS = ", ".join(f"{name} bigint" for name in FIGURES)
REPORT_SCHEMA = f"product string, timestamp_hour bigint, {_BIGINTS}"
HISTORY_SCHEMA = f"run_time timestamp, {REPORT_SCHEMA}, " + ", ".join(f"old_{name} bigint" for name in FIGURES)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing was published yet
    return rows.select(*(part.split()[0] for part in schema.split(", ")))


def figures_by_run(rows: DataFrame) -> DataFrame:
    """The figures of each key after every run with rows of it, and those before (null at first).

    A visitor counts from the first run on that has seen them.  Partial sums
    leave one row per key and run, so a key's window is as long as its runs are many.
    """
    first_seen = rows.groupBy(*KEY_COLUMNS, "visitor").agg(F.min("run_time").alias("run_time"))
    counted = rows.select(*KEY_COLUMNS, "run_time", *COUNT_COLUMNS, F.lit(0).alias("unique_visitors"))
    visitors = first_seen.select(*KEY_COLUMNS, "run_time", *(F.lit(0).alias(c) for c in COUNT_COLUMNS), F.lit(1).alias("unique_visitors"))
    added = counted.unionByName(visitors).groupBy(*KEY_COLUMNS, "run_time").agg(*(F.sum(c).alias(c) for c in FIGURES))
    runs = Window.partitionBy(*KEY_COLUMNS).orderBy("run_time")
    until, before = (runs.rowsBetween(Window.unboundedPreceding, last) for last in (Window.currentRow, -1))
    return added.select(
        "run_time", *KEY_COLUMNS, *(F.sum(c).over(until).alias(c) for c in FIGURES), *(F.sum(c).over(before).alias(f"old_{c}") for c in FIGURES)
    )


def update_report(spark: SparkSession, lines: DataFrame, store_dir: str, interval_seconds: int = 3600) -> None:
    """Bring the report up to date with the landed files in ``lines``; copies of loaded files are skipped.

    Repeating an update changes nothing.  A store keeps the interval it began with.
    """
    load_files(spark, lines, f"{store_dir}/loads", interval_seconds)
    published = _read(spark, f"{store_dir}/published", "load string")
    loads = stored_files(spark, f"{store_dir}/loads").select("load").distinct().join(published, "load", "left_anti").checkpoint()
    if loads.isEmpty():
        return
    rows = stored_rows(spark, f"{store_dir}/loads")
    touched = rows.join(loads, "load", "left_semi").select("timestamp_hour").distinct().checkpoint()
    history = figures_by_run(rows.join(touched, "timestamp_hour", "left_semi"))
    replace_hours(history, f"{store_dir}/history")
    latest = F.max_by(F.struct(*FIGURES), "run_time").alias("latest")
    changed = _read(spark, f"{store_dir}/history", HISTORY_SCHEMA).join(touched, "timestamp_hour", "left_semi")
    replace_hours(changed.groupBy(*KEY_COLUMNS).agg(latest).select(*KEY_COLUMNS, "latest.*"), f"{store_dir}/report")
    loads.write.mode("append").parquet(f"{store_dir}/published")


def read_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """The report as last published: one row per product and hour."""
    return _read(spark, f"{store_dir}/report", REPORT_SCHEMA)


def restatements(spark: SparkSession, store_dir: str) -> DataFrame:
    """What runs changed in rows that the report already held, with the figures after and before."""
    differs = F.lit(False)
    for name in FIGURES:
        differs = differs | (F.col(name) != F.col(f"old_{name}"))
    return _read(spark, f"{store_dir}/history", HISTORY_SCHEMA).where(differs)
