"""Hour-partitioned Parquet store for the hourly action report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import ACTIVITY_BY_PRODUCT


def append_hourly_report(report: DataFrame, path: str) -> None:
    """Append a report partitioned by ``timestamp_hour``.

    Rows are first grouped by hour so each hour partition gets one file per
    write rather than one per task.  Append mode adds new, uniquely named
    files and never replaces existing ones.
    """
    (
        report.repartition("timestamp_hour")
        .write.partitionBy("timestamp_hour")
        .mode("append")
        .parquet(path)
    )


def replace_hours(report: DataFrame, path: str) -> None:
    """Write a report in place of what the store holds for the report's own hours; other hours stay.

    So a load that is repeated, or that brings an hour up to date, leaves one version of each hour.
    The report must not be read from the same store.
    """
    (
        report.repartition("timestamp_hour")
        .write.partitionBy("timestamp_hour")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )


def read_hourly_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back with the declared schema (the hour stays BIGINT).

    A filter on ``timestamp_hour`` prunes partitions, so one hour reads only
    its own folder.
    """
    cols = [f.name for f in ACTIVITY_BY_PRODUCT.fields]
    return spark.read.schema(ACTIVITY_BY_PRODUCT).parquet(path).select(*cols)
