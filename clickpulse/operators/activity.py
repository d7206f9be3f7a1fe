"""Action counts and distinct visitors per product and time bucket.

Every report groups by ``product`` and one bucket column.  Counts use
``count_if`` so Spark combines them map-side before the shuffle.  Exact
distinct visitors are computed in two stages, first per (bucket, visitor)
and then per bucket, so a hot product is spread over the shuffle by visitor
and never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import calendar as C
from clickpulse.functions import metrics as M


def action_counts(activity: DataFrame, keys: Sequence[str] = M.KEY_COLUMNS) -> DataFrame:
    """Purchases, cart adds and page views per key; other actions give zero rows."""
    return activity.groupBy(*keys).agg(*M.action_count_aggs())


def distinct_visitors(activity: DataFrame, keys: Sequence[str] = M.KEY_COLUMNS) -> DataFrame:
    """Exact number of distinct visitor strings per key, compared byte for byte."""
    per_visitor = activity.select(*keys, "visitor").distinct()
    return per_visitor.groupBy(*keys).agg(F.count(F.lit(1)).alias("unique_visitors"))


def counts_and_visitors(activity: DataFrame, keys: Sequence[str] = M.KEY_COLUMNS) -> DataFrame:
    """Distinct visitors and the three action counts in one pass over the input."""
    per_visitor = activity.groupBy(*keys, "visitor").agg(*M.action_count_aggs())
    return per_visitor.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("unique_visitors"), *M.sum_count_aggs()
    )


def with_under_exposed(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "under_exposed", M.under_exposed(F.col("page_view_count"), F.col("purchase_count"))
    )


def with_utc_day(activity: DataFrame, name: str = "day") -> DataFrame:
    return activity.withColumn(name, C.utc_date(F.col("timestamp_hour")))


def reporting_view(activity: DataFrame) -> DataFrame:
    """The batch report's view: the hour replaced by its one-month-ahead report date.

    Columns come in the order the batch report exposes them, with ``page``
    before ``visitor``.
    """
    return activity.select(
        C.report_date(C.utc_date(F.col("timestamp_hour"))).alias("timestamp_hour"),
        "referrer",
        "action",
        "prevPage",
        "page",
        "visitor",
        "product",
    )


def hour_calendar(activity: DataFrame) -> DataFrame:
    """Each distinct hour with its UTC date and its report date."""
    hours = activity.select("timestamp_hour").distinct()
    day = C.utc_date(F.col("timestamp_hour"))
    return hours.select("timestamp_hour", day.alias("utc_date"), C.report_date(day).alias("report_date"))


def preview(report: DataFrame, n: int = 20, show: bool = True) -> DataFrame:
    """At most ``n`` arbitrary rows of a report, printed for a person to read.

    The rows are fetched once (the limit is the point of a preview, so at
    most ``n`` rows reach the driver); the same rows are printed and returned.
    """
    rows = report.limit(n).collect()
    shown = report.sparkSession.createDataFrame(rows, report.schema)
    if show:
        shown.show(n, truncate=False)
    return shown
