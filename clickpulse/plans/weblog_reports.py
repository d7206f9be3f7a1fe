"""Batch reports over landed log lines.

Every job reads the ``weblog_lines`` table (one row per landed line) from a
folder of tables, parses it once and aggregates.  The parse is a single
projection that Catalyst fuses with the scan and the partial aggregation,
so only ``value`` (and whatever columns a report needs) is read from
Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.functions.metrics import COUNT_COLUMNS, KEY_COLUMNS
from clickpulse.operators import activity as A
from clickpulse.operators import logs as L
from clickpulse.operators import purchases as P
from clickpulse.operators import visits as V
from clickpulse.operators.ingest import file_summary, late_lines
from clickpulse.plans.report_store import load_files, read_store
from clickpulse.plans.restatements import restatements, update_report
from clickpulse.plans.visitor_store import load_visitors, visitor_periods
from clickpulse.sources.landing import read_landing_lines
from clickpulse.sources.parquet_store import append_hourly_report, read_hourly_report
from clickpulse.sources.tables import read_table
from clickpulse.sources.workspace import checkpoint_root, fresh_dir, written

LINE_KEY = ("file_name", "line_no")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weblog_lines")


def _activity(spark: SparkSession, tables_dir: str, *fields: str, with_ms: bool = False) -> DataFrame:
    return L.parse_lines(_lines(spark, tables_dir), fields=fields, with_ms=with_ms)


def parse_activity(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed activity rows keyed by file and line; malformed lines are dropped.

    With ``strict=True`` a seven-field line with an unreadable time fails the job.
    """
    return L.parse_lines(_lines(spark, tables_dir), keep=LINE_KEY, strict=strict)


def rejected_log_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines the parser refuses, with the reason, written to a quarantine table and read back."""
    rejected = L.reject_lines(_lines(spark, tables_dir), keep=LINE_KEY)
    target = quarantine_dir or fresh_dir(spark, "quarantine-log-lines")
    rejected.write.mode("append").parquet(target)
    return spark.read.schema(rejected.schema).parquet(target)


def hourly_activity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, cart adds and page views per product and event hour."""
    return A.action_counts(_activity(spark, tables_dir, "product", "action"))


def hourly_visitors_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per product and event hour."""
    return A.distinct_visitors(_activity(spark, tables_dir, "product", "visitor"))


def hourly_under_exposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts with page views per purchase."""
    return A.with_under_exposed(hourly_activity_by_product(spark, tables_dir))


def daily_activity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action counts per product and UTC event date."""
    return A.action_counts(A.with_utc_day(_activity(spark, tables_dir, "product", "action")), keys=("product", "day"))


# Distinct visitors and the three counts in one statement over the view
# ``activity``.  The inner query collapses each (product, hour, visitor) so
# the outer one counts visitors without a second distinct pass.
ACTIVITY_REPORT_STATEMENT = """
SELECT product, timestamp_hour,
       count(1) AS unique_visitors,
       CAST(sum(purchases) AS BIGINT) AS purchase_count,
       CAST(sum(cart_adds) AS BIGINT) AS add_to_cart_count,
       CAST(sum(page_views) AS BIGINT) AS page_view_count
FROM (
    SELECT product, timestamp_hour, visitor,
           count_if(action = 'purchase') AS purchases,
           count_if(action = 'add_to_cart') AS cart_adds,
           count_if(action = 'page_view') AS page_views
    FROM activity
    GROUP BY product, timestamp_hour, visitor
)
GROUP BY product, timestamp_hour
"""


def activity_sql_report(spark: SparkSession, tables_dir: str, view: str = "activity") -> DataFrame:
    """Parse once, expose the rows as a SQL view and run one report over it."""
    _activity(spark, tables_dir, "product", "visitor", "action").createOrReplaceTempView(view)
    return spark.sql(ACTIVITY_REPORT_STATEMENT.replace("FROM activity", f"FROM {view}"))


def reporting_view_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line with its one-month-ahead report date, in report column order."""
    return A.reporting_view(L.parse_lines(_lines(spark, tables_dir)))


def hour_to_report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event hour seen in the log with its UTC date and report date."""
    return A.hour_calendar(_activity(spark, tables_dir))


def activity_preview(spark: SparkSession, tables_dir: str, n: int = 20, show: bool = True) -> DataFrame:
    """A few rows of the hourly action report, printed to the console."""
    return A.preview(hourly_activity_by_product(spark, tables_dir), n=n, show=show)


def shifted_reports(
    spark: SparkSession,
    lines: DataFrame,
    view: str = "activity",
    preview_rows: int = 0,
    output_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The batch job: visitors and action counts per product and report date.

    Parses ``lines`` and registers the report view, whose ``timestamp_hour`` is
    the one-month-ahead report date.  Both reports come from one pass over it.
    Optionally prints a preview of each and appends the action report to
    ``output_dir`` as Parquet partitioned by report date.
    """
    A.reporting_view(L.parse_lines(lines)).createOrReplaceTempView(view)
    report = A.counts_and_visitors(spark.table(view))
    if preview_rows or output_dir is not None:
        report = written(report, "shifted-report")  # shown, appended and returned without parsing again
    visitors = report.select(*KEY_COLUMNS, "unique_visitors")
    counts = report.select(*KEY_COLUMNS, *COUNT_COLUMNS)
    if output_dir is not None:
        counts.repartition("timestamp_hour").write.partitionBy("timestamp_hour").mode("append").parquet(output_dir)
    if preview_rows:
        visitors.show(preview_rows, truncate=False)
        counts.show(preview_rows, truncate=False)
    return visitors, counts


def batch_shifted_activity_report(spark: SparkSession, tables_dir: str, preview_rows: int = 20) -> DataFrame:
    """Action counts per product and report date (UTC date plus one month), with a printed preview."""
    return shifted_reports(spark, _lines(spark, tables_dir), preview_rows=preview_rows)[1]


def batch_shifted_visitors_report(spark: SparkSession, tables_dir: str, preview_rows: int = 20) -> DataFrame:
    """Exact distinct visitors per product and report date (UTC date plus one month), with a printed preview."""
    return shifted_reports(spark, _lines(spark, tables_dir), preview_rows=preview_rows)[0]


def batch_report_job(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None, preview_rows: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Run the batch job over a landing folder of text log files."""
    return shifted_reports(spark, read_landing_lines(spark, landing_dir), preview_rows=preview_rows, output_dir=output_dir)


def visitor_sessions(spark: SparkSession, tables_dir: str, timeout_ms: int = 7_200_000) -> DataFrame:
    """Sessions of each visitor: when they began and ended, where from, and what was done in them."""
    return V.visitor_sessions(_activity(spark, tables_dir, "referrer", "action", "visitor", "product", with_ms=True), timeout_ms)


def product_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, how many visitors viewed it, then put it in the cart, then bought it."""
    return V.purchase_funnel(_activity(spark, tables_dir, "action", "visitor", "product", with_ms=True))


def visitor_return_delay(spark: SparkSession, tables_dir: str, timeout_ms: int = 7_200_000) -> DataFrame:
    """Per visitor, how long they stay away between sessions."""
    return V.return_delays(visitor_sessions(spark, tables_dir, timeout_ms))


def purchases_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per product and the outside referrer through which the buyer last came to the site."""
    return P.purchases_by_referrer(_activity(spark, tables_dir, "referrer", "action", "visitor", "product", with_ms=True))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that the same visitors bought."""
    return P.products_bought_together(_activity(spark, tables_dir, "action", "visitor", "product"))


def exact_visitor_periods(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Exact distinct visitors per product and day, per product, per day and overall, from stored visitor sets."""
    checkpoint_root(spark)
    target = store_dir or fresh_dir(spark, "visitor-sets")
    load_visitors(spark, _lines(spark, tables_dir), target)
    return visitor_periods(spark, target)


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, parsed lines, refusals by reason and the event-hour range."""
    return file_summary(_lines(spark, tables_dir))


def late_line_counts(spark: SparkSession, tables_dir: str, lateness_ms: int = 7_200_000) -> DataFrame:
    """Per landed file, valid lines a two-hour watermark over earlier files would call late."""
    return late_lines(_lines(spark, tables_dir), lateness_ms=lateness_ms)


def partitioned_activity_append(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append the hourly report as Parquet partitioned by hour and read it back."""
    target = output_dir or fresh_dir(spark, "hourly-activity")
    append_hourly_report(hourly_activity_by_product(spark, tables_dir), target)
    return read_hourly_report(spark, target)


def landing_store_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load landed files into the hourly store, skipping those sent again, and read the store."""
    checkpoint_root(spark)
    target = store_dir or fresh_dir(spark, "hourly-store")
    load_files(spark, _lines(spark, tables_dir), target)
    return read_store(spark, target)


def hourly_report_restatements(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, interval_seconds: int = 3600
) -> DataFrame:
    """Bring the published hourly report up to date with landed files, and list what each run has restated."""
    checkpoint_root(spark)
    target = store_dir or fresh_dir(spark, "published-report")
    update_report(spark, _lines(spark, tables_dir), target, interval_seconds)
    return restatements(spark, target)
