"""Plan properties: built-in expressions only, pruned scans, partition pruning."""

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import events_reports, kafka_jobs, replay, sketch_reports, weblog_reports
from clickpulse.sources.parquet_store import append_hourly_report, read_hourly_report
from tests.conftest import data_dir

JOBS = [
    weblog_reports.hourly_activity_by_product,
    weblog_reports.hourly_visitors_by_product,
    weblog_reports.activity_sql_report,
    weblog_reports.batch_shifted_activity_report,
    weblog_reports.late_line_counts,
    weblog_reports.visitor_sessions,
    weblog_reports.product_purchase_funnel,
    kafka_jobs.kafka_event_delay,
    kafka_jobs.kafka_word_count,
    kafka_jobs.documents_word_count,
    events_reports.events_idle_expiry_activity,
    sketch_reports.merged_hourly_sketches,
    replay.stream_under_exposed,
    replay.idle_expiry_state_size,
    replay.stream_visitor_estimate_updates,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "ExistingRDD"):
        assert marker not in plan


def test_hourly_report_reads_only_the_value_column(spark):
    plan = _plan(weblog_reports.hourly_activity_by_product(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan


def test_late_lines_scan_the_table_once_more_after_the_summary(spark):
    plan = _plan(weblog_reports.late_line_counts(spark, data_dir("sf0.001")))
    assert plan.split("== Initial Plan ==")[-1].count("weblog_lines.parquet") == 1


def test_hourly_report_builds_only_the_fields_it_needs(spark):
    plan = _plan(weblog_reports.hourly_activity_by_product(spark, data_dir("sf0.001")))
    assert "referrer" not in plan and "visitor" not in plan and "product" in plan


def test_topic_filter_reaches_the_scan(spark):
    plan = _plan(kafka_jobs.kafka_hourly_activity(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(topic" in plan or "PushedFilters: [IsNotNull(topic), EqualTo(topic" in plan


def test_one_hour_reads_one_partition(spark, scratch_dir):
    report = weblog_reports.hourly_activity_by_product(spark, data_dir("sf0.001"))
    append_hourly_report(report, scratch_dir + "/store")
    hour = report.agg(F.min("timestamp_hour")).first()[0]
    store = read_hourly_report(spark, scratch_dir + "/store")
    one = store.where(F.col("timestamp_hour") == hour)
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(timestamp_hour" in plan and f"= {hour})" in plan
    assert one.count() == report.where(F.col("timestamp_hour") == hour).count()
    assert dict(store.dtypes)["timestamp_hour"] == "bigint"
    append_hourly_report(report, scratch_dir + "/store")
    assert read_hourly_report(spark, scratch_dir + "/store").count() == 2 * report.count()


def test_broker_source_needs_the_connector(spark):
    from clickpulse.sources.kafka import read_kafka

    try:
        df = read_kafka(spark, "localhost:9", "weblog-lines", stream=True)
    except Exception as error:
        if "kafka" in str(error).lower():
            pytest.skip("Kafka connector is not on the classpath")
        raise
    assert {"key", "value", "topic", "partition", "offset", "timestamp"} <= set(df.columns)
