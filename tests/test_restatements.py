"""The published hourly report follows late files, and its record tells what they changed."""

import os

import pytest

from clickpulse.plans import restatements as R
from clickpulse.plans import weblog_sql as WS
from clickpulse.plans.weblog_reports import hourly_report_restatements
from clickpulse.sources.tables import read_table
from pyspark.sql import functions as F
from tests.builders import arrival, line, lines_table
from tests.compare import as_multiset, assert_same_rows, duck, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_reports_counted_anew(spark, scale, scratch_dir):
    tables = data_dir(scale)
    assert_same_rows(hourly_report_restatements(spark, tables, scratch_dir), duck(tables, WS.REPORT_RESTATEMENTS_SQL))
    assert_same_rows(R.read_report(spark, scratch_dir), duck(tables, WS.STORE_LOAD_SQL))


def test_updates_in_parts_repeated_and_out_of_order(spark, scratch_dir):
    lines = read_table(spark, data_dir("sf0.01"), "weblog_lines")
    # The second part holds the oldest files.
    old = F.col("arrived_at") < F.lit("2026-03-02 12:00:00+00:00").cast("timestamp")
    for part in (lines.where(~old), lines.where(old), lines):
        R.update_report(spark, part, scratch_dir)
    assert_same_rows(R.restatements(spark, scratch_dir), duck(data_dir("sf0.01"), WS.REPORT_RESTATEMENTS_SQL))


def test_only_touched_hours_are_replaced(spark, scratch_dir):
    # Made-up files: the second adds to the second hour, the third brings nothing but an action that isn't counted.
    hour = 3_600_000
    files = {
        "p/a": (arrival(0), [line(1), line(hour), "bad line"]),
        "p/b": (arrival(360), [line(hour, "purchase", "V2")]),
        "p/c": (arrival(720), [line(hour, "search")]),
        "p/copy": (arrival(1080), [line(1), line(hour), "bad line"]),
    }
    written = {}
    for n in range(1, 5):
        tables = lines_table(spark, dict(list(files.items())[:n]))
        found = hourly_report_restatements(spark, tables, scratch_dir)
        report = os.path.join(scratch_dir, "report")
        written[n] = {h: sorted(f for f in os.listdir(os.path.join(report, f"timestamp_hour={h}")) if f.endswith(".parquet")) for h in (0, hour)}
    assert written[1][0] == written[4][0] and written[1][hour] != written[2][hour]
    assert written[3] == written[4]
    assert [tuple(r)[1:] for r in spark_rows(found)] == [("P1", hour, 1, 0, 1, 2, 0, 0, 1, 1)]


def test_update_that_broke_off_is_done_again(spark, scratch_dir):
    tables = data_dir("sf0.001")
    want = as_multiset(duck(tables, WS.STORE_LOAD_SQL))
    # The files were loaded, but nothing was published.
    R.load_files(spark, read_table(spark, tables, "weblog_lines"), f"{scratch_dir}/loads")
    assert R.read_report(spark, scratch_dir).isEmpty()
    R.update_report(spark, read_table(spark, tables, "weblog_lines"), scratch_dir)
    assert as_multiset(spark_rows(R.read_report(spark, scratch_dir))) == want


def test_no_files(spark, scratch_dir):
    assert hourly_report_restatements(spark, lines_table(spark, {}), scratch_dir).isEmpty()
    bad = lines_table(spark, {"p/bad": (arrival(0), ["no fields"])})
    assert hourly_report_restatements(spark, bad, scratch_dir).isEmpty()
