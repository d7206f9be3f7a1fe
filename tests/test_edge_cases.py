"""Hand-worked cases for parsing, dates, words and micro-batch state."""

import pytest
from pyspark.sql import functions as F

from clickpulse.functions import calendar as C
from clickpulse.functions.words import tokens
from clickpulse.operators import logs as L
from clickpulse.plans import replay, weblog_reports
from tests.builders import arrival, line, lines_table

TAB = "\t"

PARSE_CASES = [
    ("1704067200000\tGoogle\tpage_view\t\tV1\tP1\tA", 1704067200000),
    ("1704070799999\tBing\tpurchase\t\tV1\tP1\tA", 1704067200000),
    ("1704070800000\tBing\tpurchase\t\tV1\tP1\tA", 1704070800000),
    ("-1\tBing\tpurchase\t\tV1\tP1\tA", 0),
    ("-7200001\tBing\tpurchase\t\tV1\tP1\tA", -7200000),
    ("+5\tBing\tpurchase\t\tV1\tP1\tA", 0),
    ("0005\tBing\tpurchase\t\tV1\tP1\tA", 0),
    ('1\tBing\tpurchase\t\tV1\tP1\tAcme,"Gum, Mint"', 0),
    ("1\tBing\tpurchase\t\tV1\tP1\tA\t\t", 0),
    ("1\tBing\tpurchase\t\tV1\tP1\t", None),
    ("1\tBing\tpurchase\t\tV1\tP1\tA\tx", None),
    ("", None),
    ("\t\t\t", None),
    ("abc\tBing\tpurchase\t\tV1\tP1\tA", None),
    (" 12 \tBing\tpurchase\t\tV1\tP1\tA", None),
    ("\tBing\tpurchase\t\tV1\tP1\tA", None),
    ("1.7e12\tBing\tpurchase\t\tV1\tP1\tA", None),
    ("99999999999999999999\tBing\tpurchase\t\tV1\tP1\tA", None),
    ("9223372036854775807\tBing\tpurchase\t\tV1\tP1\tA", 9223372036854775807 // 3600000 * 3600000),
    ("12\n\tBing\tpurchase\t\tV1\tP1\tA", None),
]


def test_parse_edge_cases(spark):
    rows = [(i, v) for i, (v, _) in enumerate(PARSE_CASES)]
    df = spark.createDataFrame(rows, "id int, value string")
    got = {r["id"]: r["timestamp_hour"] for r in L.parse_lines(df, keep=("id",)).collect()}
    want = {i: h for i, (_, h) in enumerate(PARSE_CASES) if h is not None}
    assert got == want
    rejected = {r["id"]: r["reason"] for r in L.reject_lines(df, keep=("id",)).collect()}
    assert set(rejected) == set(range(len(PARSE_CASES))) - set(want)
    assert rejected[9] == "field_count" and rejected[13] == "bad_time" and rejected[11] == "field_count"


def test_parse_keeps_fields_exactly(spark):
    value = 'x' + TAB.join(["", "Internal", "page_view", "/a b", " V1 ", "Page-1", 'Acme,"Gum"  '])
    df = spark.createDataFrame([("1" + value[1:],)], "value string")
    row = L.parse_lines(df).collect()[0]
    assert (row.referrer, row.action, row.prevPage, row.visitor, row.page, row.product) == (
        "Internal", "page_view", "/a b", " V1 ", "Page-1", 'Acme,"Gum"  ')
    assert row.inputProps == {}


def test_strict_mode_raises_on_bad_time(spark):
    df = spark.createDataFrame([("abc\tB\tpurchase\t\tV\tP\tA",)], "value string")
    with pytest.raises(Exception, match="bad event time"):
        L.parse_lines(df, strict=True).collect()
    assert L.parse_lines(spark.createDataFrame([("1\tB\tpurchase\t\tV\tP\t",)], "value string"), strict=True).count() == 0


@pytest.mark.parametrize(
    "day,expected",
    [
        ("2024-01-15", "2024-02-15"),
        ("2024-01-29", "2024-02-29"),
        ("2024-01-30", "2024-02-29"),
        ("2024-01-31", "2024-02-29"),
        ("2024-02-29", "2024-03-31"),
        ("2024-04-30", "2024-05-31"),
        ("2023-12-31", "2024-01-31"),
    ],
)
def test_report_date(spark, day, expected):
    got = spark.range(1).select(C.report_date(F.to_date(F.lit(day))).alias("d")).first()["d"]
    assert got.isoformat() == expected


def test_dates_of_extreme_valid_times_do_not_fail(spark):
    files = {"f/0": (arrival(0), [line(9223372036854775807), line(-9223372036854775807), line(1)])}
    tables = lines_table(spark, files)
    days = {r.timestamp_hour: r.utc_date for r in weblog_reports.hour_to_report_date(spark, tables).collect()}
    assert days[0].isoformat() == "1970-01-01"
    assert len(days) == 3
    assert weblog_reports.daily_activity_by_product(spark, tables).count() == 2


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704067200000 - 3600000,), (0,), (-3600000,)], "h bigint")
    got = [r["d"].isoformat() for r in df.select(C.utc_date(F.col("h")).alias("d")).collect()]
    assert got == ["2023-12-31", "1970-01-01", "1969-12-31"]


@pytest.mark.parametrize(
    "message,expected",
    [
        ("a b a", ["a", "b", "a"]),
        (" a  b ", ["", "a", "", "b"]),
        ("", [""]),
        ("   ", []),
        ("A a, a", ["A", "a,", "a"]),
        ("a\tb c\n", ["a\tb", "c\n"]),
    ],
)
def test_tokens(spark, message, expected):
    df = spark.createDataFrame([(message,)], "text string")
    assert df.select(tokens(F.col("text")).alias("t")).first()["t"] == expected


def _one_key_batches(spark):
    # Batches 0, 1 and 3 carry rows for the key (P, hour 0); batch 2 only another key.
    files = {
        "f/0": (arrival(0), [line(1, "page_view", "V1")] * 3),
        "f/1": (arrival(1), [line(1, "page_view", "V1")] * 4 + [line(1, "purchase", "V2")] * 2),
        "f/2": (arrival(2), [line(1, "page_view", "V9", product="Other")]),
        "f/3": (arrival(3), [line(1, "add_to_cart", "V1"), line(1, "signup", "V3")]),
    }
    return lines_table(spark, files)


def test_running_totals_by_hand(spark):
    tables = _one_key_batches(spark)
    per_batch = {
        (r.batch_time.replace(tzinfo=None), r.product): (r.purchase_count, r.add_to_cart_count, r.page_view_count)
        for r in replay.stream_batch_activity(spark, tables).collect()
    }
    changes = {
        (r.batch_time.replace(tzinfo=None), r.product): (r.purchase_count, r.add_to_cart_count, r.page_view_count)
        for r in replay.running_activity_changes(spark, tables).collect()
    }
    assert [changes[k] for k in sorted(changes) if k[1] == "P1"] == [(0, 0, 3), (2, 0, 7), (2, 1, 7)]
    assert [per_batch[k] for k in sorted(per_batch) if k[1] == "P1"] == [(0, 0, 3), (2, 0, 4), (0, 1, 0)]
    under = {r.product: r.under_exposed for r in replay.stream_under_exposed(spark, tables).collect()}
    assert under["P1"] == 3
    visitors = {r.product: r.unique_visitors for r in replay.stream_approx_visitors(spark, tables).collect()}
    assert visitors["P1"] == 3


@pytest.mark.parametrize(
    "active,expected",
    [
        ([0], None),
        ([0, 4], 2),
        ([0, 5], 1),
    ],
)
def test_idle_expiry_by_hand(spark, active, expected):
    files = {f"k/{s}": (arrival(s), [line(1, "page_view", "V1")]) for s in active}
    files["other/6"] = (arrival(6), [line(1, "page_view", "V1", product="Other")])
    tables = lines_table(spark, files)
    live = {r.product: r.page_view_count for r in replay.stream_idle_expiry_activity(spark, tables).collect()}
    assert live.get("P1") == expected
    evicted = [(r.product, r.page_view_count) for r in replay.idle_expiry_evictions(spark, tables).collect()]
    assert evicted == ([("P1", 1)] if active != [0, 4] else [])


def test_idle_expiry_live_through_third_batch(spark):
    files = {"k/0": (arrival(0), [line(1)]), "other/3": (arrival(3), [line(1, product="Other")])}
    tables = lines_table(spark, files)
    assert {r.product for r in replay.stream_idle_expiry_activity(spark, tables).collect()} == {"P1", "Other"}
    sizes = [(r.live_keys, r.held_events) for r in replay.idle_expiry_state_size(spark, tables).orderBy("batch_time").collect()]
    assert sizes == [(1, 1), (1, 1), (1, 1), (2, 2)]


def test_sliding_latest_by_hand(spark):
    files = {
        "k/0": (arrival(0), [line(1)]),
        "k/1": (arrival(1), [line(1)] * 2),
        "k/2": (arrival(2), [line(1)]),
        "other/6": (arrival(6), [line(1, product="Other")]),
    }
    tables = lines_table(spark, files)
    rows = replay.sliding_latest_changes(spark, tables).where(F.col("product") == "P1").orderBy("window_end").collect()
    assert [r.page_view_count for r in rows] == [1, 3, 4, 4, 4, 4, 4]
    ends = [int(r.window_end.timestamp() - arrival(0).timestamp()) for r in rows]
    assert ends == [10, 20, 30, 40, 50, 60, 70]


def test_published_snapshot_window(spark):
    files = {
        "a/0": (arrival(0), [line(1, product="A")]),
        "b/0": (arrival(0), [line(1, product="B")]),
        "b/800": (arrival(800), [line(1, product="C")]),
    }
    tables = lines_table(spark, files)
    shown = {r.product for r in replay.published_activity_snapshots(spark, tables).collect()}
    assert shown == {"C"}
    files["c/723"] = (arrival(723), [line(1, product="A")])
    files["c/800"] = (arrival(800), [line(1, product="C")])
    tables = lines_table(spark, {"a/0": files["a/0"], "a/79": (arrival(79), [line(1, product="A")]), "c/800": files["c/800"]})
    shown = {r.product for r in replay.published_activity_snapshots(spark, tables).collect()}
    assert shown == {"A", "C"}


def test_batch_report_job_over_landing_folder(spark, scratch_dir):
    from tests.builders import landing_folder

    folder = landing_folder({
        "producer-000/data_1": (arrival(0), [line(1704067200000, "purchase"), line(1704067200000, "signup"), "junk"]),
        "producer-001/data_2": (arrival(1), [line(1706659200000, "page_view", product="Q")]),
    })
    visitors, counts = weblog_reports.batch_report_job(spark, folder, output_dir=scratch_dir + "/out", preview_rows=5)
    got = sorted((r.product, r.timestamp_hour.isoformat(), r.purchase_count) for r in counts.collect())
    assert got == [("P1", "2024-02-01", 1), ("Q", "2024-02-29", 0)]
    assert spark.read.parquet(scratch_dir + "/out").count() == 2


def test_published_view_with_longer_slide(spark):
    # Windows of five batches published every fifth batch: after batch 7 the
    # newest window ends at batch 5, so batch 6 and 7 changes are not shown yet.
    files = {
        "k/0": (arrival(0), [line(1)]),
        "k/6": (arrival(6), [line(1)] * 2),
        "o/7": (arrival(7), [line(1, product="Other")]),
    }
    tables = lines_table(spark, files)
    shown = {r.product: r.page_view_count for r in replay.published_activity_snapshots(spark, tables, slide_seconds=50).collect()}
    assert shown == {"P1": 1}
    shown = {r.product: r.page_view_count for r in replay.published_activity_snapshots(spark, tables).collect()}
    assert shown == {"P1": 3, "Other": 1}


def test_replay_of_no_files_is_empty(spark):
    tables = lines_table(spark, {})
    for job in (replay.idle_expiry_state_size, replay.stream_idle_expiry_activity, replay.published_activity_snapshots,
                replay.sliding_latest_changes, replay.stream_approx_visitors):
        assert job(spark, tables).count() == 0
