"""Visitor estimates stay within max(1, 5%) of the exact distinct counts."""

import pytest
from pyspark.sql import functions as F

from clickpulse.functions import sketches as H
from clickpulse.plans import replay, sketch_reports
from clickpulse.plans import replay_sql as RS
from clickpulse.plans import weblog_sql as WS
from tests.compare import duck, normalize, spark_rows
from tests.conftest import data_dir


def _within(estimates: dict, exact: dict):
    assert estimates.keys() == exact.keys()
    bad = {k: (estimates[k], v) for k, v in exact.items() if abs(estimates[k] - v) > max(1, 0.05 * v)}
    assert not bad, list(bad.items())[:5]


def _by_key(rows, n_keys):
    return {tuple(normalize(v) for v in r[:n_keys]): r[n_keys] for r in rows}


CASES = [
    (sketch_reports.approx_hourly_visitors, WS.HOURLY_VISITORS_SQL, 2),
    (sketch_reports.merged_hourly_sketches, WS.HOURLY_VISITORS_SQL, 2),
    (sketch_reports.daily_visitors_from_sketches, WS.DAILY_VISITORS_SQL, 2),
    (sketch_reports.product_visitors_all_time, WS.PRODUCT_VISITORS_SQL, 1),
    (replay.stream_running_visitors, WS.HOURLY_VISITORS_SQL, 2),
    (replay.stream_visitor_estimate_updates, RS.EXACT_VISITOR_UPDATES_SQL, 3),
    (replay.stream_approx_visitors, RS.EXACT_LIVE_VISITORS_SQL, 2),
    (replay.published_visitor_snapshots, RS.EXACT_PUBLISHED_VISITORS_SQL, 2),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,n_keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_estimates_within_bound(spark, scale, job, sql, n_keys):
    tables = data_dir(scale)
    got = _by_key(spark_rows(job(spark, tables)), n_keys)
    want = _by_key(duck(tables, sql), n_keys)
    _within({k: v for k, v in got.items()}, want)


def test_total_unique_visitors(spark):
    tables = data_dir("sf0.01")
    row = sketch_reports.total_unique_visitors(spark, tables).first()
    lines, exact = duck(tables, WS.TOTAL_VISITORS_SQL)[0]
    assert row["lines"] == lines
    assert abs(row["unique_visitors"] - exact) <= max(1, 0.05 * exact)


def test_sketch_table_laws(spark):
    tables = data_dir("sf0.001")
    table = sketch_reports.hourly_visitor_sketches(spark, tables)
    exact = _by_key(duck(tables, WS.HOURLY_VISITORS_SQL), 2)
    _within(_by_key([(r.product, r.timestamp_hour, r.unique_visitors) for r in table.collect()], 2), exact)
    doubled = table.unionByName(table).groupBy("product", "timestamp_hour").agg(
        H.estimate(H.merge_sketches(F.col("sketch"))).alias("e")
    )
    _within(_by_key([(r.product, r.timestamp_hour, r.e) for r in doubled.collect()], 2),
            _by_key([(r.product, r.timestamp_hour, r.unique_visitors) for r in table.collect()], 2))


def test_large_cardinality_within_bound(spark):
    # Made-up visitor ids 0..99,999, counted whole and merged from seven parts.
    df = spark.range(100_000).select(F.concat(F.lit("Visitor-"), F.col("id").cast("string")).alias("visitor"),
                                     (F.col("id") % 7).alias("part"))
    whole = df.agg(H.estimate(H.visitor_sketch(F.col("visitor")))).first()[0]
    parts = df.groupBy("part").agg(H.visitor_sketch(F.col("visitor")).alias("sketch"))
    merged = parts.agg(H.estimate(H.merge_sketches(F.col("sketch")))).first()[0]
    for estimate in (whole, merged):
        assert abs(estimate - 100_000) <= 5_000


def test_empty_visitor_is_counted(spark):
    df = spark.createDataFrame([("",), ("a",), ("A",), ("a ",)], "visitor string")
    assert df.agg(H.estimate(H.visitor_sketch(F.col("visitor")))).first()[0] == 4
