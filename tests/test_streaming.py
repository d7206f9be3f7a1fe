"""Streaming jobs over small landing folders: stream equals replay, restarts lose nothing."""

import os

from clickpulse.plans import replay
from clickpulse.streaming import  sliding, totals, words
from tests.builders import arrival, line, lines_table
from tests.compare import as_multiset, spark_rows


def _files():
    # Made-up activity: keys idle for different spans, repeats, a bad line and other actions.
    return {
        "p0/data_0": (arrival(0), [line(1000, "page_view", "V1"), line(1000, "purchase", "V2"), "bad line"]),
        "p0/data_4": (arrival(4), [line(1000, "page_view", "V1", product="B"), line(1000, "page_view", "V1")]),
        "p1/data_5": (arrival(5), [line(3600000, "add_to_cart", "", product="C"), line(1000, "signup", "V3", product="D")]),
        "p1/data_9": (arrival(9), [line(1000, "page_view", "V4", product="C"), line(1000, "page_view", "V4", product="C")]),
        "p0/data_14": (arrival(14), [line(1000, "purchase", "V5"), line(7200000, "page_view", "V1", product="B")]),
        "p2/data_15": (arrival(15), [line(1000, "page_view", "V6", product="E")]),
    }


def _run(query):
    assert query.awaitTermination(300)
    assert query.exception() is None


def _same(df, other):
    assert as_multiset(spark_rows(df)) == as_multiset(spark_rows(other))


def test_visitor_state_size_follows_live_keys(spark):
    tables = lines_table(spark, _files())
    sizes = replay.landing_visitor_state_size(spark, tables, timeout_seconds=34).collect()
    want = replay.idle_expiry_state_size(spark, tables).collect()
    assert {(r.batch_time, r.live_keys) for r in sizes} == {(r.batch_time, r.live_keys) for r in want}
    assert len(sizes) == 16
    assert all(r.live_keys <= r.sketch_bytes <= 8192 * r.live_keys for r in sizes)


def _crowded_files():
    # Made-up activity: several files in a slot, and files that are older than what came before them.
    return {
        "p 0/a+b 1%": (arrival(3), [line(1000, "page_view", "V1"), line(1000, "purchase", "V2")]),
        "p0/b": (arrival(3), [line(1000, "page_view", "V3")]),
        "p1/c": (arrival(3), [line(1000, "page_view", "V1"), line(1000, "page_view", "V4", product="B")]),
        "p1/d": (arrival(12), [line(1000, "page_view", "V5")]),
        "p2/e": (arrival(20), [line(1000, "purchase", "V5", product="B")]),
    }


def test_closed_windows_of_a_long_log_leave_the_state_during_the_run(spark, scratch_dir):
    changes, ck, out = (os.path.join(scratch_dir, x) for x in ("changes", "ck", "out"))
    for n in range(4):  # made-up totals of one key, ten minutes apart
        row = spark.createDataFrame([(arrival(60 * n), "A", 0, n, 0, 0)], sliding.CHANGES_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(changes)
    query = sliding.start_sliding_latest(spark, changes, ck, out, available_now=True, partitions=1, max_files_per_trigger=1)
    _run(query)
    assert sliding.windows(spark, out).count() == 4 * 5
    assert max(state.numRowsTotal for progress in query.recentProgress for state in progress.stateOperators) <= 2 * 5
