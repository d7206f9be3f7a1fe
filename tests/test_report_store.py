"""Files sent again, repeated runs and runs that broke off leave the store's totals as they are."""

import os

from clickpulse.plans import report_store
from clickpulse.plans.weblog_reports import landing_store_load
from tests.builders import arrival, line, lines_table


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_each_content_is_loaded_once(spark, scratch_dir):
    # Made-up files: "p/copy" was sent again, "p/turned" holds the same lines in another order.
    files = {
        "p/first": (arrival(1), [line(1), line(2, "purchase", "V2"), "bad line"]),
        "p/copy": (arrival(2), [line(1), line(2, "purchase", "V2"), "bad line"]),
        "p/turned": (arrival(3), [line(2, "purchase", "V2"), line(1), line(1)]),
        "p/again": (arrival(4), [line(1), line(2, "purchase", "V2"), "bad line"]),
    }
    want = {("P1", 0, 2, 0, 3, 2)}
    whole = landing_store_load(spark, lines_table(spark, files), os.path.join(scratch_dir, "whole"))
    assert _rows(whole) == want

    store = os.path.join(scratch_dir, "parts")
    for names in (["p/first"], ["p/copy", "p/turned"], ["p/first", "p/copy"], list(files), list(files)):
        got = landing_store_load(spark, lines_table(spark, {n: files[n] for n in names}), store)
    assert _rows(got) == want
    seen = report_store.stored_files(spark, store)
    assert _rows(seen.select("file_name", "copy_of")) == {
        ("p/first", None), ("p/copy", "p/first"), ("p/turned", None), ("p/again", "p/first")
    }
    assert seen.count() == 4
    assert spark.read.parquet(f"{store}/rejected").count() == 1

    # Rows of a run that has no list of files don't count.
    spark.read.parquet(f"{store}/rows").drop("load").write.partitionBy("timestamp_hour").parquet(f"{store}/rows/load=broken")
    assert _rows(report_store.read_store(spark, store)) == want
