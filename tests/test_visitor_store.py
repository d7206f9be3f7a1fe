"""Stored visitor sets: files are added once, and unfinished loads don't count."""

import os
import sys

from clickpulse.plans import visitor_store
from clickpulse.plans.weblog_reports import exact_visitor_periods
from clickpulse.plans.weblog_sql import VISITOR_PERIODS_SQL
from tests.builders import arrival, line, lines_table
from tests.compare import assert_same_rows, duck

DAY = 86_400_000


def test_sets_grow_by_new_files_only(spark, scratch_dir):
    # Made-up visitors, some of them in several files, days and products.
    files = {
        f"p/{i}": (arrival(i), [line(day * DAY, visitor=v, product=p) for day in (-1, 0, i) for v in ("", f"v{i}", f"v{i % 2}") for p in ("A", f"P{i}")])
        for i in range(4)
    }
    store = os.path.join(scratch_dir, "store")
    for names in (["p/0"], ["p/0", "p/2"], list(files), list(files)):
        found = exact_visitor_periods(spark, lines_table(spark, {n: files[n] for n in names}), store)
    want = duck(lines_table(spark, files), VISITOR_PERIODS_SQL, ("weblog_lines",))
    assert_same_rows(found, want)
    numbers = [r.number for r in visitor_store._stored(spark, store, "numbers").collect()]
    assert sorted(numbers) == list(range(len(numbers)))
    # A load that broke off before its list of files was written.
    spark.createDataFrame([("lost", 0)], "visitor string, number long").write.parquet(f"{store}/numbers/load=broken")
    assert_same_rows(exact_visitor_periods(spark, lines_table(spark, files), store), want)


def test_small_sets_take_few_bytes(spark, scratch_dir):
    files = {"p/0": (arrival(0), [line(hour * 3_600_000, visitor=f"v{hour}") for hour in range(5)])}  # made-up visitors
    visitor_store.load_visitors(spark, spark.read.parquet(f"{lines_table(spark, files)}/weblog_lines.parquet"), scratch_dir)
    sets = visitor_store._stored(spark, scratch_dir, "sets").collect()
    assert len(sets) == 5 and all(sys.getsizeof(row.visitors) < 100 for row in sets)
