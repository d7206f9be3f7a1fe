import pytest

from clickpulse.plans import weblog_reports as R
from clickpulse.plans import weblog_sql as S
from clickpulse.sources.parquet_store import read_hourly_report, replace_hours
from tests.builders import arrival, line, lines_table
from tests.compare import as_multiset, assert_same_rows, duck, spark_rows
from tests.conftest import data_dir

CASES = [
    (R.parse_activity, S.PARSED_ACTIVITY_SQL, None),
    (R.rejected_log_lines, S.REJECTED_LINES_SQL, None),
    (R.hourly_activity_by_product, S.HOURLY_ACTIVITY_SQL, None),
    (R.hourly_visitors_by_product, S.HOURLY_VISITORS_SQL, None),
    (R.hourly_under_exposed, S.HOURLY_UNDER_EXPOSED_SQL, None),
    (R.daily_activity_by_product, S.DAILY_ACTIVITY_SQL, None),
    (R.activity_sql_report, S.ACTIVITY_AND_VISITORS_SQL, None),
    (R.reporting_view_rows, S.REPORTING_VIEW_SQL, None),
    (R.hour_to_report_date, S.HOUR_CALENDAR_SQL, None),
    (R.batch_shifted_activity_report, S.SHIFTED_ACTIVITY_SQL, None),
    (R.batch_shifted_visitors_report, S.SHIFTED_VISITORS_SQL, None),
    (R.file_ingest_summary, S.FILE_INGEST_SUMMARY_SQL, None),
    (R.visitor_return_delay, S.RETURN_DELAY_SQL, None),
    (R.purchases_by_referrer, S.PURCHASES_BY_REFERRER_SQL, None),
    (R.products_bought_together, S.BOUGHT_TOGETHER_SQL, None),
    (R.exact_visitor_periods, S.VISITOR_PERIODS_SQL, None),
    (R.late_line_counts, S.LATE_LINE_COUNTS_SQL, None),
    (R.partitioned_activity_append, S.HOURLY_ACTIVITY_SQL, None),
    (R.visitor_sessions, S.VISITOR_SESSIONS_SQL, None),
    (R.landing_store_load, S.STORE_LOAD_SQL, None),
    (R.product_purchase_funnel, S.PURCHASE_FUNNEL_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,post", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_specification_sql(spark, scale, job, sql, post):
    tables = data_dir(scale)
    df = job(spark, tables)
    if post is not None:
        df = post(df)
    assert_same_rows(df, duck(tables, sql))


def test_repeated_load_replaces_its_own_hours_only(spark, scratch_dir):
    # Made-up lines of three hours; the second load has another line for one of them.
    hour, path = 3_600_000, f"{scratch_dir}/store"

    def report(*lines):
        return R.hourly_activity_by_product(spark, lines_table(spark, {"p/0": (arrival(0), list(lines))}))

    first = report(line(0), line(hour), line(2 * hour, product="B"))
    for _ in range(2):
        replace_hours(first, path)
        assert as_multiset(spark_rows(read_hourly_report(spark, path))) == as_multiset(spark_rows(first))
    replace_hours(report(line(hour), line(hour, "purchase")), path)
    assert {tuple(r)[1:] for r in read_hourly_report(spark, path).collect()} == {(0, 0, 0, 1), (hour, 1, 0, 1), (2 * hour, 0, 0, 1)}
