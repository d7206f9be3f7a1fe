"""Sessions and purchase funnels on hand-worked lines."""

from clickpulse.plans import weblog_reports as R
from tests.builders import arrival, line, lines_table

LEAST, MOST = -(2**63), 2**63 - 1


def test_sessions_over_the_whole_time_range(spark):
    # Made-up lines: gaps of exactly the timeout and one more, and times whose difference is over BIGINT.
    lines = [
        line(LEAST, visitor="a", referrer="z"), line(MOST, "purchase", visitor="a"), line(LEAST, visitor="a", referrer="b"),
        line(0, visitor=""), line(100, visitor="", product="P2"), line(201, "signup", visitor=""), line(-100, visitor=""),
    ]
    tables = lines_table(spark, {"p/0": (arrival(0), lines[::2]), "p/1": (arrival(1), lines[1::2])})
    got = {tuple(r) for r in R.visitor_sessions(spark, tables, timeout_ms=100).select(
        "visitor", "session_start", "session_end", "entry_referrer", "products", "purchase_count", "page_view_count").collect()}
    assert got == {
        ("a", LEAST, LEAST, "b", 1, 0, 2), ("a", MOST, MOST, "Google", 1, 1, 0),
        ("", -100, 100, "Google", 2, 0, 3), ("", 201, 201, "Google", 1, 0, 0),
    }


def test_funnel_counts_steps_in_order(spark):
    # Made-up visitors: "a" goes all the way, "b" puts in the cart too early, "c" only buys, "d" does something else.
    lines = [
        line(5, "page_view", "a"), line(5, "add_to_cart", "a"), line(5, "purchase", "a"), line(9, "add_to_cart", "a"),
        line(3, "add_to_cart", "b"), line(4, "page_view", "b"), line(9, "purchase", "b"),
        line(1, "purchase", "c"), line(1, "signup", "d", product="P2"),
    ]
    tables = lines_table(spark, {"p/0": (arrival(0), lines)})
    assert {tuple(r) for r in R.product_purchase_funnel(spark, tables).collect()} == {("P1", 2, 1, 1, 3), ("P2", 0, 0, 0, 0)}
