"""Action counters and the views-per-purchase ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three counted actions, matched exactly (case-sensitive, no trimming),
# and the names of their count columns.
ACTION_COUNTS = (
    ("purchase", "purchase_count"),
    ("add_to_cart", "add_to_cart_count"),
    ("page_view", "page_view_count"),
)
COUNT_COLUMNS = tuple(name for _, name in ACTION_COUNTS)
KEY_COLUMNS = ("product", "timestamp_hour")


def action_count_aggs(action: str = "action") -> list[Column]:
    """One ``count_if`` per counted action; a group with other actions only gets zeros."""
    return [F.count_if(F.col(action) == F.lit(value)).alias(name) for value, name in ACTION_COUNTS]


def sum_count_aggs() -> list[Column]:
    """Re-aggregate partial counts."""
    return [F.sum(name).cast("bigint").alias(name) for name in COUNT_COLUMNS]


def under_exposed(page_views: Column, purchases: Column) -> Column:
    """Page views per purchase, rounded toward zero; 0 when nothing was bought."""
    return F.when(purchases == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("div", page_views, purchases)
    )


def held_events() -> Column:
    """Sum of the three counters."""
    return F.col("purchase_count") + F.col("add_to_cart_count") + F.col("page_view_count")
