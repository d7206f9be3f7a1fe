"""UTC calendar expressions on epoch-millisecond hour buckets.

Dates are derived by integer arithmetic, so the session time zone never
changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.functions.numeric import floor_div

MS_PER_DAY = 86_400_000
# Epoch milliseconds that Spark timestamps can hold (years 1 to 9999).
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant; null beyond the DATE range."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).try_cast("int"))


def report_date(day: Column) -> Column:
    """The batch report's date: one month ahead of ``day``.

    A month's last day maps to the next month's last day (2024-02-29 gives
    2024-03-31); any other day keeps its number, clamped to the next month's
    length (2024-01-30 gives 2024-02-29).
    """
    return F.when(day == F.last_day(day), F.last_day(F.add_months(day, 1))).otherwise(
        F.add_months(day, 1)
    )


def batch_slot(instant: Column, interval_seconds: int) -> Column:
    """Index of the fixed-length micro-batch interval holding a timestamp."""
    return floor_div(F.unix_micros(instant), interval_seconds * 1_000_000)


def slot_start(slot: Column, interval_seconds: int) -> Column:
    """Start timestamp of a micro-batch interval."""
    return F.timestamp_seconds(slot * F.lit(interval_seconds).cast("bigint"))
