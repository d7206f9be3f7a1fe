"""Integer arithmetic helpers that keep exact BIGINT semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_div(value: Column, divisor: int) -> Column:
    """Integer division truncating toward zero, like the JVM's ``/`` on longs."""
    return F.call_function("div", value, F.lit(divisor).cast("bigint"))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor division of a BIGINT column by a positive constant.

    Spark's ``div`` truncates toward zero; this rounds toward minus infinity
    without an intermediate value that could overflow.
    """
    d = F.lit(divisor).cast("bigint")
    borrow = F.when((value < 0) & (F.pmod(value, d) != 0), F.lit(1).cast("bigint")).otherwise(
        F.lit(0).cast("bigint")
    )
    return trunc_div(value, divisor) - borrow
