"""Expressions on array columns that the license, personal-data and quality jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda done, x: done + x)


def running_totals(numbers: Column) -> Column:
    """For each number, the sum up to and including it.  Summed in blocks, so long arrays stay cheap."""

    def within(block: Column) -> Column:
        return F.transform(block, lambda _, i: total(F.slice(block, 1, i + 1)))

    def joined(blocks: Column) -> Column:
        before = lambda i: total(F.transform(F.slice(blocks, 1, i), lambda b: F.element_at(b, -1)))
        return F.flatten(F.transform(blocks, lambda block, i: let(before(i), lambda n: F.transform(block, lambda x: x + n))))

    def summed(known: Column) -> Column:
        starts = F.when(F.size(known) > 0, F.sequence(F.lit(1), F.size(known), F.lit(_BLOCK)))
        return let(F.transform(starts, lambda start: let(F.slice(known, start, _BLOCK), within)), joined)

    return F.coalesce(let(numbers, summed), F.array().cast("array<bigint>"))
