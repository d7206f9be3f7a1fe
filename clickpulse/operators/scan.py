"""Distributed prefix aggregates over an ordered column.

A running total or running maximum over a global order would put every row
in one task.  Instead rows are grouped into blocks of the order column
(for example one hour of arrival times): each block is scanned on its own,
the per-block totals (one row per block, bounded by the time span rather
than the data) are scanned once, and the two are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _combine(kind: str, a, b):
    if kind == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return F.greatest(a, b)


def _agg(kind: str, col):
    return F.sum(col) if kind == "sum" else F.max(col)


def prefix_aggregate(
    df: DataFrame,
    order: str,
    block: str,
    values: dict[str, str],
    kind: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add, for each ``source -> name`` in ``values``, the running ``kind`` of ``source``.

    ``order`` must be strictly increasing within the data (one row per order
    value); ``block`` must be a non-decreasing function of ``order``.  With
    ``inclusive=False`` a row sees only rows strictly before it.
    """
    upper = Window.currentRow if inclusive else -1
    within = Window.partitionBy(block).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    scanned = df.select(
        "*", *[_agg(kind, F.col(src)).over(within).alias(f"_in_{name}") for src, name in values.items()]
    )
    totals = df.groupBy(block).agg(*[_agg(kind, F.col(src)).alias(f"_tot_{name}") for src, name in values.items()])
    before = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        block, *[_agg(kind, F.col(f"_tot_{name}")).over(before).alias(f"_pre_{name}") for name in values.values()]
    )
    out = scanned.join(carried, on=block, how="left")
    for name in values.values():
        out = out.withColumn(name, _combine(kind, F.col(f"_pre_{name}"), F.col(f"_in_{name}")))
        if kind == "sum":
            out = out.withColumn(name, F.col(name).cast("bigint"))
    return out.drop(*[f"_pre_{n}" for n in values.values()], *[f"_in_{n}" for n in values.values()])
