"""Contiguous shards of nearly equal size, cut by global prefix sums.

Rows are put in one global order, dealt over partitions by range.  Each
partition sums its sizes as it goes and reports one total; the totals' own
prefix sums then give every row its place in the whole table, and shards are
cut where that place passes equal targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, before, n = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy(zero_copy_only=False)
        ends = before + np.cumsum(sizes)
        places = {"part": np.full(len(sizes), part), "before": ends - sizes, "at": n + np.arange(len(sizes))}
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("size"), *(pa.array(x, pa.int64()) for x in places.values())],
            ["row", "size", *places],
        )
        if len(sizes):
            before, n = int(ends[-1]), n + len(sizes)


def partition_bases(placed: DataFrame, part: str, **sums: str) -> DataFrame:
    """For each value of ``part``, the sums over all smaller values, and over all values as ``total_<name>``.

    ``placed`` is summed by ``part`` first, so that one row for each partition is left to order.
    """
    by_part = Window.orderBy(part)
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = placed.groupBy(part).agg(*(F.expr(f"sum({x})").alias(name) for name, x in sums.items()))
    return totals.select(
        part,
        *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums),
        *(F.sum(name).over(whole).alias(f"total_{name}") for name in sums),
    )


def balanced_shards(rows: DataFrame, size: str, order: list[str], n_shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    ``size`` names a column of positive whole numbers; null counts as 0.  Rows
    are taken in ``order``, nulls first.  A shard's total differs from an equal
    share by less than the largest row.  Input columns named ``shard`` and
    ``slot`` are replaced.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    whole = rows.select(F.struct(*columns).alias("row"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"))
    keys = [F.col(f"row.{c}") for c in order]
    schema = StructType(whole.schema.fields)
    for name in ("part", "before", "at"):
        schema = schema.add(name, LongType())
    # Written once: the places below must refer to the same ranges as the totals.
    placed = whole.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_running_sums, schema).checkpoint()
    bases = partition_bases(placed, "part", sizes="size", rows="1")
    middle = F.col("sizes") + F.col("before") + F.col("size") / 2
    target = F.floor(middle / F.nullif("total_sizes", F.lit(0)) * n_shards)
    sharded = placed.join(F.broadcast(bases), "part").select(  # one row for each partition
        "row",
        (F.col("rows") + F.col("at")).alias("place"),
        F.least(F.coalesce(target, F.lit(0)), F.lit(n_shards - 1)).cast("int").alias("shard"),
    )
    starts = sharded.groupBy("shard").agg(F.min("place").alias("start"))
    return sharded.join(F.broadcast(starts), "shard").select(
        "row.*", "shard", (F.col("place") - F.col("start")).alias("slot")
    )
