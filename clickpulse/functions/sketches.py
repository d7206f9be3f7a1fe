"""Mergeable distinct-visitor sketches (HyperLogLog, 4,096 registers).

Spark's HLL aggregate skips empty strings, but the empty visitor is a real
visitor here, so every visitor is hashed with a one-character prefix.  The
prefix is injective, so distinct visitors stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LG_CONFIG_K = 12  # 2**12 = 4,096 registers, about 1.6% standard error
_VISITOR_PREFIX = "v"


def visitor_token(visitor: Column) -> Column:
    return F.concat(F.lit(_VISITOR_PREFIX), visitor)


def visitor_sketch(visitor: Column) -> Column:
    """Aggregate: sketch of the distinct visitors of a group."""
    return F.hll_sketch_agg(visitor_token(visitor), LG_CONFIG_K)


def merge_sketches(sketch: Column) -> Column:
    """Aggregate: union of sketches; the empty sketch is the identity."""
    return F.hll_union_agg(sketch)


def estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)
