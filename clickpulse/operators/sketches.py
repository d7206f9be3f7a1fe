"""Distinct-visitor sketches per key, and merges across keys.

Sketches are built with a partial aggregate in each task and merged after
the shuffle, so a hot product costs one sketch per task rather than its
rows.  Merging is a union: idempotent, so reprocessed or resent input adds
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import sketches as H


def build_sketches(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    return activity.groupBy(*keys).agg(H.visitor_sketch(F.col("visitor")).alias("sketch"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(H.merge_sketches(F.col("sketch")).alias("sketch"))


def with_estimate(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("unique_visitors", H.estimate(F.col("sketch")))


def estimates(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_estimate(sketches).select(*keys, "unique_visitors")
