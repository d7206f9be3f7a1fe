"""Exact distinct visitors of any product and period, from stored sets.

Every visitor gets a number when first seen.  The store keeps the visitors of each
product and hour as bits, 64 numbers to a row, which can be united and counted
without reading the log again.  So a set of few visitors takes few bytes, however many
there are in all.  A load adds the files that the store doesn't hold.
It writes the list of its files last, and whatever a load without such a list has
written is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.calendar import MS_PER_DAY
from clickpulse.functions.numeric import floor_div
from clickpulse.operators import logs as L

_SCHEMAS = {
    "files": "file_name string, load string",
    "numbers": "visitor string, number bigint, load string",
    "sets": "product string, timestamp_hour bigint, bucket bigint, visitors bigint, load string",
}
_GROUPS = 4_096
_BITS = 64  # of a bigint


def _stored(spark: SparkSession, store_dir: str, part: str) -> DataFrame:
    """Rows of all finished loads."""
    try:
        rows = spark.read.schema(_SCHEMAS[part]).parquet(f"{store_dir}/{part}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _SCHEMAS[part])  # nothing was loaded yet
    if part == "files":
        return rows
    return rows.join(_stored(spark, store_dir, "files").select("load").distinct(), "load", "left_semi")


def _numbered(visitors: DataFrame, first: int) -> DataFrame:
    """Different numbers from ``first`` for ``visitors``, without gaps; they are counted in groups by hash."""
    dealt = visitors.select("visitor", F.pmod(F.xxhash64("visitor"), F.lit(_GROUPS)).alias("part"))
    sizes = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over _GROUPS rows at most
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("visitor"))
    return dealt.join(starts, "part").select("visitor", (place + F.col("start") + (first - 1)).alias("number"))


def load_visitors(spark: SparkSession, lines: DataFrame, store_dir: str) -> None:
    """Add those files of ``lines`` to the store that it doesn't hold; a repeated run changes nothing."""
    files = lines.select("file_name").distinct().join(_stored(spark, store_dir, "files"), "file_name", "left_anti").checkpoint()
    if files.isEmpty():
        return
    load = f"load={uuid.uuid4().hex}"
    activity = L.parse_lines(lines.join(files, "file_name", "left_semi"), fields=("visitor", "product"))
    seen = activity.select("product", "timestamp_hour", "visitor").distinct().checkpoint()
    known = _stored(spark, store_dir, "numbers")
    last = known.agg(F.max("number")).first()[0]
    new = seen.select("visitor").distinct().join(known, "visitor", "left_anti")
    _numbered(new, 0 if last is None else last + 1).write.parquet(f"{store_dir}/numbers/{load}")
    added = spark.read.schema("visitor string, number bigint").parquet(f"{store_dir}/numbers/{load}")
    numbers = known.select("visitor", "number").unionByName(added)
    bucket = F.call_function("div", F.col("number"), F.lit(_BITS)).alias("bucket")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("number") % _BITS).cast("int"))
    sets = seen.join(numbers, "visitor").groupBy("product", "timestamp_hour", bucket).agg(F.bit_or(bit).alias("visitors"))
    sets.write.parquet(f"{store_dir}/sets/{load}")
    files.write.parquet(f"{store_dir}/files/{load}")


def visitor_periods(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct visitors per product and UTC day, per product, per day and overall; null stands for all."""
    day = floor_div(F.col("timestamp_hour"), MS_PER_DAY).alias("epoch_day")
    united = F.bit_or("visitors").alias("visitors")
    days = _stored(spark, store_dir, "sets").groupBy("product", day, "bucket").agg(united)
    sets = [[F.col("bucket"), *(F.col(x) for x in kept)] for kept in (("product", "epoch_day"), ("product",), ("epoch_day",), ())]
    buckets = days.groupingSets(sets, "product", "epoch_day", "bucket").agg(united)
    return buckets.groupBy("product", "epoch_day").agg(F.sum(F.bit_count("visitors")).alias("unique_visitors"))
