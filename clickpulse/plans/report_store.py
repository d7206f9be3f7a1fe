"""A store of hourly totals that takes what landed once, however often it was sent.

Producers may send a file again under another name, and a run may be repeated
or break off.  Files with the same numbered lines are copies, and only the
first one is loaded.  Each run writes its rows and refused lines first and its
list of files last; rows whose run has no list are never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.calendar import batch_slot, slot_start
from clickpulse.functions.metrics import COUNT_COLUMNS, KEY_COLUMNS, action_count_aggs, sum_count_aggs
from clickpulse.operators import logs as L

CONTENT = ("lines_hash", "second_hash", "line_count")
FILES_SCHEMA = (
    "file_name string, arrived_at timestamp, lines_hash bigint, second_hash bigint, line_count bigint, copy_of string, load string"
)
ROWS_SCHEMA = (
    "product string, visitor string, run_time timestamp, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
    + ", load string, timestamp_hour bigint"
)


def stored_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every file seen so far; ``copy_of`` names the file that a skipped one repeats."""
    try:
        return spark.read.schema(FILES_SCHEMA).parquet(f"{store_dir}/files")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FILES_SCHEMA)  # nothing was loaded yet


def _contents(lines: DataFrame) -> DataFrame:
    """Per file, two hashes and the number of its different numbered lines, whatever their order."""
    hashes = lines.select(
        "file_name",
        "arrived_at",
        F.xxhash64("line_no", "value").alias("a"),
        F.xxhash64(F.lit("second"), "value", "line_no").alias("b"),
    )
    return hashes.distinct().groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.bit_xor("a").alias("lines_hash"),
        F.bit_xor("b").alias("second_hash"),
        F.count(F.lit(1)).alias("line_count"),
    )


def load_files(spark: SparkSession, lines: DataFrame, store_dir: str, interval_seconds: int = 3600) -> None:
    """Add those files of ``lines`` to the store that it doesn't hold; a repeated run changes nothing.

    ``run_time`` of a stored row is the end of the interval in which its file arrived.
    """
    seen = stored_files(spark, store_dir)
    new = _contents(lines).join(seen, ["file_name", *CONTENT], "left_anti").checkpoint()
    if new.isEmpty():
        return
    first = new.groupBy(*CONTENT).agg(F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("first"))
    loaded = seen.where("copy_of is null").select(*CONTENT, F.col("file_name").alias("loaded"))
    original = F.coalesce("loaded", "first")
    files = (
        new.join(first.join(loaded, [*CONTENT], "left"), [*CONTENT])
        .select("file_name", "arrived_at", *CONTENT, F.when(original != F.col("file_name"), original).alias("copy_of"))
        .checkpoint()
    )
    rows = lines.join(files.where("copy_of is null").select("file_name"), "file_name", "left_semi")
    activity = L.parse_lines(rows, keep=("arrived_at",), fields=("action", "visitor", "product"))
    run_time = slot_start(batch_slot(F.col("arrived_at"), interval_seconds) + 1, interval_seconds).alias("run_time")
    load = f"load={uuid.uuid4().hex}"
    totals = activity.groupBy(*KEY_COLUMNS, "visitor", run_time).agg(*action_count_aggs())
    totals.repartitionByRange("timestamp_hour", "product").write.partitionBy("timestamp_hour").parquet(f"{store_dir}/rows/{load}")
    L.reject_lines(rows, keep=("file_name", "line_no")).write.parquet(f"{store_dir}/rejected/{load}")
    files.write.parquet(f"{store_dir}/files/{load}")


def stored_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Action counts per product, hour, visitor and run of all finished loads."""
    finished = stored_files(spark, store_dir).select("load").distinct()
    return spark.read.schema(ROWS_SCHEMA).parquet(f"{store_dir}/rows").join(finished, "load", "left_semi")


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Action counts and exact distinct visitors per product and hour over all loaded files."""
    per_visitor = stored_rows(spark, store_dir).groupBy(*KEY_COLUMNS, "visitor").agg(*sum_count_aggs())
    return per_visitor.groupBy(*KEY_COLUMNS).agg(*sum_count_aggs(), F.count(F.lit(1)).alias("unique_visitors"))
