"""Compaction of batch logs: many small folders summed into one.

A streaming job writes a folder per batch.  Compaction sums all of them up to some
batch into one new folder, and then notes that in a list.  Readers take what the
list names last, and of the batches only those since.  So batches that are written
meanwhile are kept, and a compaction that breaks off changes nothing: its folder
is in no list.  Folders that are no longer read stay until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.streaming import changelog as CL

VERSIONS_SCHEMA = "upto bigint, folder string"
# Spark passes over names that begin so when it reads the log's own folder.
_FOLDER = "_compacted"


def newest_compaction(spark: SparkSession, log_dir: str) -> tuple[int, str | None]:
    """The last batch that is compacted, and the folder that holds its sum and that of all before; -1 and None at first."""
    try:
        versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{log_dir}/{_FOLDER}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, None
    newest = versions.orderBy(F.desc("upto"), "folder").first()
    return (newest.upto, f"{log_dir}/{_FOLDER}/{newest.folder}") if newest else (-1, None)


def read_compacted(spark: SparkSession, log_dir: str, schema: str, upto: int | None = None) -> DataFrame:
    """All rows of a log: the newest compacted folder and the batches since, or those of them up to ``upto``."""
    done, folder = newest_compaction(spark, log_dir)
    since = CL.read_log(spark, log_dir, f"{schema}, batch_id bigint").where(F.col("batch_id") > done)
    since = (since if upto is None else since.where(F.col("batch_id") <= upto)).drop("batch_id")
    return since.unionByName(spark.read.schema(schema).parquet(folder)) if folder else since


def compact(
    spark: SparkSession, log_dir: str, schema: str, combine: Callable[[DataFrame], DataFrame], upto: int | None = None
) -> None:
    """Replace the batches up to ``upto`` by what ``combine`` makes of their rows.

    Without ``upto`` that is all but the newest batch, which a running job may still be writing.
    ``combine`` must give rows of the same columns, and the same sums however the rows are split.
    """
    if upto is None:
        newest = CL.read_log(spark, log_dir, f"{schema}, batch_id bigint").agg(F.max("batch_id")).first()[0]
        upto = -1 if newest is None else newest - 1
    if upto <= newest_compaction(spark, log_dir)[0]:
        return
    folder = f"upto-{upto}-{uuid.uuid4().hex[:12]}"
    combine(read_compacted(spark, log_dir, schema, upto)).write.parquet(f"{log_dir}/{_FOLDER}/{folder}")
    spark.createDataFrame([(upto, folder)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{log_dir}/{_FOLDER}/versions")
