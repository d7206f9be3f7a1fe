"""Per-batch change logs and the keyed tables read from them.

A streaming job's ``foreachBatch`` writes the rows a micro-batch changed
into its own ``batch_id=<n>`` folder, replacing that folder if the batch is
retried, so a replay leaves the log unchanged.  The current table is the
latest row per key across batches.  Keys touched by a batch are the only
ones written, so the cost of a batch follows its input, not the state.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one batch's rows idempotently (a retried batch overwrites its own folder)."""
    rows.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={int(batch_id)}"))


def read_log(spark: SparkSession, log_dir: str, schema: str | None = None) -> DataFrame:
    """All rows of a log.  If its ``schema`` is given, a log without batches has no rows."""
    if schema is None:
        return spark.read.parquet(log_dir)
    try:
        return spark.read.schema(schema).parquet(log_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(log: DataFrame, keys: tuple[str, ...], order: str = "batch_id") -> DataFrame:
    """The newest row of each key, by ``order``.

    ``max_by`` is combined map-side, so a key changed in many batches sends
    one candidate per task to the shuffle.
    """
    others = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def define_latest_view(
    spark: SparkSession, view: str, log_dir: str, keys: tuple[str, ...], columns: list[str], condition: str = "true"
) -> None:
    """Define ``view`` as the newest row of each key in a change log, if it meets ``condition``.

    The view is stored as SQL over the log folder, so every query against it
    lists the folder afresh and sees the batches committed so far; it is
    defined once per run rather than rebuilt after every batch.
    """
    others = [c for c in columns if c not in keys and c != "batch_id"]
    quoted = ", ".join(f"`{c}`" for c in others)
    key_list = ", ".join(f"`{k}`" for k in keys)
    location = log_dir.replace("`", "``")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW `{view}` AS
        SELECT * FROM (
            SELECT {key_list}, latest.* FROM (
                SELECT {key_list}, max_by(struct({quoted}), batch_id) AS latest
                FROM parquet.`{location}` GROUP BY {key_list}
            )
        ) WHERE {condition}"""
    )
