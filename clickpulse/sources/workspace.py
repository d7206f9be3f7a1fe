"""Where jobs keep checkpoints, state tables and published folders.

Work folders live under the session's ``spark.checkpoint.dir``, which on a
cluster names shared storage that every executor can reach.  Only a
local-mode session without that setting falls back to a fresh temporary
folder on the one machine it runs on.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="clickpulse-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage so that "
        "checkpoints and state tables survive executor loss"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint root and read back, so that later steps don't compute it again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
