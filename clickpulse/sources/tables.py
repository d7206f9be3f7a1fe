"""Read input tables stored as ``<folder>/<name>.parquet`` with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table.  Filters and projections applied later reach the Parquet scan."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
