"""Per-file ingest accounting for landed log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import parsing as P
from clickpulse.operators.logs import classify_lines, parse_lines
from clickpulse.operators.scan import prefix_aggregate
from clickpulse.sources.workspace import written


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per file: lines, valid lines, refusals by reason and valid hour range."""
    c = classify_lines(lines)
    valid = F.col("reason").isNull()
    hour = F.when(valid, P.hour_bucket(F.col("ms")))
    return c.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(valid).alias("valid_count"),
        F.count_if(F.col("reason") == P.REASON_FIELD_COUNT).alias("field_count_rejects"),
        F.count_if(F.col("reason") == P.REASON_BAD_TIME).alias("bad_time_rejects"),
        F.min(hour).alias("min_hour"),
        F.max(hour).alias("max_hour"),
    )


def late_lines(lines: DataFrame, lateness_ms: int = 7_200_000, block_seconds: int = 3600) -> DataFrame:
    """Per file, valid lines older than a watermark over files that arrived strictly earlier.

    The watermark for a file is the greatest event time among valid lines of
    files with an earlier ``arrived_at``, minus ``lateness_ms``.  Files that
    arrive at the same instant do not see each other, so maxima are taken per
    arrival instant and scanned in arrival order (a blocked prefix maximum
    over instants, one row per file at most).  The lines are read twice:
    once for the per-file summary, which is written down, and once to count
    late lines against it.
    """
    c = classify_lines(lines).select("file_name", "arrived_at", "ms", "reason")
    summary = c.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.max(F.when(F.col("reason").isNull(), F.col("ms"))).alias("file_max"),
    )
    files = written(summary, "file-times")
    instants = files.groupBy("arrived_at").agg(F.max("file_max").alias("inst_max"))
    instants = instants.withColumn("_block", F.floor(F.unix_seconds("arrived_at") / block_seconds))
    marks = prefix_aggregate(instants, "arrived_at", "_block", {"inst_max": "prior_max"}, kind="max", inclusive=False)
    thresholds = files.join(marks.select("arrived_at", "prior_max"), on="arrived_at", how="left").select(
        "file_name", "arrived_at", (F.col("prior_max") - F.lit(lateness_ms)).alias("watermark")
    )
    valid = parse_lines(lines, keep=("file_name",), with_ms=True, fields=()).select("file_name", "ms")
    counts = (
        valid.join(thresholds.select("file_name", "watermark"), on="file_name", how="inner")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("valid_lines"),
            F.count_if(F.col("ms") < F.col("watermark")).alias("late_lines"),
        )
    )
    return thresholds.join(counts, on="file_name", how="left").select(
        "file_name",
        "arrived_at",
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
    )
