"""Parse, quarantine and encode log lines.

Each line is split once.  Validity and fields are then computed from the
split array and the kept rows are emitted by a generator (``inline`` of a
zero- or one-element array) instead of ``where``: Catalyst would push a
``where`` below the projection and re-evaluate the split for every
reference in the predicate.  Everything stays built-in and inside
whole-stage code generation, and works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import parsing as P
from clickpulse.functions.numeric import floor_div

ACTIVITY_COLUMNS = ("timestamp_hour", "referrer", "action", "prevPage", "visitor", "page", "product", "inputProps")


def emit_if(condition: Column, columns: Sequence[Column]) -> Column:
    """Generator: one row of ``columns`` when ``condition`` holds, no row otherwise."""
    return F.inline(F.when(condition, F.array(F.struct(*columns))))


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_fields`` (the split line), ``ms`` and ``reason`` (null when valid)."""
    split = lines.withColumn("_fields", P.split_fields(P.trim_tabs(F.col(value))))
    n_fields = F.size(F.col("_fields"))
    ms = F.when(n_fields == P.FIELD_COUNT, P.epoch_ms(F.get(F.col("_fields"), 0)))
    return split.withColumn("ms", ms).withColumn("reason", P.rejection_reason(n_fields, F.col("ms")))


def _activity_columns(keep: Sequence[str], with_ms: bool, fields: Sequence[str] | None) -> list[Column]:
    wanted = P.LOG_FIELDS[1:] if fields is None else fields
    named = [F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(P.LOG_FIELDS) if name in wanted]
    return (
        [F.col(c).alias(c) for c in keep]
        + [P.hour_bucket(F.col("ms")).alias("timestamp_hour")]
        + named
        + ([F.col("ms").alias("ms")] if with_ms else [])
    )


def parse_lines(
    lines: DataFrame,
    keep: Sequence[str] = (),
    value: str = "value",
    strict: bool = False,
    with_ms: bool = False,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Typed activity rows for the valid lines; other lines are dropped.

    ``keep`` names input columns carried through (such as ``file_name`` and
    ``line_no``).  ``fields`` names the text fields to build besides the hour;
    without it all are built, and an empty ``inputProps`` map is added.  With ``strict=True`` a seven-field line whose time is not a
    signed BIGINT fails the job instead of being dropped.
    """
    classified = classify_lines(lines, value)
    reason = F.col("reason")
    if strict:
        reason = F.when(
            reason == F.lit(P.REASON_BAD_TIME),
            F.raise_error(F.concat(F.lit("bad event time in log line: "), F.col(value))),
        ).otherwise(reason)
    rows = classified.select(emit_if(reason.isNull(), _activity_columns(keep, with_ms, fields)))
    if fields is not None:
        return rows
    return rows.withColumn("inputProps", F.create_map().cast("map<string,string>"))


def reject_lines(lines: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """The refused lines, unchanged, with the reason they were refused."""
    columns = [F.col(c).alias(c) for c in keep] + [F.col(value).alias(value), F.col("reason").alias("reason")]
    return classify_lines(lines, value).select(emit_if(F.col("reason").isNotNull(), columns))


def encode_lines(events: DataFrame, keep: Sequence[str] = ("event_id",)) -> DataFrame:
    """Seven fields joined by tabs in the landing format; a null field becomes ''.

    ``event_time`` becomes epoch milliseconds rounded down.  ``concat_ws``
    skips nulls, so every field is coalesced first to keep seven fields.
    """
    ms = floor_div(F.unix_micros(F.col("event_time")), 1000).cast("string")
    fields = [ms] + [F.col(c) for c in ("referrer", "action", "prev_page", "visitor", "page", "product")]
    line = F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields])
    return events.select(*[F.col(c) for c in keep], line.alias("line"))
