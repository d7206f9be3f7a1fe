"""Expressions that validate and split raw log lines.

A log line holds seven tab-separated fields: event time in epoch
milliseconds, referrer, action, previous page, visitor, page and product.
Trailing tabs do not count as fields (the JVM's ``String.split`` drops
trailing empty strings), so a line with an empty product has six fields and
is refused, while a good line followed by extra tabs is accepted.  The time
must be an optional sign followed by ASCII digits that fit a BIGINT;
everything else is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.functions.numeric import trunc_div

# Names of the seven fields of a log line, in line order.
LOG_FIELDS = ("ms", "referrer", "action", "prevPage", "visitor", "page", "product")
FIELD_COUNT = len(LOG_FIELDS)
MS_PER_HOUR = 3_600_000

# Reasons a line is refused.
REASON_FIELD_COUNT = "field_count"
REASON_BAD_TIME = "bad_time"

# Whole-string anchors: ``$`` would also match before a final newline.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def trim_tabs(line: Column) -> Column:
    """The line without trailing tabs (most lines have none, so test first)."""
    return F.when(line.endswith("\t"), F.rtrim(line, F.lit("\t"))).otherwise(line)


def split_fields(trimmed: Column) -> Column:
    """Tab fields of a tab-trimmed line (an empty line gives one empty field)."""
    return F.split(trimmed, "\t", -1)


def epoch_ms(field: Column) -> Column:
    """The time field as BIGINT, or null unless it is a signed integer that fits."""
    return F.when(field.rlike(_SIGNED_DIGITS), field.try_cast("bigint"))


def hour_bucket(ms: Column) -> Column:
    """Epoch ms truncated toward zero to the start of its hour."""
    return trunc_div(ms, MS_PER_HOUR) * F.lit(MS_PER_HOUR).cast("bigint")


def rejection_reason(n_fields: Column, ms: Column) -> Column:
    """``field_count``, ``bad_time`` or null for a valid line."""
    return (
        F.when(n_fields != FIELD_COUNT, F.lit(REASON_FIELD_COUNT))
        .when(ms.isNull(), F.lit(REASON_BAD_TIME))
    )


def strip_final_newline(text: Column) -> Column:
    """Remove one final newline if present, as a message body carries its line end."""
    return F.regexp_replace(text, r"\n\z", "")
