"""Declared schemas.  Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Lines of landed log files, one row per line.
WEBLOG_LINES = _struct(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("value", StringType()),
    ("arrived_at", TimestampType()),
)

# Broker records as a stream source delivers them.
KAFKA_RECORDS = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Structured activity events that producers publish as log lines.
PAGE_EVENTS = _struct(
    ("event_id", LongType()),
    ("event_time", TimestampType()),
    ("referrer", StringType()),
    ("action", StringType()),
    ("prev_page", StringType()),
    ("visitor", StringType()),
    ("page", StringType()),
    ("product", StringType()),
)

# Generic event feed, mapped onto log fields by an adapter.
EVENTS = _struct(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("value", DoubleType()),
    ("props", StringType()),
)

# Free-text documents; each line of text is one message for word counts.
DOCUMENTS = _struct(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)

TABLE_SCHEMAS = {
    "weblog_lines": WEBLOG_LINES,
    "kafka_records": KAFKA_RECORDS,
    "page_events": PAGE_EVENTS,
    "events": EVENTS,
    "documents": DOCUMENTS,
}

# A parsed activity row.
ACTIVITY = _struct(
    ("timestamp_hour", LongType()),
    ("referrer", StringType()),
    ("action", StringType()),
    ("prevPage", StringType()),
    ("visitor", StringType()),
    ("page", StringType()),
    ("product", StringType()),
    ("inputProps", MapType(StringType(), StringType())),
)

# The hourly action report.
ACTIVITY_BY_PRODUCT = _struct(
    ("product", StringType()),
    ("timestamp_hour", LongType()),
    ("purchase_count", LongType()),
    ("add_to_cart_count", LongType()),
    ("page_view_count", LongType()),
)

# The hourly visitor report.
VISITORS_BY_PRODUCT = _struct(
    ("product", StringType()),
    ("timestamp_hour", LongType()),
    ("unique_visitors", LongType()),
)
