"""Clickstream analytics on Spark.

Parses web-activity log lines (from landing folders, broker records or a
structured event feed) and reports purchases, cart adds, page views, views
per purchase and distinct visitors per product and time bucket, in batch and
as checkpointed running totals with idle expiry; also counts words in
message streams.

Layout:
    functions/   column expressions (parsing, calendar, counts, words, sketches)
    sources/     readers and writers: Parquet tables, landing folders, broker
    operators/   DataFrame -> DataFrame building blocks
    plans/       end-to-end jobs over a folder of tables
    streaming/   Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
