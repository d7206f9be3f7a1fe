"""Structured Streaming jobs with checkpointed state.

Every job reads a stream (landing files or broker records), applies the
same parsing and aggregation expressions as the batch jobs, and writes
through a checkpointed sink so that a stopped job resumes where it left
off without losing or double counting input.
"""

from contextlib import contextmanager


@contextmanager
def state_partitions(spark, partitions: int | None):
    """Start a query with ``partitions`` state-store partitions.

    A streaming query fixes its shuffle and state partition count when it
    first starts (the checkpoint records it), and adaptive execution does not
    apply to streams, so the count is chosen here for the state's expected
    size rather than inherited from batch settings.  The session setting is
    restored as soon as the query has started.
    """
    if partitions is None:
        yield
        return
    with _setting(spark, "spark.sql.shuffle.partitions", partitions):
        yield


def listing_tasks(spark):
    """Start a query whose batches look up their files in as many tasks as run at once, instead of one for each file."""
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)


@contextmanager
def _setting(spark, key: str, value: int):
    """Change a session setting until a query has started, which keeps the settings that it starts with."""
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(value)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
