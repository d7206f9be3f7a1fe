"""Running totals by the wall clock: a key that stays idle leaves the state store.

Each key's totals live in the state store with a timer, which every update moves
on.  When it runs out the totals are removed, and the change log gets a last row
for the key, marked ``expired``.  Later rows start the key from zero.  Timers are
part of the checkpoint, so those that ran out while the job was down go off when
it starts again.

``expiry`` answers the same question by arrival times, for any past moment and
with the same result in every run; this job keeps only what is live.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from clickpulse.functions import metrics as M
from clickpulse.operators import logs as L
from clickpulse.streaming import changelog as CL
from clickpulse.streaming import state_partitions

KEY = M.KEY_COLUMNS
COUNTS = M.COUNT_COLUMNS
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNT_TYPES = ", ".join(f"{c} bigint" for c in COUNTS)
CHANGES = f"product string, timestamp_hour bigint, {_COUNT_TYPES}, expired boolean"


class IdleTotals(StatefulProcessor):
    """Adds counts to their key's totals, and drops the totals ``timeout_ms`` after the last addition."""

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", _COUNT_TYPES + ", due_ms bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = [0] * len(COUNTS)
        if self.totals.exists():
            *held, due_ms = self.totals.get()
            self.handle.deleteTimer(due_ms)
        for part in rows:
            held = [old + int(part[name].sum()) for old, name in zip(held, COUNTS, strict=True)]
        due_ms = timerValues.getCurrentProcessingTimeInMs() + self.timeout_ms
        self.handle.registerTimer(due_ms)
        self.totals.update((*held, due_ms))
        yield self._change(key, held, False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        *held, _ = self.totals.get()
        self.totals.clear()
        yield self._change(key, held, True)

    def close(self) -> None:
        pass

    @staticmethod
    def _change(key, held: list[int], expired: bool) -> pd.DataFrame:
        return pd.DataFrame([(*key, *held, expired)], columns=[*KEY, *COUNTS, "expired"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key of a batch, so that a busy key sends few rows to its task."""
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by([*KEY]).aggregate([(c, "sum") for c in COUNTS])
        yield from sums.select([*KEY, *(f"{c}_sum" for c in COUNTS)]).rename_columns([*KEY, *COUNTS]).to_batches()


def start_evicting_totals(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint_dir: str,
    log_dir: str,
    timeout_seconds: float = 34,
    view: str | None = "LiveActivityByProduct",
    trigger_seconds: float = 10,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep the totals of keys with rows in the last ``timeout_seconds``, and publish them as ``view``.

    The session must keep state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    activity = L.parse_lines(lines, fields=("action", "product"))
    marks = [(F.col("action") == action).cast("long").alias(name) for action, name in M.ACTION_COUNTS]
    counts = activity.select(*KEY, *marks).mapInArrow(_summed, f"product string, timestamp_hour bigint, {_COUNT_TYPES}")
    changes = counts.groupBy(*KEY).transformWithStateInPandas(
        IdleTotals(int(timeout_seconds * 1000)), CHANGES, outputMode="Update", timeMode="ProcessingTime"
    )

    defined = []

    def handle(changed: DataFrame, batch_id: int) -> None:
        CL.write_batch(changed, log_dir, batch_id)
        if view and not defined:
            CL.define_latest_view(spark, view, log_dir, KEY, changed.columns, "NOT expired")
            defined.append(view)

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    with state_partitions(spark, partitions):
        return writer.trigger(processingTime=f"{int(trigger_seconds * 1000)} milliseconds").foreachBatch(handle).start()


def live_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    """Totals of the keys that haven't expired."""
    latest = CL.latest_per_key(CL.read_log(spark, log_dir, CHANGES + ", batch_id long"), KEY)
    return latest.where("NOT expired").select(*KEY, *COUNTS)
