"""Small hand-built inputs for tests.

All log lines, visitors and products here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from clickpulse.schemas import KAFKA_RECORDS, WEBLOG_LINES

BASE = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def line(ms, action="page_view", visitor="V1", product="P1", referrer="Google", page="Page-1", prev=""):
    return "\t".join([str(ms), referrer, action, prev, visitor, page, product])


def arrival(slot: int, interval: int = 10) -> dt.datetime:
    return BASE + dt.timedelta(seconds=slot * interval)


def lines_table(spark, files: dict[str, tuple[dt.datetime, list[str]]]) -> str:
    """Write a ``weblog_lines`` table from ``{file_name: (arrived_at, [lines])}``; return its folder."""
    rows = [
        (name, i + 1, value, arrived)
        for name, (arrived, values) in files.items()
        for i, value in enumerate(values)
    ]
    folder = tempfile.mkdtemp(prefix="clickpulse-table-")
    spark.createDataFrame(rows, WEBLOG_LINES).write.parquet(os.path.join(folder, "weblog_lines.parquet"))
    return folder


def landing_folder(files: dict[str, tuple[dt.datetime, list[str]]], folder: str | None = None) -> str:
    """Write real landing files whose modification time is their arrival time."""
    folder = folder or tempfile.mkdtemp(prefix="clickpulse-landing-")
    for name, (arrived, values) in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(v + "\n" for v in values))
        stamp = arrived.timestamp()
        os.utime(path, (stamp, stamp))
    return folder


def records_table(spark, rows: list[tuple]) -> str:
    """Write a ``kafka_records`` table; return its folder."""
    folder = tempfile.mkdtemp(prefix="clickpulse-records-")
    spark.createDataFrame(rows, KAFKA_RECORDS).write.parquet(os.path.join(folder, "kafka_records.parquet"))
    return folder
