"""Command line: run a report over a folder of tables, the batch job, or a streaming job.

    python -m clickpulse list
    python -m clickpulse report hourly_activity_by_product --tables /data/tables --output /out/hourly
    python -m clickpulse batch-job --landing /data/landing --output /out/reports
    python -m clickpulse stream totals --landing /data/landing --checkpoint /chk/totals --output /out/totals
    python -m clickpulse word-count host1:9092,host2:9092 chat-messages --checkpoint /chk/words --output /out/words

Run it with ``spark-submit`` (or a plain ``python`` for local mode); the
session comes from the launcher's configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickpulse.plans import events_reports, kafka_jobs, publish, replay, sketch_reports, weblog_reports

REPORT_MODULES = (weblog_reports, events_reports, kafka_jobs, publish, replay, sketch_reports)
STREAM_JOBS = ("ingest", "totals", "batch-counts", "visitors", "exact-visitors", "expiry", "main", "watermark")


def _reports() -> dict:
    found = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                params = list(getattr(fn, "__code__").co_varnames[: fn.__code__.co_argcount])
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m clickpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    report = sub.add_parser("report", help="run one report over a folder of tables")
    report.add_argument("name")
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    report.add_argument("--output", help="write the result here as Parquet instead of printing it")
    report.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    batch = sub.add_parser("batch-job", help="the batch reports over a landing folder of text files")
    batch.add_argument("--landing", required=True)
    batch.add_argument("--output", help="append the action report here, partitioned by report date")
    batch.add_argument("--preview", type=int, default=20)
    stream = sub.add_parser("stream", help="start a streaming job over a landing folder")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--output", required=True, help="log or activity folder")
    stream.add_argument("--trigger-seconds", type=int, default=10)
    stream.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    stream.add_argument("--timeout-seconds", type=int, default=7200, help="idle timeout of the expiry and main jobs")
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    stream.add_argument("--partitions", type=int, default=None, help="state partitions, fixed on the first start")
    words = sub.add_parser("word-count", help="count the words of broker messages per micro-batch")
    words.add_argument("brokers", help="comma-separated host:port list")
    words.add_argument("topics", help="comma-separated topic names")
    words.add_argument("--checkpoint", required=True)
    words.add_argument("--output", required=True, help="log folder of the counts")
    words.add_argument("--trigger-seconds", type=int, default=2)
    return parser


def _start_word_count(spark: SparkSession, args):
    from clickpulse.sources.kafka import read_kafka
    from clickpulse.streaming.words import start_word_count

    records = read_kafka(spark, args.brokers, args.topics)
    return start_word_count(
        spark, records, args.checkpoint, args.output, args.topics, args.trigger_seconds, trigger_seconds=args.trigger_seconds
    )


def _start_stream(spark: SparkSession, args):
    from clickpulse.streaming import expiry, main_job, totals, watermark
    from clickpulse.streaming.sources import landing_stream

    lines = landing_stream(spark, args.landing, args.max_files, numbered=args.job == "ingest")
    common = dict(trigger_seconds=args.trigger_seconds, available_now=args.available_now)
    if args.job == "ingest":
        return totals.start_ingest(lines.drop("slot"), args.checkpoint, args.output, **common)
    common["partitions"] = args.partitions
    if args.job == "totals":
        return totals.start_running_totals(spark, lines, args.checkpoint, args.output, **common)
    if args.job == "batch-counts":
        return totals.start_batch_counts(spark, lines, args.checkpoint, args.output, **common)
    if args.job in ("visitors", "exact-visitors"):
        exact = args.job == "exact-visitors"
        return totals.start_running_visitors(spark, lines, args.checkpoint, args.output, exact=exact, **common)
    if args.job == "expiry":
        return expiry.start_expiring_totals(spark, lines, args.checkpoint, args.output, args.timeout_seconds, **common)
    if args.job == "main":
        return main_job.start_main_job(spark, lines, args.checkpoint, args.output, args.timeout_seconds, **common)
    return watermark.start_watermarked_hourly(spark, lines, args.checkpoint, args.output, **common)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(_reports().items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    spark = SparkSession.builder.appName(f"clickpulse-{args.command}").getOrCreate()
    if args.command == "report":
        reports = _reports()
        if args.name not in reports:
            print(f"unknown report {args.name!r}; see 'list'", file=sys.stderr)
            return 2
        result = reports[args.name](spark, args.tables)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0
    if args.command == "batch-job":
        weblog_reports.batch_report_job(spark, args.landing, output_dir=args.output, preview_rows=args.preview)
        return 0
    query = _start_word_count(spark, args) if args.command == "word-count" else _start_stream(spark, args)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
