import os

from clickpulse.__main__ import _parser, _reports, main
from tests.conftest import data_dir


def test_lists_reports(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "hourly_activity_by_product:" in out and "stream_under_exposed:" in out
    assert len(_reports()) >= 50


def test_report_writes_parquet(spark, scratch_dir):
    target = os.path.join(scratch_dir, "out")
    assert main(["report", "hourly_under_exposed", "--tables", data_dir("sf0.001"), "--output", target]) == 0
    assert "under_exposed" in spark.read.parquet(target).columns


def test_stream_command_runs_to_completion(spark, scratch_dir):
    from tests.builders import arrival, landing_folder, line

    # Made-up landed lines.
    folder = landing_folder({"p/0": (arrival(0), [line(1), line(2, "purchase")]), "p/1": (arrival(1), [line(3)])})
    out = os.path.join(scratch_dir, "log")
    args = ["stream", "totals", "--landing", folder, "--checkpoint", os.path.join(scratch_dir, "ck"),
            "--output", out, "--available-now", "--max-files", "1", "--partitions", "4"]
    assert main(args) == 0
    from clickpulse.streaming.totals import current_table

    row = current_table(spark, out).first()
    assert (row.purchase_count, row.page_view_count) == (1, 2)


def test_word_count_command_takes_brokers_and_topics():
    args = _parser().parse_args(["word-count", "one:9092,two:9092", "chat,news", "--checkpoint", "ck", "--output", "log"])
    assert (args.brokers, args.topics, args.trigger_seconds) == ("one:9092,two:9092", "chat,news", 2)
