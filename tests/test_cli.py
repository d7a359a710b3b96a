import json
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from newstide import cli
from newstide.jobs.counts import merged_counts_table
from newstide.jobs.refresh import read_published_lists
from newstide.sources.results import read_results
from newstide.streaming.alerts import TopicAlerts
from tests.support import (
    line,
    names,
    record,
    make_records_df,
    collect_sorted_rows,
    utc,
    write_archive,
    write_record_file,
)

DAY = date(2020, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands {files}, {tables} and {out} to directories and returns the {out} path."""
    write_record_file(
        tmp_path / "files", "20200101000000", [line("20200101000000", names("B", "A"))]
    )
    write_archive(
        tmp_path / "tables", news_records=[record("20200101000000", names("A"))]
    )
    dirs = {name: str(tmp_path / name) for name in ("files", "tables", "out")}

    def run_command(command):
        args = [arg.format(**dirs) for arg in command.split()]
        cli.run(spark, cli.build_parser().parse_args(args))
        return dirs["out"]

    return run_command


def test_runs_job_on_raw_files(spark, run):
    out = run(
        "top-topics --input-root {files} --selector 2020* --output {out} --length 1"
    )
    assert collect_sorted_rows(read_results(spark, out)) == [(DAY, [("A", 1)])]


def test_runs_job_on_table(spark, run):
    out = run(
        "merge-counts --input {tables}/news_records.parquet --output {out} --batch january"
    )
    assert [
        row[:4] for row in collect_sorted_rows(merged_counts_table(spark, out).read())
    ] == [(DAY, "A", 1, 1)]


def test_ingested_table_and_raw_files_produce_same_feed(run):
    out = run("ingest --input-root {files} --selector * --output {out}/table")
    run("publish-feed --input {out}/table --output {out}/typed")
    run("publish-feed --input {files} --raw * --output {out}/raw")
    typed_feed, raw_feed = (
        Path(out, name, "output.json").read_text() for name in ("typed", "raw")
    )
    assert typed_feed == raw_feed and len(json.loads(typed_feed)) == 1


def test_missing_input_column_leaves_live_feed_unchanged(spark, run):
    out = run("publish-page --input {tables}/news_records.parquet --output {out}")
    live_feed = Path(out, "feed", "output.json").read_text()
    assert json.loads(live_feed) == [
        {"data": "2020-01-01", "result": [{"topic": "A", "count": 1}]}
    ]
    spark.sql("SELECT 'A' AS all_names").write.parquet(f"{out}/timeless")
    with pytest.raises(AnalysisException, match="date_text"):
        run("publish-page --input {out}/timeless --output {out}")
    assert Path(out, "feed", "output.json").read_text() == live_feed


def test_timeline_publishes_page_feed_and_supports_zoom(spark, run):
    out = run(
        "timeline --input-root {files} --selector * --output {out} --day-field data"
    )
    assert (
        json.loads(Path(out, "feed", "output.json").read_text())[0]["data"]
        == "2020-01-01"
    )
    range_args = "--first 2019-12-29T06:00 --last 2020-01-20"
    run("zoom --feed {out}/feed/output.json --output {out}/view " + range_args)
    view_rows = collect_sorted_rows(
        spark.read.json(f"{out}/view").selectExpr("date", "step_days", "topics[1]")
    )
    assert view_rows[:3] == [
        ("2019-12-31", 2, ""),
        ("2020-01-01", 2, "B"),
        ("2020-01-03", 2, ""),
    ]
    assert len(view_rows) == 11


def test_watch_streams_raw_files(spark, run):
    out = run("watch top-lists --raw --input-root {files} --output {out}")
    assert collect_sorted_rows(read_published_lists(spark, out)) == [
        (DAY, 1, "A", 1),
        (DAY, 2, "B", 1),
    ]


def test_raw_records_use_file_mtime_as_arrival_time(spark, run, tmp_path):
    arrived_at = utc("2020-01-01 06:15")
    os.utime(tmp_path / "files" / "20200101000000.gkg.csv", (0, arrived_at.timestamp()))
    out = run(
        "watch alerts --raw --input-root {files} --output {out}/alerts --set thresholds=1"
    )
    assert collect_sorted_rows(TopicAlerts(f"{out}/alerts").read(spark))[0] == (
        DAY,
        "A",
        1,
        arrived_at,
    )
    run(
        "merge-counts --input {files} --raw 202001* --output {out}/counts --batch january"
    )
    assert collect_sorted_rows(merged_counts_table(spark, f"{out}/counts").read())[
        1
    ] == (DAY, "B", 1, 1, arrived_at)


def test_runs_named_query(spark, run):
    out = run("query topic_counts_sorted --tables {tables} --output {out}")
    assert collect_sorted_rows(spark.read.parquet(out)) == [(1, DAY, "A", 1)]


def test_set_overrides_query_parameters(spark, run):
    zoom_command = "query timeline_zoom_window --tables {tables} --output {out} --set"
    out = run(
        f"{zoom_command} first_day=2019-12-29 --set last_day=2020-01-02 --set step_days=3"
    )
    top_topics_df = (
        spark.read.parquet(out).where("position = 1").select("date", "topic")
    )
    assert collect_sorted_rows(top_topics_df) == [(date(2019, 12, 29), ""), (DAY, "A")]
    with pytest.raises(SystemExit, match="first_day, last_day, step_days"):
        run(f"{zoom_command} step=3")
    with pytest.raises(SystemExit, match="bad value for step_days"):
        run(f"{zoom_command} step_days=often")


def test_set_overrides_stream_parameters(spark, run, tmp_path):
    make_records_df(spark, [record("20200101000000", "A")] * 2).write.parquet(
        f"{tmp_path}/tables/in"
    )
    out = run(
        "watch alerts --input-root {tables}/in --output {out} --set thresholds=2,3"
    )
    assert [row[:3] for row in collect_sorted_rows(TopicAlerts(out).read(spark))] == [
        (DAY, "A", 2)
    ]


def test_lists_queries(capsys):
    cli.main(["queries"])
    summaries = dict(
        text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()
    )
    assert summaries["top_ten_streaks"].startswith("How long topics stay")
    assert "daily_counts" not in summaries


def test_describes_query(capsys):
    cli.main(["queries", "sampled_top_topics"])
    description = capsys.readouterr().out
    assert (
        "Columns: month, rank" in description
        and "--set fraction (default 0.1)" in description
    )


def test_reports_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["top-mentions", "--selector", "*"])
    assert "--input-root, --output" in capsys.readouterr().err
