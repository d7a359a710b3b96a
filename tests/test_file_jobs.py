"""Tests for the jobs that read record files, asserting on their output files."""

import json
from datetime import date
from pathlib import Path

import pytest

from newstide.jobs.backfill import run_backfill
from newstide.jobs.daily_top import run_top_levels, run_top_mentions, run_top_topics
from newstide.jobs.ingest import read_quarantined_lines, run_ingest
from newstide.jobs.publish import publish_feed, run_timeline
from newstide.plans.record_files import quoted_record_scan, quoted_top_mentions_job
from newstide.sources.results import read_feed
from newstide.sources.streams import watch_files
from newstide.streaming.top_lists import DailyTopLists
from tests.support import (
    line,
    names,
    record,
    make_records_df,
    collect_sorted_rows,
    measure_rows_scanned,
    write_archive,
    write_record_file,
)

# Synthetic lines covering each kind of malformed input that the jobs handle differently.
LINES = [
    line("20150218230000", "North Bay,10;Long Pier,20;North Bay,30", record_id="1"),
    line("20150218230000", "North Bay,5;", record_id="2"),
    line("20150218230000", "", record_id="3"),
    line("2015021", "Short Date,5", record_id="4"),
    line("20150219000000", "Cut Off,1", width=20, record_id="5"),
    line(
        "20150219000000", 'Quote "x" Mid,5', quotations='"never closed', record_id="6"
    ),
    line("20150219000000", ",;,7;Ok,1;;", record_id="7", source_collection="web"),
    line("20159999000000", "No Such Day,1", width=29, record_id="8"),
]


@pytest.fixture
def root(tmp_path):
    write_record_file(tmp_path / "in", "20150218230000", LINES)
    return str(tmp_path / "in")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def read_json_lines(directory):
    contents = (path.read_text("utf-8") for path in Path(directory).glob("*.json"))
    return [json.loads(text) for text in "".join(contents).splitlines()]


def read_ranked_lists(directory, field="result"):
    return {
        row["date"]: [(entry["topic"], entry["count"]) for entry in row[field]]
        for row in read_json_lines(directory)
    }


def test_top_mentions_counts_duplicate_and_empty_topics_and_keeps_ties(
    spark, root, output
):
    run_top_mentions(spark, root, "*", output, length=2)
    assert read_ranked_lists(output) == {
        None: [("No Such Day", 1), ("Short Date", 1)],
        "2015-02-18": [("North Bay", 3), ("", 1), ("Long Pier", 1)],
        "2015-02-19": [("", 4), ("Ok", 1), ('Quote "x" Mid', 1)],
    }


def test_top_mentions_does_not_overwrite_existing_output(spark, root, output):
    Path(output).mkdir()
    Path(output, "earlier.txt").write_text("kept")
    with pytest.raises(FileExistsError, match="already exists"):
        run_top_mentions(spark, root, "*", output)
    assert [path.read_text() for path in Path(output).iterdir()] == ["kept"]


def test_top_levels_counts_articles_by_unvalidated_date_and_overwrites_output(
    spark, root, output
):
    Path(output).mkdir()
    Path(output, "earlier.json").write_text('{"date":"old","results":[]}\n')
    run_top_levels(spark, root, "*", "local", local_output=output)
    assert read_ranked_lists(output, "results") == {
        "2015-02-18": [("North Bay", 2), ("Long Pier", 1)],
        "2015-02-19": [("Ok", 1)],
        "2015-99-99": [("No Such Day", 1)],
    }


def test_top_levels_writes_only_to_selected_destination(spark, root, tmp_path):
    local_dir = tmp_path / "local"
    remote_dir = tmp_path / "remote"
    run_top_levels(spark, root, "*", "remote", str(local_dir), remote_dir.as_uri())
    assert remote_dir.exists() and not local_dir.exists()
    with pytest.raises(ValueError, match="no output folder"):
        run_top_levels(spark, root, "*", "remote")


def test_top_topics_drops_invalid_timestamps_and_supports_encoded_output(
    spark, root, output
):
    run_top_topics(spark, root, "*", output, length=1)
    assert read_ranked_lists(output) == {
        "2015-02-18": [("North Bay", 2)],
        "2015-02-19": [("Ok", 1)],
    }
    run_top_topics(spark, root, "*", output, encoded=True)
    encoded_by_date = {row["date"]: row["result"] for row in read_json_lines(output)}
    assert encoded_by_date["2015-02-19"][1] == r'{"topic":"Quote \"x\" Mid","count":1}'


def test_quoted_scan_loses_name_list_after_unclosed_quote(spark, tmp_path):
    closed_quote_line = line(
        "20150219000000", "Kept,1", quotations='"a\tb"', record_id="9"
    )
    line_rows = [
        (line_number, "f", text)
        for line_number, text in enumerate([*LINES, closed_quote_line])
    ]
    table_dir = write_archive(tmp_path, record_lines=line_rows)
    rows_by_id = {
        row.record_id: row for row in quoted_record_scan(spark, table_dir).collect()
    }
    assert len(rows_by_id) == 9 and len(rows_by_id["1"]) == 27
    assert (rows_by_id["6"].date, rows_by_id["6"].all_names) == (
        date(2015, 2, 19),
        None,
    )
    assert (rows_by_id["9"].quotations, rows_by_id["9"].all_names) == ("a\tb", "Kept,1")
    assert (rows_by_id["7"].source_collection, rows_by_id["7"].all_names) == (
        None,
        ",;,7;Ok,1;;",
    )
    lists_by_date = dict(collect_sorted_rows(quoted_top_mentions_job(spark, table_dir)))
    assert lists_by_date[date(2015, 2, 19)] == [("", 4), ("Kept", 1), ("Ok", 1)]


def test_ingest_accepts_or_quarantines_every_line_and_is_idempotent(
    spark, root, output
):
    write_record_file(Path(root), "20150219000000", ["", LINES[0]])
    for _ in range(2):
        records_df = run_ingest(spark, root, "*", output)
        assert sorted(row.record_id for row in records_df.collect()) == [
            "1",
            "1",
            "2",
            "3",
            "6",
        ]
        assert collect_sorted_rows(
            read_quarantined_lines(spark, output).drop("file_name")
        ) == [
            ("", "too_few_fields"),
            (LINES[3], "bad_time"),
            (LINES[4], "too_few_fields"),
            (LINES[6], "bad_source_collection"),
            (LINES[7], "too_many_fields"),
        ]
    date_partitions = {path.name for path in Path(output, "records").glob("*/date=*")}
    assert date_partitions == {"date=2015-02-18", "date=2015-02-19"}


def test_ingest_overwrites_only_rows_from_selected_files(spark, tmp_path, output):
    def ingest(selector):
        return collect_sorted_rows(
            run_ingest(spark, str(root), selector, output).select("all_names")
        )

    root = tmp_path / "in"
    write_record_file(root, "20200131000000", [line("20200130000000", "Old"), "bad"])
    write_record_file(root, "20200201000000", [line("20200130000000", "Late"), "worse"])
    assert ingest("202001*") == [("Old",)]
    assert ingest("202002*") == [("Late",), ("Old",)]
    write_record_file(root, "20200131000000", [line("20200131000000", "New")])
    assert ingest("202001*") == [("Late",), ("New",)]
    assert collect_sorted_rows(
        read_quarantined_lines(spark, output).select("line_text")
    ) == [("worse",)]


def test_ingest_finds_partitions_without_extra_scan(spark, tmp_path, output):
    # Synthetic lines, 10% of them deliberately malformed.
    lines = [line("20200101000000", "A")] * 900 + ["bad"] * 100
    write_record_file(tmp_path / "in", "20200101000000", lines)
    rows_scanned = measure_rows_scanned(
        spark, lambda: run_ingest(spark, str(tmp_path / "in"), "*", output)
    )
    # One scan of the raw text, plus one for each of the two output tables.
    assert rows_scanned // len(lines) == 3


def test_ingest_handles_all_valid_all_invalid_and_empty_input(spark, tmp_path, output):
    def ingest(selector):
        records_df = run_ingest(spark, str(root), selector, output).select(
            "date", "all_names"
        )
        return collect_sorted_rows(records_df), collect_sorted_rows(
            read_quarantined_lines(spark, output).select("reason")
        )

    # Synthetic lines: duplicates, missing names, min/max dates, a blank line, a missing timestamp.
    root = tmp_path / "in"
    write_record_file(
        root, "odd", [line("00010101000000", None)] * 2 + [line("99991231235959", "A")]
    )
    accepted_rows = [(date.min, None), (date.min, None), (date.max, "A")]
    assert ingest("absent") == ([], [])
    assert ingest("odd") == (accepted_rows, [])
    assert ingest("absent") == (accepted_rows, [])
    write_record_file(root, "odd", ["", line(None, "A")])
    assert ingest("odd") == ([], [("bad_time",), ("too_few_fields",)])
    write_record_file(root, "odd", [])
    assert ingest("odd") == ([], [])


def test_batch_and_streaming_jobs_count_very_wide_lines(spark, tmp_path, output):
    root = tmp_path / "in"
    write_record_file(root, "1", [line("20200101000000", "Wide,1", width=21_000)])
    run_top_mentions(spark, str(root), "*", output)
    assert read_ranked_lists(output) == {"2020-01-01": [("Wide", 1)]}
    job = DailyTopLists(str(tmp_path / "stream"))
    job.start(watch_files(spark, str(root))).awaitTermination()
    assert collect_sorted_rows(job.read(spark)) == [(date(2020, 1, 1), 1, "Wide", 1)]


@pytest.mark.parametrize(("any_line_end", "topic"), [(False, "Last\r"), (True, "Last")])
@pytest.mark.parametrize("job", [run_top_mentions, run_top_topics])
def test_carriage_return_ends_line_only_when_enabled(
    spark, tmp_path, output, job, any_line_end, topic
):
    write_record_file(
        tmp_path / "in", "1", [line("20200101000000", "Last\r", width=24)]
    )
    job(spark, str(tmp_path / "in"), "*", output, any_line_end=any_line_end)
    assert read_ranked_lists(output) == {"2020-01-01": [(topic, 1)]}


def test_backfill_reprocesses_completed_month_when_file_is_added(
    spark, tmp_path, output
):
    root = tmp_path / "in"
    for file_name in ("20200101000000", "20200201000000"):
        write_record_file(root, file_name, [line("20200101000000", "A")])
    assert run_backfill(spark, str(root), output) == ["202001", "202002"]
    write_record_file(root, "20200115000000", [line("20200101000000", "A")])
    assert run_backfill(spark, str(root), output) == ["202001"]
    assert read_ranked_lists(f"{output}/lists") == {"2020-01-01": [("A", 3)]}


def test_backfill_skips_completed_months_and_ignores_uncommitted_output(
    spark, tmp_path, output
):
    root = tmp_path / "in"
    write_record_file(root, "20200131000000", [line("20200131000000", names("A", "B"))])
    write_record_file(root, "20200201000000", [line("20200131000000", names("B"))])
    assert run_backfill(spark, str(root), output, max_months=1) == ["202001"]
    assert not Path(output, "lists").exists()

    write_record_file(
        root, "20200131000000", [line("20200131000000", names("Never read"))]
    )
    completed_df = spark.read.parquet(f"{output}/counts/batch=202001")
    completed_df.write.parquet(f"{output}/counts/batch=202002")
    assert run_backfill(spark, str(root), output) == ["202002"]
    assert run_backfill(spark, str(root), output) == []
    assert read_ranked_lists(f"{output}/lists") == {"2020-01-31": [("B", 2), ("A", 1)]}


def test_publish_feed_writes_single_file_and_overwrites_on_rerun(spark, output):
    topic = ' Café "\\" \U0001d11e'
    rows = [record(f"2020010{day}000000", names(topic)) for day in (3, 1)]
    path = publish_feed(make_records_df(spark, rows), output, day_field="data")
    entries = [{"topic": topic, "count": 1}]
    assert json.loads(Path(path).read_text("utf-8")) == [
        {"data": "2020-01-01", "result": entries},
        {"data": "2020-01-03", "result": entries},
    ]
    assert collect_sorted_rows(read_feed(spark, path, "data"))[1] == (
        2,
        date(2020, 1, 3),
        [(topic, 1)],
    )

    publish_feed(make_records_df(spark, [record("20200101000000", None)]), output)
    assert json.loads(Path(path).read_text()) == []
    assert [entry.name for entry in Path(output).iterdir()] == ["output.json"]


def test_timeline_fills_date_gaps_and_keeps_intermediate_outputs(spark, root, output):
    write_record_file(
        Path(root), "20150221000000", [line("20150221000000", names("Z"))]
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(run_timeline(spark, root, "*", output, length=2))
    ] == [
        ("18 Feb 2015", "North Bay", "Long Pier"),
        ("19 Feb 2015", "Ok", 'Quote "x" Mid'),
        ("20 Feb 2015", "", ""),
        ("21 Feb 2015", "Z", ""),
    ]
    feed = json.loads(Path(output, "feed", "output.json").read_text())
    assert feed == sorted(
        read_json_lines(f"{output}/results"), key=lambda row: row["date"]
    )
