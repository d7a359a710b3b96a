"""Tests for the streaming jobs with late, out-of-order and replayed micro-batches."""

import os
import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from newstide.plans import streams
from newstide.sinks import tables
from newstide.sources.streams import watch_files, watch_records
from newstide.streaming.alerts import TopicAlerts
from newstide.streaming.counts import GracePeriodCounts, CorrectedCounts, DailyCounts
from newstide.streaming.episodes import TopicEpisodes
from newstide.streaming.top_lists import DailyTopLists, SlidingTopLists
from tests.odd_archive import make_edge_case_records
from tests.support import (
    assert_matches_sql,
    line,
    names,
    record,
    make_records_df,
    collect_sorted_rows,
    count_rows_scanned,
    utc,
    write_archive,
    write_record_file,
)

ONE, TWO = date(2020, 1, 1), date(2020, 1, 2)


def feed(spark, job, *batches):
    """Apply each batch twice and return the job's sorted output rows.

    This simulates the replay that occurs when a stream fails before checkpointing its progress.
    """
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            job.apply_batch(
                make_records_df(spark, rows).select(*job.columns), str(batch_id)
            )
    return collect_sorted_rows(job.read(spark))


def inject_failure_after_write(patch, write_number):
    """Patch table writes to raise InterruptedError after write `write_number` (1-based)."""
    original_write = tables.write_partitioned
    completed_writes = []

    def failing_write(*args, **kwargs):
        completed_writes.append(original_write(*args, **kwargs))
        if len(completed_writes) == write_number:
            raise InterruptedError("stopped by the test")

    patch.setattr(tables, "write_partitioned", failing_write)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (DailyCounts, streams.TIMED_COUNTS_SQL),
        (CorrectedCounts, streams.CORRECTED_COUNTS_SQL),
        (SlidingTopLists, streams.SLIDING_TOP_SQL),
        (TopicEpisodes, streams.EPISODES_SQL),
    ],
    ids=["counts", "corrected", "sliding", "episodes"],
)
def test_out_of_order_records_match_reference_sql(spark, tmp_path, kind, sql):
    rows = make_edge_case_records(200, seed=7)
    job = kind(str(tmp_path / "out"))
    random.Random(0).shuffle(rows)
    for batch_id in range(4):
        job.apply_batch(
            make_records_df(spark, rows[batch_id::4]).select(*job.columns),
            str(batch_id),
        )
    assert_matches_sql(
        job.read(spark), sql, write_archive(tmp_path / "all", news_records=rows)
    )


def test_failed_batch_resumes_without_loss_or_double_counting(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "in")
    job = DailyCounts(str(tmp_path / "out"))
    for hour in ("12", "03", "20"):
        rows = [record(f"20200101{hour}0000", names("A"))]
        make_records_df(spark, rows).coalesce(1).write.parquet(input_dir, mode="append")
    with (
        monkeypatch.context() as patch,
        pytest.raises(StreamingQueryException, match="by the test"),
    ):
        inject_failure_after_write(patch, 2)
        job.start(watch_records(spark, input_dir, files_per_batch=1)).awaitTermination()
    job.start(watch_records(spark, input_dir, files_per_batch=1)).awaitTermination()
    assert collect_sorted_rows(job.read(spark)) == [
        (ONE, "A", 3, utc("2020-01-01 03"), utc("2020-01-01 20"))
    ]


def test_late_file_with_old_mtime_updates_top_list(spark, tmp_path):
    input_dir = tmp_path / "in"
    job = DailyTopLists(str(tmp_path / "out"), length=1)

    def process_available_files():
        job.start(watch_files(spark, str(input_dir))).awaitTermination()
        return collect_sorted_rows(job.read(spark))

    write_record_file(input_dir, "2", [line("20200101000000", names("A", "B"))])
    assert process_available_files() == [(ONE, 1, "A", 1)]
    write_record_file(input_dir, "1", [line("20200101000000", names("B"))])
    os.utime(input_dir / "1.gkg.csv", (10**9, 10**9))
    assert process_available_files() == [(ONE, 1, "B", 2)]


def test_running_stream_publishes_as_files_arrive(spark, tmp_path):
    input_dir = tmp_path / "in"
    job = DailyTopLists(str(tmp_path / "out"))
    input_dir.mkdir()
    query = job.start(watch_files(spark, str(input_dir)), interval="200 milliseconds")
    try:
        for file_number in (1, 2):
            write_record_file(tmp_path, "next", [line("20200101000000", names("A"))])
            (tmp_path / "next.gkg.csv").rename(input_dir / f"{file_number}.gkg.csv")
            # Wait twice: the first call may return on a listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(job.read(spark)) == [(ONE, 1, "A", file_number)]
    finally:
        query.stop()


FIRST_VERSION = record("20200101000000", names("A"), record_id="x")
CORRECTION = record(
    "20200102000000", names("B"), record_id="x", arrived_at=utc("2020-01-05")
)


def test_correction_retracts_old_version_and_ignores_its_redelivery(spark, tmp_path):
    job = CorrectedCounts(str(tmp_path))
    assert feed(spark, job, [FIRST_VERSION], [CORRECTION], [FIRST_VERSION]) == [
        (TWO, "B", 1)
    ]


@pytest.mark.parametrize("write", [1, 2])
def test_correction_recovers_from_failure_after_either_table_write(
    spark, tmp_path, monkeypatch, write
):
    job = CorrectedCounts(str(tmp_path))
    original_df, correction_df = (
        make_records_df(spark, [row]).select(*job.columns)
        for row in (FIRST_VERSION, CORRECTION)
    )
    job.apply_batch(original_df, "0")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_write(patch, write)
        job.apply_batch(correction_df, "1")
    job.apply_batch(correction_df, "1")
    assert collect_sorted_rows(job.read(spark)) == [(TWO, "B", 1)]


def test_record_arriving_exactly_at_grace_period_end_is_late(spark, tmp_path):
    job = GracePeriodCounts(str(tmp_path))
    late_row = record(
        "20200101000000", names("A", "B"), arrived_at=utc("2020-01-04"), extras="whole"
    )
    on_time_row = record(
        "20200101000000", names("A"), arrived_at=utc("2020-01-03 23:59:59")
    )
    assert feed(spark, job, [late_row], [on_time_row]) == [
        (ONE, "A", 1, 1),
        (ONE, "B", 0, 1),
    ]
    assert collect_sorted_rows(job.on_time_counts(spark).read()) == [(ONE, "A", 1)]
    assert collect_sorted_rows(job.late_records(spark)) == collect_sorted_rows(
        make_records_df(spark, [late_row])
    )


def test_grace_period_counts_scan_source_once_and_materialized_batch_twice(
    spark, tmp_path
):
    input_dir = str(tmp_path / "in")
    job = GracePeriodCounts(str(tmp_path / "out"))
    rows = [record("20200101000000", names(f"A{n}", f"B{n}")) for n in range(100)]
    make_records_df(spark, rows).write.parquet(input_dir)
    query = job.start(watch_records(spark, input_dir))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)
    assert count_rows_scanned(spark, str(query.runId)) == 3 * len(rows)


def test_grace_period_counts_handle_invalid_and_duplicate_records(spark, tmp_path):
    # Synthetic records: duplicates, missing names, invalid event times and a missing arrival time.
    on_time_rows = [record("20200102000000", "A,1;A,2;;B", record_id="x")] * 2
    late_rows = [
        record("20200101000000", all_names, arrived_at=utc("2020-02-01"))
        for all_names in ("A", None)
    ]
    excluded_rows = [
        record("20200102000000", None),
        record("20200103000000", "A", arrived_at=None),
        record("20200230000000", "A", arrived_at=utc("2020-06-01")),
        record(None, "A"),
    ]
    job = GracePeriodCounts(str(tmp_path))
    counts = feed(spark, job, [], on_time_rows + late_rows * 2 + excluded_rows)
    assert counts == [(ONE, "A", 0, 2), (TWO, "A", 2, 0), (TWO, "B", 2, 0)]
    assert collect_sorted_rows(job.late_records(spark)) == collect_sorted_rows(
        make_records_df(spark, late_rows * 2)
    )
    assert job.on_time_counts(spark).partitions() == [str(TWO)]


def test_late_record_updates_windows_starting_on_previous_day(spark, tmp_path):
    job = SlidingTopLists(str(tmp_path), slide_hours=12)
    initial_rows = [record("20200101180000", "A"), record("20200103000000", "A")]
    top_lists = feed(spark, job, initial_rows, [record("20200102000000", "A")])
    counts_by_window = {f"{start:%d %H}": count for start, _, _, count in top_lists}
    assert counts_by_window == {
        "01 00": 1,
        "01 12": 2,
        "02 00": 1,
        "02 12": 1,
        "03 00": 1,
    }


def test_window_duration_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="slides"):
        SlidingTopLists("unused", window_hours=24, slide_hours=7)


def test_late_record_merges_into_multi_day_episode(spark, tmp_path):
    episode_timestamps = [
        f"202001{day:02}{hour:02}0000"
        for day in (2, 3, 4, 5)
        for hour in (0, 6, 12, 18)
    ]
    initial_rows = [
        record(timestamp, "A")
        for timestamp in ("20200101055959", "20200101120000", *episode_timestamps)
    ]
    episodes = feed(
        spark,
        TopicEpisodes(str(tmp_path), min_count=1),
        initial_rows,
        [record("20200101180000", "A")],
    )
    assert episodes == [
        ("A", utc("2020-01-01 05:59:59"), utc("2020-01-01 05:59:59"), 1),
        ("A", utc("2020-01-01 12"), utc("2020-01-05 18"), 18),
    ]


def test_alert_is_logged_once_by_batch_that_reaches_threshold(spark, tmp_path):
    def make_records_arriving_at(*hours):
        return [
            record("20200101000000", "A", arrived_at=utc(f"2020-01-09 0{h}"))
            for h in hours
        ]

    job = TopicAlerts(str(tmp_path), thresholds=(2, 4, 5, 9))
    assert feed(
        spark,
        job,
        make_records_arriving_at(1, 2),
        [],
        make_records_arriving_at(2, 3, 3, 4),
    ) == [
        (ONE, "A", 2, utc("2020-01-09 02")),
        (ONE, "A", 4, utc("2020-01-09 03")),
        (ONE, "A", 5, utc("2020-01-09 03")),
    ]
    alerts_df = spark.read.parquet(job.path("alerts")).select("batch", "threshold")
    assert collect_sorted_rows(alerts_df) == [(0, 2), (2, 4), (2, 5)]
