"""Tests for incrementally updated tables and the jobs built on them."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from newstide.jobs.archives import consolidate_archive
from newstide.jobs.counts import rebuild_counts
from newstide.jobs.refresh import read_published_lists, refresh_lists
from newstide.jobs.upsert import latest_records_table, upsert_records
from newstide.operators.counting import add_counts
from newstide.schema import DAILY_COUNTS_SCHEMA, RECORD_FIELDS
from newstide.sinks import tables
from newstide.sinks.tables import PartitionedTable
from newstide.sources.tables import TABLE_SCHEMAS
from tests.support import (
    make_df,
    names,
    record,
    make_records_df,
    collect_sorted_rows,
    utc,
)

ONE, TWO, THREE = (date(2020, 1, day) for day in (1, 2, 3))


def get_file_mtimes(root, partition_dir):
    return {
        path: path.stat().st_mtime_ns for path in Path(root).rglob(f"{partition_dir}/*")
    }


@pytest.fixture
def merge(spark, tmp_path):
    def merge_batch(batch_id, *rows):
        table = PartitionedTable(spark, str(tmp_path), DAILY_COUNTS_SCHEMA)
        changes_df = make_df(spark, rows, DAILY_COUNTS_SCHEMA)
        table.merge(
            batch_id,
            changes_df,
            lambda counts_df: add_counts(counts_df).where(col("count") != 0),
        )
        return collect_sorted_rows(table.read())

    return merge_batch


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(merge, tmp_path):
    assert merge("nothing") == []
    merge("first", (ONE, "a", 1), (TWO, "a", 1))
    mtimes_before = get_file_mtimes(tmp_path, f"date={ONE}")
    expected = [(ONE, "a", 1), (TWO, "a", 3), (TWO, "b", 1)]
    assert merge("a/b: c", (TWO, "a", 2), (TWO, "b", 1)) == expected
    assert merge("a/b: c", (TWO, "a", 2), (TWO, "b", 1)) == expected
    assert merge("first", (ONE, "a", 1), (TWO, "a", 1)) == expected
    assert mtimes_before and get_file_mtimes(tmp_path, f"date={ONE}") == mtimes_before


def test_partition_can_be_emptied_and_repopulated(merge):
    merge("1", (ONE, "a", 1), (TWO, "a", 1))
    merge("2", (ONE, "a", 1))
    assert merge("3", (ONE, "a", -2)) == [(TWO, "a", 1)]
    assert merge("4", (ONE, "b", 1)) == [(ONE, "b", 1), (TWO, "a", 1)]


@pytest.mark.parametrize(
    "moment", ["before writing", "between delete and rename", "after writing"]
)
def test_interrupted_merge_is_not_visible_to_readers(
    spark, merge, tmp_path, monkeypatch, moment
):
    original_write = tables.write_partitioned

    def failing_write(*args, **kwargs):
        if moment != "before writing":
            original_write(*args, **kwargs)
        if moment == "between delete and rename":
            shutil.rmtree(tmp_path / "slot=1" / f"date={ONE}")
        raise InterruptedError

    merge("1", (ONE, "a", 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "write_partitioned", failing_write)
        merge("2", (ONE, "a", 10), (TWO, "a", 10))
    assert collect_sorted_rows(
        PartitionedTable(spark, str(tmp_path), DAILY_COUNTS_SCHEMA).read()
    ) == [(ONE, "a", 1)]
    assert merge("3", (THREE, "a", 1)) == [(ONE, "a", 1), (THREE, "a", 1)]
    expected = [(ONE, "a", 11), (TWO, "a", 10), (THREE, "a", 1)]
    assert merge("2", (ONE, "a", 10), (TWO, "a", 10)) == expected


def test_table_with_missing_commit_file_is_not_treated_as_empty(merge, tmp_path):
    merge("1", (ONE, "a", 1))
    merge("2", (ONE, "a", 1))
    (tmp_path / "_current.json").rename(tmp_path / "_current.json.draft")
    with pytest.raises(FileNotFoundError, match="from its draft"):
        merge("3", (ONE, "a", 1))


def test_merge_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), DAILY_COUNTS_SCHEMA)
    with pytest.raises(PySparkException, match="outside of the partitions"):
        table.merge(
            "1",
            make_df(spark, [(TWO, "a", 1)], DAILY_COUNTS_SCHEMA),
            add_counts,
            [str(ONE)],
        )
    assert not table.has_applied("1")


def test_refresh_republishes_only_affected_dates(spark, tmp_path):
    output_dir = str(tmp_path)
    initial_rows = [
        record("20200101000000", names("A")),
        record("20200102000000", names("A", "B")),
    ]
    late_rows = [record("20200102000000", names("B")), record("20200101000000", None)]
    refresh_lists(make_records_df(spark, initial_rows), output_dir, "first", length=1)
    mtimes_before = get_file_mtimes(tmp_path / "lists", f"day={ONE}")
    for _ in range(2):
        assert refresh_lists(
            make_records_df(spark, late_rows), output_dir, "late", length=1
        ) == [str(TWO)]
        assert collect_sorted_rows(read_published_lists(spark, output_dir)) == [
            (ONE, 1, "A", 1),
            (TWO, 1, "B", 2),
        ]
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "lists", f"day={ONE}") == mtimes_before
    )


@pytest.mark.parametrize("order", [("old", "new", "new"), ("new", "old", "new")])
def test_upsert_keeps_entire_latest_record_regardless_of_batch_order(
    spark, tmp_path, order
):
    batches = {
        "old": [
            record("2", "Old", record_id="x", themes="T"),
            record("1", "Lost", record_id=""),
        ],
        "new": [
            record("1", None, record_id="x", extras="E", arrived_at=utc("2020-02-01"))
        ]
        * 2,
    }
    for batch_id in order:
        upsert_records(
            make_records_df(spark, batches[batch_id]), str(tmp_path), batch_id
        )
    latest_df = latest_records_table(spark, str(tmp_path)).read()
    assert set(RECORD_FIELDS) <= set(latest_df.columns)
    actual_df = latest_df.select(
        "date_text", "all_names", "themes", "extras", "deliveries"
    )
    assert collect_sorted_rows(actual_df) == [("1", None, None, "E", 3)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("all_names")
    ) == [("Lost",)]


def test_rebuild_overwrites_existing_counts(spark, tmp_path):
    rebuild_counts(
        make_records_df(spark, [record("20200101000000", "Gone")]), str(tmp_path)
    )
    rows = [record("20200102000000", "A,1;A,2;;B"), record("20200102000000", "A")]
    rebuilt_df = rebuild_counts(make_records_df(spark, rows), str(tmp_path))
    assert collect_sorted_rows(rebuilt_df) == [(TWO, "A", 3, 2), (TWO, "B", 1, 1)]


def test_invalid_archive_lines_are_quarantined_with_run_id(spark, tmp_path):
    # Synthetic lines; the first three are intentionally malformed.
    lines = ['{"date":', '{"result":[]}', '{"date":"2020-01-01"}']
    lines.append('{"date":"2020-01-01","results":[{"topic":"A","count":2}]}')
    rows = [(run_id, utc("2020-01-01"), line) for run_id, line in enumerate(lines)]
    history_df = consolidate_archive(
        make_df(spark, rows, TABLE_SCHEMAS["archive_lines"]), str(tmp_path)
    )
    assert collect_sorted_rows(history_df) == [(ONE, 1, "A", 2, 3)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "run_id", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (0, "not_a_json_object"),
        (1, "bad_date"),
        (2, "no_list"),
    ]
