"""Test feed repair against a pure Python reference implementation."""

import json
from datetime import date

import pytest

from newstide.jobs.archives import repair_feeds
from newstide.operators.feeds import repaired_feeds
from newstide.plans.timelines import feed_repair_job
from newstide.sources.tables import read_table
from tests.odd_archive import write_edge_case_archive
from tests.support import make_df, collect_sorted_rows


def is_valid_iso_date(value):
    try:
        return date.fromisoformat(value).isoformat() == value
    except (TypeError, ValueError):
        return False


def repair_entry(entry):
    field_types = {"topic": str, "count": int}
    fields = entry if isinstance(entry, dict) else {}
    valid_fields = {
        key: fields[key]
        for key in field_types
        if type(fields.get(key)) is field_types[key]
    }
    return {"topic": ""} | valid_fields


def by_count(entries):
    sorted_entries = iter(
        sorted((e for e in entries if "count" in e), key=lambda entry: -entry["count"])
    )
    return [next(sorted_entries) if "count" in entry else entry for entry in entries]


def compute_expected_feed(body):
    try:
        feed = json.loads(body)
    except ValueError:
        return None
    if not isinstance(feed, list) or not all(isinstance(item, dict) for item in feed):
        return None
    entries_by_day = {}
    for item in feed:
        day = item.get("data") if item.get("date") is None else item["date"]
        entry_lists = [
            item[name]
            for name in ("result", "results")
            if isinstance(item.get(name), list)
        ]
        if is_valid_iso_date(day):
            entries_by_day[day] = by_count(
                [
                    repair_entry(entry)
                    for entry in (entry_lists[0] if entry_lists else [])
                ]
            )
    return [
        {"data": day, "result": entries_by_day[day]} for day in sorted(entries_by_day)
    ]


@pytest.mark.parametrize("tables", ["sample", "damaged"])
def test_repair_matches_reference_and_is_idempotent(spark, archive, tmp_path, tables):
    table_dir = archive if tables == "sample" else write_edge_case_archive(tmp_path)
    stored_feeds = collect_sorted_rows(
        read_table(spark, table_dir, "archive_feeds").select("feed_id", "body")
    )
    expected = [
        (feed_id, compute_expected_feed(body)) for feed_id, body in stored_feeds
    ]
    repaired_df = feed_repair_job(spark, table_dir)
    assert [
        (feed_id, json.loads(body))
        for feed_id, body in collect_sorted_rows(repaired_df)
    ] == [(feed_id, days) for feed_id, days in expected if days is not None]
    assert collect_sorted_rows(repaired_feeds(repaired_df)) == [
        (*feed, []) for feed in collect_sorted_rows(repaired_df)
    ]


def test_repair_keeps_all_entries_and_quarantines_rejects(spark, tmp_path):
    # Synthetic feed bodies; the second is deliberately truncated.
    entries = [{"topic": "No count"}] + [
        {"topic": f"T{n}", "count": n} for n in range(12)
    ]
    undated_item = '{"result":["s"],"note":"é"}'
    superseded_item = '{"date":"2020-01-01","result":[]}'
    body = f"[{undated_item},{superseded_item},{json.dumps({'data': '2020-01-01', 'results': entries})}]"
    feeds_df = make_df(spark, [(1, body), (2, "[{")], "feed_id bigint, body string")
    ((feed_id, repaired_body),) = collect_sorted_rows(
        repair_feeds(feeds_df, str(tmp_path), day_field="date")
    )
    expected = [{"date": "2020-01-01", "result": entries[:1] + entries[:0:-1]}]
    assert (feed_id, json.loads(repaired_body)) == (1, expected)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/set_aside")) == [
        (1, 1, "bad_day", undated_item),
        (1, 2, "repeated_day", superseded_item),
        (2, None, "unreadable", "[{"),
    ]
