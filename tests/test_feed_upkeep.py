"""Test the operational feed reports against hand-computed results."""

from datetime import date

import pytest

from newstide.operators.curation import find_boilerplate_names
from newstide.operators.deliveries import (
    compute_completeness,
    compute_delivery_volumes,
    compute_list_convergence,
)
from newstide.operators.quality import count_name_list_defects
from newstide.operators.records import with_date
from newstide.plans.curation import alias_suggestions
from newstide.plans.rankings import corrected_top_topics
from newstide.plans.streams import stream_corrected_counts
from tests.support import (
    make_df,
    record,
    make_records_df,
    collect_sorted_rows,
    utc,
    write_archive,
)

DAY = date(2020, 1, 1)


def test_top_list_converges_after_late_records_arrive(spark):
    on_time_rows = [record("20200101000000", "A;B"), record("20200101000000", "A")]
    late_rows = [record("20200101000000", "B;C", arrived_at=utc("2020-01-02 06"))] * 3
    dated_df = with_date(make_records_df(spark, on_time_rows + late_rows))
    assert collect_sorted_rows(compute_completeness(dated_df, [6, 7])) == [
        (DAY, 6, 5, 2, 0.4),
        (DAY, 7, 5, 5, 1.0),
    ]
    assert collect_sorted_rows(compute_list_convergence(dated_df, [6, 7], k=2)) == [
        (DAY, 6, 2, 1, 0),
        (DAY, 7, 2, 2, 2),
    ]


def test_delivery_volumes_are_classified_against_trailing_baseline(spark):
    line_counts = {
        "20200101000000": 10,
        "20200102000000": 2,
        "20200104000000": 25,
        "notes": 1,
    }
    rows = [
        (f"{stem}.gkg.csv",)
        for stem, count in line_counts.items()
        for _ in range(count)
    ]
    lines_df = make_df(spark, rows, "file_name string")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            compute_delivery_volumes(lines_df, period_hours=24)
        )
    ] == [
        (10, None, "normal"),
        (2, 10.0, "thin"),
        (0, 6.0, "missing"),
        (25, 6.0, "flood"),
    ]
    with pytest.raises(ValueError, match="whole number"):
        compute_delivery_volumes(lines_df, period_hours=5)


def test_typical_volume_after_outage_is_classified_as_normal(spark):
    rows = [(f"202001{day:02}000000.gkg.csv",) for day in (1, 9, 10, 11)] * 100
    actual = collect_sorted_rows(
        compute_delivery_volumes(
            make_df(spark, rows, "file_name string"), period_hours=24
        )
    )
    assert [row[3] for row in actual] == ["normal"] + ["missing"] * 7 + ["normal"] * 3
    assert [row[2] for row in actual[-3:]] == [None, 100.0, 100.0]


def test_popular_and_short_lived_names_are_not_boilerplate(spark):
    def make_articles(outlet, day, all_names, count):
        return [
            record(f"202001{day:02}000000", all_names, source_common_name=outlet)
        ] * count

    rows = make_articles("big.example", 1, "Famous", 5) + make_articles(
        "big.example", 1, None, 95
    )
    rows += make_articles("small.example", 1, "Famous;Sign In;Village Fair", 12)
    for day in (8, 15):
        rows += make_articles("small.example", day, "Famous;Sign In", 2)
    boilerplate_df = find_boilerplate_names(
        make_records_df(spark, rows), make_df(spark, [], "topic string")
    )
    assert collect_sorted_rows(boilerplate_df) == [
        ("Sign In", "small.example", 16, 1.0, 0.0, False)
    ]


def test_corrected_top_topics_match_streaming_corrected_counts(spark, tmp_path):
    rows = [
        record("20200101000000", "A;B", record_id=record_id)
        for record_id in ("1", "1", "2", None, "")
    ]
    rows.append(
        record("20200101000000", "A;C", record_id="2", arrived_at=utc("2020-02-01"))
    )
    table_dir = write_archive(tmp_path, news_records=rows)
    expected = [(DAY, "A", 2), (DAY, "B", 1), (DAY, "C", 1)]
    assert (
        collect_sorted_rows(corrected_top_topics(spark, table_dir).drop("rank"))
        == expected
    )
    assert collect_sorted_rows(stream_corrected_counts(spark, table_dir)) == expected


def test_only_outlet_specific_names_are_boilerplate(spark):
    rows = [record(None, "Sign In;Share;Storm", source_common_name="A.example")] * 10
    rows += [record(None, "Storm", source_common_name="b.example")] * 10
    stop_topics_df = make_df(spark, [("Share",), ("Share",), (None,)], "topic string")
    assert collect_sorted_rows(
        find_boilerplate_names(make_records_df(spark, rows), stop_topics_df)
    ) == [
        ("Share", "a.example", 10, 1.0, 0.0, True),
        ("Sign In", "a.example", 10, 1.0, 0.0, False),
    ]


def test_suggests_only_variants_without_existing_alias(spark, tmp_path):
    table_dir = write_archive(
        tmp_path,
        news_records=[
            record(None, "Long Pier;LONG PIER;long  pier"),
            record(None, "Long Pier"),
        ],
        topic_aliases=[("LONG PIER", "Pier"), ("Pier", "Long Pier")],
    )
    assert collect_sorted_rows(alias_suggestions(spark, table_dir)) == [
        ("long  pier", "Long Pier", 1, 2)
    ]


def test_counts_name_list_defects_per_item(spark):
    rows = [
        record("20200101000000", all_names)
        for all_names in ("A,1;A,2;,3;B,4x;", "", None)
    ]
    defects_df = count_name_list_defects(with_date(make_records_df(spark, rows)))
    assert collect_sorted_rows(defects_df) == [(DAY, 3, 2, 5, 2, 1, 2, 5)]
