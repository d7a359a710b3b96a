"""Edge-case tests for the reports, using hand-computed expected values instead of reference SQL."""

import json
from datetime import date

import pytest

from newstide.plans import (
    breakdowns,
    networks,
    profiles,
    rankings,
    timelines,
    trends,
    upkeep,
)
from tests.support import record, collect_sorted_rows, utc, write_archive

# A Sunday, the following Monday, and the Thursday after New Year, with no records in between.
SUN = date(2019, 12, 29)
MON = date(2019, 12, 30)
THU = date(2020, 1, 2)


def january_date(day):
    return date(2020, 1, day)


def make_record_on(day, all_names, **fields):
    return record(f"{day:%Y%m%d}120000", all_names, **fields)


@pytest.fixture(scope="module")
def new_year(spark, tmp_path_factory):
    """Write an archive that spans a year boundary.

    Topic counts are A=2, B=1 on Sunday; B=2, C=2 on Monday; and A=1 on Thursday.
    Monday also has one record without names.
    """
    rows = [
        make_record_on(SUN, "A;B;A"),
        make_record_on(SUN, "A"),
        make_record_on(MON, "B;C"),
        make_record_on(MON, "C;B"),
        make_record_on(MON, None),
    ]
    return write_archive(
        tmp_path_factory.mktemp("new_year"),
        news_records=[*rows, make_record_on(THU, "A")],
    )


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, rows, table="news_records"):
        return collect_sorted_rows(
            query(spark, write_archive(tmp_path, **{table: rows}))
        )

    return run_report


YEAR_BOUNDARY_CASES = {
    trends.top_ten_movement: [
        (MON, "A", SUN, None, 1, "out"),
        (MON, "B", SUN, 1, 2, "up"),
        (MON, "C", SUN, 2, None, "new"),
        (THU, "A", MON, 1, None, "new"),
        (THU, "B", MON, None, 1, "out"),
        (THU, "C", MON, None, 2, "out"),
    ],
    trends.top_ten_streaks: [
        ("A", SUN, SUN, 1, 1, 2),
        ("A", THU, THU, 1, 1, 1),
        ("B", SUN, MON, 2, 1, 3),
        ("C", MON, MON, 1, 2, 2),
    ],
    trends.rising_topics: [
        (MON, "down", 1, "A", 0, 2, -2),
        (MON, "up", 1, "C", 2, 0, 2),
        (MON, "up", 2, "B", 2, 1, 1),
    ],
    trends.distinctive_daily_topics: [
        (SUN, 1, "A", 2, 3, 4 / 3),
        (SUN, 2, "B", 1, 3, 1 / 3),
        (MON, 1, "C", 2, 2, 2.0),
        (MON, 2, "B", 2, 3, 4 / 3),
        (THU, 1, "A", 1, 3, 1 / 3),
    ],
    trends.topic_lifetimes: [
        ("A", SUN, THU, 2, 3, SUN, 2, 3),
        ("B", SUN, MON, 2, 3, MON, 2, 0),
        ("C", MON, MON, 1, 2, MON, 2, 0),
    ],
    trends.daily_attention_summary: [
        (SUN, 2, 2, 2, 1, 1.0, 1.8),
        (MON, 3, 2, 1, 0, 1.0, 2.0),
        (THU, 1, 1, 0, 1, 1.0, 1.0),
    ],
    rankings.daily_full_ranking: [
        (SUN, "A", 2, 1, 1, 1, True),
        (SUN, "B", 1, 2, 2, 2, True),
        (MON, "B", 2, 1, 1, 1, True),
        (MON, "C", 2, 1, 1, 2, False),
        (THU, "A", 1, 1, 1, 1, True),
    ],
}


@pytest.mark.parametrize("query", YEAR_BOUNDARY_CASES, ids=lambda query: query.__name__)
def test_trends_across_days_without_records(spark, new_year, query):
    assert collect_sorted_rows(query(spark, new_year)) == YEAR_BOUNDARY_CASES[query]


def test_series_has_zero_count_and_null_share_on_days_without_records(spark, new_year):
    series = collect_sorted_rows(
        trends.top_topic_series(spark, new_year).where("topic = 'A'")
    )
    expected = [
        (2, 1.0, 2.0),
        (0, 0.0, 1.0),
        (0, None, 2 / 3),
        (0, None, 0.5),
        (1, 1.0, 0.6),
    ]
    assert [row[2:] for row in series] == expected


def test_week_is_not_split_at_year_boundary(spark, new_year):
    assert collect_sorted_rows(
        rankings.period_top_topics(spark, new_year).where("rank = 1").drop("rank")
    ) == [
        ("all", SUN, "A", 3),
        ("month", date(2019, 12, 1), "B", 3),
        ("month", january_date(1), "A", 1),
        ("week", date(2019, 12, 23), "A", 2),
        ("week", MON, "B", 2),
        ("year", date(2019, 1, 1), "B", 3),
        ("year", january_date(1), "A", 1),
    ]


def test_rolling_week_covers_exactly_seven_days(report):
    actual = report(
        rankings.rolling_week_top_topics,
        [make_record_on(january_date(1), "A"), make_record_on(january_date(8), "B")],
    )
    assert actual == [(january_date(day), 1, "A", 1) for day in range(1, 8)] + [
        (january_date(8), 1, "B", 1)
    ]


def test_burst_requires_five_articles_and_three_times_expected_count(report):
    before_baseline = [make_record_on(january_date(1), "A;C")]
    baseline = [
        make_record_on(january_date(2), "A;B"),
        make_record_on(january_date(3), None),
        make_record_on(january_date(3), ""),
    ]
    burst = [make_record_on(january_date(16), "A;B;C;D")] * 4 + [
        make_record_on(january_date(16), "A;B;C"),
        make_record_on(january_date(16), "A"),
    ]
    actual = report(trends.topic_bursts, before_baseline + baseline + burst)
    assert actual == [(january_date(16), "A", 6, 2.0), (january_date(16), "C", 5, 0.0)]


def test_frequent_topic_sets_require_min_support_of_five(report):
    rows = [record(None, "C;B;A")] * 5 + [record(None, "A;D")] * 4 + [record(None, "D")]
    actual = report(networks.frequent_topic_sets, [*rows, record(None, ";")])
    assert ["".join(row[0]) for row in actual] == ["AB", "ABC", "AC", "BC"]
    assert [row[3] for row in actual] == pytest.approx([1 / 0.9, 2 / 0.9, 1 / 0.9, 2])


def test_outlet_reports_ignore_case_and_exclude_unnamed_outlets(report):
    outlet_topics = [
        ("X", "A"),
        ("x", "A"),
        ("x", "A;B"),
        ("x", None),
        ("y", "B"),
        ("", "A"),
        (None, "A"),
    ]
    rows = [
        make_record_on(THU, all_names, source_common_name=outlet)
        for outlet, all_names in outlet_topics
    ]
    top_by_outlets = report(breakdowns.daily_top_by_outlets, rows)
    assert top_by_outlets == [(THU, 1, "B", 2, 2), (THU, 2, "A", 1, 3)]
    assert report(breakdowns.outlet_top_topics, rows) == [
        ("x", january_date(1), 1, "A", 3, 0.75),
        ("x", january_date(1), 2, "B", 1, 0.25),
        ("y", january_date(1), 1, "B", 1, 1.0),
    ]


def test_topic_spread_requires_five_outlets_and_first_day_excludes_24_hour_boundary(
    report,
):
    rows = [
        make_record_on(january_date(1), "A;B", source_common_name=outlet)
        for outlet in "dcba"
    ]
    actual = report(
        breakdowns.topic_spread,
        [*rows, make_record_on(january_date(2), "A", source_common_name="e")],
    )
    assert actual == [("A", 5, "a", utc("2020-01-01 12"), 86_400, 4)]


def test_similar_outlets_require_three_shared_topics(report):
    topics_by_outlet = {"x": "A;B;C;D", "y": "A;B;C", "z": "C;D"}
    rows = [
        record(None, all_names, source_common_name=outlet)
        for outlet, all_names in topics_by_outlet.items()
    ]
    assert report(breakdowns.similar_outlets, rows) == [
        ("x", 1, "y", 3),
        ("y", 1, "x", 3),
    ]


def test_record_is_counted_once_per_country_and_entity_type(report):
    rows = [
        make_record_on(
            THU,
            "A",
            locations="1#P#xa;1#Q#XA#r;1#R",
            v2_persons="N,1;N,2",
            v2_themes="N,3;",
        )
    ]
    assert report(breakdowns.country_top_topics, rows) == [("XA", MON, 1, "A", 1)]
    expected = [("person", THU, 1, "N", 1), ("theme", THU, 1, "N", 1)]
    assert report(breakdowns.daily_top_entities, rows) == expected


def test_topic_tone_ignores_non_decimal_values(report):
    rows = [make_record_on(THU, "A", v2_tone=tone) for tone in ("-3.0,1", "0")]
    rows.append(make_record_on(THU, "A;B", v2_tone="NaN"))
    expected = [(THU, 1, "A", 3, 2, 1, -1.5), (THU, 2, "B", 1, 0, 0, None)]
    assert report(breakdowns.top_topic_tone, rows) == expected


def test_top_articles_use_max_mention_count_per_url(report):
    articles = [
        ("d", "A;A"),
        ("d", "A"),
        ("c", "A"),
        ("b", "A"),
        ("a", "A"),
        ("", "A;A;A"),
    ]
    rows = [
        make_record_on(THU, all_names, document_identifier=url)
        for url, all_names in articles
    ]
    actual = report(breakdowns.top_topic_articles, rows)
    assert [row[2:] for row in actual] == [(1, "d", 2), (2, "a", 1), (3, "b", 1)]


def test_content_scores_use_last_valid_value_per_code(report):
    gcam_values = [
        "wc:0,a:1,a:-2.5,a:x,b:1:2,:3,wc:300",
        "wc:200, a:4,c:1.",
        "wc:5,wc:0,a:9",
        "a:9",
    ]
    actual = report(
        profiles.daily_content_scores,
        [make_record_on(THU, None, gcam=gcam) for gcam in gcam_values],
    )
    assert actual == [(THU, " a", 1, 4.0, 8.0), (THU, "a", 1, -2.5, -5.0)]


def test_field_profile_distinguishes_long_values_with_common_prefix(report):
    prefix = "é" * 100
    values = [
        prefix + "c",
        prefix + "c",
        prefix + "b",
        prefix + "b",
        prefix + "a",
        "ü",
        "ü",
        "",
        None,
        None,
    ]
    actual = report(
        profiles.record_field_profile, [record(None, None, extras=v) for v in values]
    )
    stats_by_field = {row[1]: row[2:] for row in actual}
    assert stats_by_field["extras"] == (10, 3, 4, 1009, 201, prefix + "b", 2)
    assert stats_by_field["gcam"] == (10, 10, 0, 0, 0, None, 0) and len(actual) == 27


def test_stored_feed_parsing_matches_web_page(report):
    # Synthetic feed with a duplicate key, a duplicate date and a non-string topic.
    body = """[
        {"date": "2020-01-01", "result": [{"topic": "Replaced"}]},
        {"note": 1, "note": 2, "data": "2020-01-01",
         "result": [{"topic": "X", "topic": "A", "count": 1}, {"topic": {"x": 1}, "count": 2}]},
        {"date": "2020-02-30"}, {"date": "2019-01-01", "date": "2020-01-16", "result": []}
    ]"""

    def run_feed_report(query):
        return [
            row[1:]
            for row in report(query, [(1, utc("2020-01-01"), body)], "archive_feeds")
        ]

    assert run_feed_report(timelines.feed_entries) == [
        (january_date(1), 1, "A", 1),
        (january_date(1), 2, None, 2),
    ]
    assert run_feed_report(timelines.feed_validation) == [
        (True, 4, 1, 1, 1, 1, 1, january_date(1), january_date(16))
    ]
    timeline = run_feed_report(timelines.feed_timeline_job)
    assert len(timeline) == 16 and timeline[0] == (
        january_date(1),
        " 1 Jan 2020",
        "A",
        *[""] * 9,
    )
    later_ticks = [(january_date(day), 2, "") for day in range(3, 16, 2)]
    assert run_feed_report(timelines.feed_axis_ticks) == [
        (january_date(1), 2, "A"),
        *later_ticks,
    ]
    views = run_feed_report(timelines.feed_zoom_views)
    assert views[0] == (2, 1, january_date(1), 1, ["A", *[""] * 9])
    assert [day.day for zoom, pane, day, *_ in views if (zoom, pane) == (4, 2)] == [
        5,
        6,
        7,
        8,
    ]


def test_consolidation_keeps_latest_line_despite_duplicate_json_key(report):
    older_line = json.dumps(
        {"date": "2020-01-01", "result": [{"topic": "Old", "count": 9}]}
    )
    entries = [
        {"topic": {"x": 1}, "count": 2},
        json.dumps({"topic": "New"}),
        {"topic": ["a"]},
    ]
    newer_line = (
        f'{{"note":1,"note":2,"date":"2020-01-01","results":{json.dumps(entries)}}}'
    )
    lines = [(2, utc("2020-01-02"), older_line), (1, utc("2020-01-03"), newer_line)]
    actual = report(upkeep.archive_consolidation, lines, "archive_lines")
    assert [row[1:] for row in actual] == [
        (1, None, 2, 1),
        (2, "New", None, 1),
        (3, None, None, 1),
    ]
