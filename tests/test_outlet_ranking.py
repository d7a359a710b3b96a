"""Tests for ranking by outlet count: candidate pruning must save work without changing results."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from newstide.operators.outlets import get_top_topics_by_outlet_count
from newstide.storage.workspace import BROADCAST_LIMIT_SETTING, materialize
from tests.support import make_df, collect_sorted_rows, measure_rows_shuffled

ARTICLES_SCHEMA = "date date, source_common_name string, all_names string"
ONE, TWO = date(2020, 1, 1), date(2020, 1, 2)


@pytest.fixture
def tight_spark(spark):
    """Return a session whose broadcast limit fits a few hundred topics but not many daily lists."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(16 * 1024))
    return session


def history(num_days):
    return [TWO + timedelta(offset) for offset in range(1, num_days + 1)]


def topics(prefix, num_topics):
    return ";".join(f"{prefix}{n:03}" for n in range(num_topics))


def brute_force_top_topics(articles, k):
    outlets_by_day = defaultdict(lambda: defaultdict(list))
    for day, outlet, names in articles:
        if outlet and names:
            for topic in set(names.split(";")) - {""}:
                outlets_by_day[day][topic].append(outlet.lower())
    ranked_rows = set()
    for day, outlets_by_topic in outlets_by_day.items():
        sort_keys = sorted(
            (-len(set(outlets)), -len(outlets), topic)
            for topic, outlets in outlets_by_topic.items()
        )
        for rank, (neg_outlet_count, neg_article_count, topic) in enumerate(
            sort_keys[:k], 1
        ):
            ranked_rows.add((day, rank, topic, -neg_outlet_count, -neg_article_count))
    return ranked_rows


def test_rare_topics_are_not_shuffled_once_per_outlet(spark):
    rare_rows = [(ONE, outlet, topics("Rare", 1000)) for outlet in "abc"]
    widespread_rows = [(ONE, outlet, "Wide") for outlet in "abcd"]
    single_file_df = materialize(
        make_df(spark, rare_rows + widespread_rows, ARTICLES_SCHEMA).coalesce(1)
    )
    actual = []
    rows_shuffled = measure_rows_shuffled(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(get_top_topics_by_outlet_count(single_file_df, 1))
        ),
    )
    assert actual == [(ONE, 1, "Wide", 4, 4)]
    assert 1000 <= rows_shuffled < 2000


def test_rare_topics_are_pruned_over_long_date_range(tight_spark):
    days, actual = history(60), []
    rare_rows = [(day, outlet, topics("Rare", 300)) for day in days for outlet in "abc"]
    widespread_rows = [(day, outlet, "Wide") for day in days for outlet in "abcd"]
    single_file_df = materialize(
        make_df(tight_spark, rare_rows + widespread_rows, ARTICLES_SCHEMA).coalesce(1)
    )
    rows_shuffled = measure_rows_shuffled(
        tight_spark,
        lambda: actual.extend(
            collect_sorted_rows(get_top_topics_by_outlet_count(single_file_df, 1))
        ),
    )
    assert set(actual) == {(day, 1, "Wide", 4, 4) for day in days}
    assert rows_shuffled // (300 * len(days)) == 1


def test_top_topic_from_another_day_does_not_win_tie_over_long_date_range(tight_spark):
    articles = [(day, "a", topics("Z", 10)) for day in history(60)] * 2
    articles += [(ONE, "busy", topics("Own", 10))] * 2
    articles += [(day, outlet, "Wide;Z000") for day in (ONE, None) for outlet in "ab"]
    articles += [
        (ONE, None, "Z000"),
        (ONE, "", "Z000"),
        (ONE, "c", None),
        (TWO, "c", ";"),
    ]
    actual = collect_sorted_rows(
        get_top_topics_by_outlet_count(
            make_df(tight_spark, articles, ARTICLES_SCHEMA), 1
        )
    )
    assert (ONE, 1, "Wide", 2, 2) in actual
    assert len(actual) == 62 and set(actual) == brute_force_top_topics(articles, 1)


@pytest.mark.parametrize(
    ("pushed", "copies"), [(9, 3), (10, 3), (99, 11), (100, 11), (150, 11)]
)
def test_high_volume_outlet_does_not_displace_topic_with_most_outlets(
    spark, pushed, copies
):
    articles = [(ONE, "busy", topics("Own", pushed))] * copies
    articles += [(day, outlet, "Wide") for day in (ONE, TWO) for outlet in "ab"]
    actual = collect_sorted_rows(
        get_top_topics_by_outlet_count(make_df(spark, articles, ARTICLES_SCHEMA), 1)
    )
    assert actual == [(ONE, 1, "Wide", 2, 2), (TWO, 1, "Wide", 2, 2)]


def test_ties_beyond_candidate_limit_are_broken_by_topic_name(spark):
    articles_df = make_df(
        spark, [(ONE, outlet, topics("T", 50)) for outlet in "ab"], ARTICLES_SCHEMA
    )
    assert collect_sorted_rows(get_top_topics_by_outlet_count(articles_df, 1)) == [
        (ONE, 1, "T000", 2, 2)
    ]


def test_low_volume_date_includes_single_article_topics(spark):
    articles_df = make_df(
        spark, [(ONE, "a", "C;B;A"), (ONE, "b", "C"), (TWO, "a", "D")], ARTICLES_SCHEMA
    )
    actual = collect_sorted_rows(get_top_topics_by_outlet_count(articles_df, 2))
    assert actual == [(ONE, 1, "C", 2, 2), (ONE, 2, "A", 1, 1), (TWO, 1, "D", 1, 1)]


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_ranking_matches_brute_force_on_null_empty_and_duplicate_articles(
    request, session
):
    rng = random.Random(3)
    articles = [
        (
            rng.choice([None, ONE, TWO]),
            rng.choice([None, "", "A", *"abcdefgh"]),
            ";".join(f"T{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(6)))
            or None,
        )
        for _ in range(400)
    ]
    articles += [(day, "busy", topics("Own", 40)) for day in (None, TWO)] * 15 + [
        (ONE, "a", ";")
    ]
    actual = collect_sorted_rows(
        get_top_topics_by_outlet_count(
            make_df(request.getfixturevalue(session), articles, ARTICLES_SCHEMA), 3
        )
    )
    assert len(actual) == 9 and set(actual) == brute_force_top_topics(articles, 3)
