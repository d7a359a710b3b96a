import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, desc

from newstide.operators import ranking
from newstide.operators.results import flatten_results, nest_ranked_lists
from newstide.schema import DAILY_COUNTS_SCHEMA, INT_ENTRIES_TYPE
from newstide.sinks.results import write_results
from newstide.sources.results import read_results
from tests.support import make_df, collect_sorted_rows

DAY = date(2020, 1, 1)


@pytest.fixture(scope="module")
def counts(spark):
    # U+FF5E sorts before U+1D11E by code point, but after it in UTF-16.
    topic_counts = {"a": 9, "\U0001d11e": 5, "～": 5, "c": 5, "d": 2, "e": 1}
    return make_df(
        spark, [(DAY, *item) for item in topic_counts.items()], DAILY_COUNTS_SCHEMA
    )


def collect_ranks(ranked_df):
    return collect_sorted_rows(ranked_df.select("rank", "topic"))


def test_top_topics_breaks_ties_by_code_point(counts):
    assert collect_ranks(ranking.top_topics(counts, 3)) == [
        (1, "a"),
        (2, "c"),
        (3, "～"),
    ]


def test_top_k_with_ties_keeps_all_ties_at_cutoff(counts):
    expected = [(1, "a"), (2, "c"), (2, "～"), (2, "\U0001d11e")]
    assert collect_ranks(ranking.get_top_k_with_ties(counts, 2)) == expected
    assert collect_ranks(ranking.get_top_k_with_ties(counts, 4)) == expected
    assert collect_ranks(ranking.get_top_k_with_ties(counts, 5)) == [
        *expected,
        (5, "d"),
    ]


def test_ties_are_ranked_across_partitions(spark):
    counts_df = spark.range(3000, numPartitions=7).selectExpr(
        "CAST(NULL AS DATE) AS date",
        "string(id) AS topic",
        "if(id % 1000 = 0, id + 2, 1) AS count",
    )
    for k, expected in {3: [], 4: [(4, 2997)]}.items():
        rank_counts_df = (
            ranking.get_top_k_with_ties(counts_df, k).groupBy("rank").count()
        )
        assert collect_sorted_rows(rank_counts_df) == [
            (1, 1),
            (2, 1),
            (3, 1),
            *expected,
        ]


def test_top_levels_keeps_one_topic_per_distinct_count(counts):
    assert collect_ranks(ranking.top_levels(counts, 3)) == [
        (1, "a"),
        (2, "c"),
        (3, "d"),
    ]


def test_top_topics_rejects_zero_length(counts):
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_topics(counts, 0)


def test_top_k_is_exact_above_window_group_limit_threshold(spread_spark):
    df = spread_spark.range(5000).withColumn("group", col("id") % 2)
    top_k_df = ranking.get_top_k_per_group(df, ["group"], [desc("id")], 1200)
    assert collect_sorted_rows(top_k_df) == [
        (n, n % 2, (4999 - n) // 2 + 1) for n in range(2600, 5000)
    ]


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_rows_are_numbered_across_partitions(spread_spark, size):
    values = random.Random(0).sample(range(10**6), size)
    df = make_df(spread_spark, [(value,) for value in values], "value int")
    numbered_df = ranking.add_global_row_number(df, [desc("value")], "place")
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(sorted(values, reverse=True), 1)
    )


def test_nest_and_flatten_round_trip(counts):
    ranked_df = ranking.top_topics(counts)
    assert collect_sorted_rows(
        flatten_results(nest_ranked_lists(ranked_df))
    ) == collect_sorted_rows(ranked_df)


def test_count_above_int32_round_trips_and_never_silently_overflows(spark, tmp_path):
    large_count_df = make_df(spark, [(DAY, "a", 2**31)], DAILY_COUNTS_SCHEMA)
    write_results(
        nest_ranked_lists(ranking.top_topics(large_count_df)),
        str(tmp_path),
        overwrite=True,
    )
    assert collect_sorted_rows(read_results(spark, str(tmp_path))) == [
        (DAY, [("a", 2**31)])
    ]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_results(spark, str(tmp_path), f"result {INT_ENTRIES_TYPE}").collect()
