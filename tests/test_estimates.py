"""Check that estimates stay within their documented error bounds of the exact counts."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from newstide.operators import sketches
from newstide.plans import estimates
from newstide.plans.sql import RECORD_CTES_SQL
from newstide.schema import DELIVERED_RECORD_SCHEMA
from tests.odd_archive import make_edge_case_records
from tests.support import (
    make_arrow_table,
    names,
    record,
    collect_sorted_rows,
    run_sql,
    write_archive,
)


@pytest.fixture(scope="module", params=["sample", "crowded"])
def tables(request, spark, archive, tmp_path_factory):
    """Return the sample archive, or edge-case records plus two days whose topics exceed sketch capacity."""
    if request.param == "sample":
        return archive
    uniform_rows = [record("20200601000000", names(f"Once {n}")) for n in range(20_000)]
    skewed_rows = [
        record(
            "20200602000000",
            names(f"Tail {n}", f"Head {int(math.log2(n + 1))}"),
            document_identifier=f"page-{n}",
            source_common_name=f"{n % 3000}.example",
        )
        for n in range(30_000)
    ]
    rows = [*make_edge_case_records(), *uniform_rows, *skewed_rows]
    return write_archive(tmp_path_factory.mktemp("crowded"), news_records=rows)


@pytest.fixture(params=["one task", "several merges"])
def merges(request, monkeypatch):
    if request.param == "several merges":
        original_read = estimates.dated_records
        monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
        monkeypatch.setattr(
            estimates,
            "dated_records",
            lambda *args: original_read(*args).repartition(5),
        )


def query_exact_rows(table_dir, select_sql):
    return run_sql(f"{RECORD_CTES_SQL} {select_sql}", table_dir)[1]


def group_by_first_column(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def test_heavy_hitters_are_within_error_bounds(spark, tables, merges):
    items_sql = "SELECT date, unnest(topics) AS topic FROM dated"
    mentions_sql = (
        f"SELECT *, count(*) FROM ({items_sql}) WHERE topic <> '' GROUP BY ALL"
    )
    exact = group_by_first_column(query_exact_rows(tables, mentions_sql))
    actual = group_by_first_column(
        collect_sorted_rows(estimates.approx_daily_top_topics(spark, tables))
    )
    assert actual.keys() == exact.keys()
    for day, top_rows in actual.items():
        counts = dict(exact[day])
        total = sum(counts.values())
        assert [rank for rank, *_ in top_rows] == list(
            range(1, min(10, len(counts)) + 1)
        )
        assert top_rows == sorted(top_rows, key=lambda row: (-row[2], row[1]))
        for _, topic, estimate, reported_total in top_rows:
            assert (
                abs(estimate - counts[topic]) <= total / 1000
                and reported_total == total
            )
        min_top_count = min(counts.pop(topic) for _, topic, *_ in top_rows)
        assert max(counts.values(), default=0) - min_top_count <= total / 500


def test_distinct_topics_per_period_are_within_error_bounds(spark, tables):
    daily_rows = query_exact_rows(tables, "SELECT date, topic FROM daily")
    days, topics = defaultdict(set), defaultdict(set)
    for day, topic in daily_rows:
        monday = day - timedelta(day.weekday())
        period_starts = {
            "day": day,
            "week": monday,
            "month": day.replace(day=1),
            "all": daily_rows[0][0],
        }
        for period in period_starts.items():
            days[period].add(day)
            topics[period].add(topic)
    actual = collect_sorted_rows(estimates.approx_distinct_topics(spark, tables))
    assert [row[:3] for row in actual] == sorted(
        (*period, len(days[period])) for period in days
    )
    for grain, start, _, estimate in actual:
        assert estimate == pytest.approx(len(topics[grain, start]), rel=0.05, abs=2)


def test_topic_reach_is_within_error_bounds(spark, tables):
    exact = query_exact_rows(
        tables,
        """SELECT topic, count(*), count(DISTINCT nullif(document_identifier, '')),
                  count(DISTINCT nullif(lower(source_common_name), ''))
           FROM named GROUP BY topic""",
    )
    actual = collect_sorted_rows(estimates.approx_topic_reach(spark, tables))
    for actual_row, exact_row in zip(actual, exact, strict=True):
        assert actual_row[:2] == exact_row[:2]
        assert actual_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_count_quantiles_are_within_error_bounds(spark, tables):
    exact = group_by_first_column(
        query_exact_rows(tables, "SELECT date, count FROM daily")
    )
    actual = collect_sorted_rows(estimates.approx_count_quantiles(spark, tables))
    assert [row[:2] for row in actual] == [
        (day, p) for day in exact for p in (50, 75, 90, 95, 99)
    ]
    for day, percentile, num_topics, value in actual:
        counts = [count for (count,) in exact[day]]
        assert num_topics == len(counts) and value in counts
        assert (
            100 * sum(count < value for count in counts)
            <= (percentile + 0.5) * num_topics
        )
        assert (
            100 * sum(count <= value for count in counts)
            >= (percentile - 0.5) * num_topics
        )


def test_sampling_is_accurate_and_deterministic(spark, tables):
    exact = Counter()
    for day, topic, count in query_exact_rows(tables, "SELECT * FROM daily"):
        exact[day.replace(day=1), topic] += count
    actual = collect_sorted_rows(estimates.sampled_top_topics(spark, tables))
    top_estimates = {(month, topic): estimate for month, _, topic, estimate in actual}
    cutoff_by_month = {
        month: estimate for month, rank, _, estimate in actual if rank == 10
    }
    assert top_estimates.keys() <= exact.keys()
    for (month, topic), count in exact.items():
        margin = 15 * math.sqrt(count) + 50
        if (month, topic) in top_estimates:
            assert abs(top_estimates[month, topic] - count) <= margin
        else:
            assert count - margin <= cutoff_by_month.get(month, 0)
    assert collect_sorted_rows(estimates.sampled_top_topics(spark, tables)) == actual
    assert (
        collect_sorted_rows(estimates.sampled_top_topics(spark, tables, seed=1))
        != actual
    )


def test_sampling_is_independent_of_file_splits(spark, tmp_path):
    duplicate_rows = make_arrow_table(
        [record("20200101000000", names("A"))] * 5000, DELIVERED_RECORD_SCHEMA
    )
    pq.write_table(
        duplicate_rows, tmp_path / "news_records.parquet", row_group_size=500
    )
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    actual = collect_sorted_rows(estimates.sampled_top_topics(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(
            estimates.sampled_top_topics(small_split_spark, str(tmp_path))
        )
        == actual
    )
    assert actual[0][3] == pytest.approx(5000, rel=0.2)


def test_identical_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    duplicate_rows = make_arrow_table(
        [record("20200101000000", names("A"))] * 5, DELIVERED_RECORD_SCHEMA
    )
    for table_dir in ("here", "moved/to there"):
        for i in range(200):
            partition_dir = (
                tmp_path / table_dir / f"news_records.parquet/a={i % 20}/b={i // 20}"
            )
            partition_dir.mkdir(parents=True)
            pq.write_table(duplicate_rows, partition_dir / "data.parquet")
    (row,) = collect_sorted_rows(
        estimates.sampled_top_topics(spark, str(tmp_path / "here"))
    )
    assert row[3] == pytest.approx(1000, rel=0.3)
    assert collect_sorted_rows(
        estimates.sampled_top_topics(spark, str(tmp_path / "moved/to there"))
    ) == [row]


def test_sampling_rejects_zero_fraction(spark):
    with pytest.raises(ValueError, match="fraction"):
        sketches.estimate_monthly_top_topics(
            spark.range(1).select(lit("")), "unread", fraction=0
        )
