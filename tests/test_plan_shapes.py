"""Tests for the physical plan properties that determine whether the jobs scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when
from newstide.operators.lookups import ROWS_PER_SLICE_SETTING, LookupTable
from newstide.operators.pairs import count_pairs
from newstide.operators.ranking import top_topics, get_top_k_with_ties
from newstide.plans import rankings, timelines
from newstide.plans.curation import curated_top_topics
from newstide.sources.streams import watch_files
from newstide.storage.workspace import BROADCAST_LIMIT_SETTING, materialize_for_join
from newstide.streaming.counts import CorrectedCounts
from tests.support import line, names, write_record_file


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture
def root(tmp_path):
    write_record_file(
        tmp_path, "1", [line("20200101000000", names("A", "B"), record_id="1")]
    )
    return str(tmp_path)


def test_zoom_range_filter_is_pushed_down_to_scan(spark, archive):
    plan = get_final_plan(timelines.timeline_zoom_window(spark, archive))
    assert "GreaterThanOrEqual(date_text,20200121)" in plan


@pytest.mark.parametrize(
    "query",
    [
        rankings.topic_mention_index,
        timelines.feed_timeline_job,
        timelines.feed_entries,
        timelines.feed_validation,
        timelines.feed_axis_ticks,
        timelines.feed_zoom_views,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, archive, query):
    assert count_shuffles(get_final_plan(query(spark, archive))) == 0


def test_pair_blocks_of_long_list_are_not_coalesced_into_one_task(spark):
    lists_df = spark.range(1).selectExpr("sequence(id, 300) AS items", "1L AS copies")
    plan = get_final_plan(count_pairs(lists_df).where("together > 1"))
    upstream_plan = plan.partition("posexplode")[2]
    assert (
        "RoundRobinPartitioning" in upstream_plan and "coalesced" not in upstream_plan
    )


def test_count_pairs_scales_partition_count_with_workload(spark):
    lists_df = spark.range(100).selectExpr(
        "sequence(1, 20000) AS items", "1L AS copies"
    )
    plan = count_pairs(lists_df)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning(1000)" in plan


def test_aliases_are_resolved_per_row_without_join_or_extra_shuffle(spark, archive):
    plan = (
        curated_top_topics(spark, archive)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    node_names = []
    while plan.children().size():
        node_names.append(plan.nodeName())
        assert "_buckets" not in plan.schema().simpleString()
        plan = plan.children().head()
    assert node_names.count("Exchange") == 2 and "Join" not in "".join(node_names)


def test_large_lookup_salts_hot_key_with_aqe_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set(ROWS_PER_SLICE_SETTING, "500")
    facts_df = session.range(40_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    joined = LookupTable.of(
        session.range(20_000).selectExpr("id AS key", "id AS value")
    )
    joined = (
        joined.join(facts_df, "key", "left")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (len(joined), joined["value"].count()) == (40_000, 38_000)
    assert joined["task"].value_counts().max() < 10_000


def test_micro_batch_is_parsed_once(spark, root, tmp_path_factory):
    query = CorrectedCounts(str(tmp_path_factory.mktemp("stream"))).start(
        watch_files(spark, root)
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1


def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = session.range(40_000, numPartitions=8).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(0)
    )
    key_counts_df = facts_df.groupBy("key").count()
    assert "BroadcastHashJoin" in get_final_plan(
        facts_df.join(materialize_for_join(key_counts_df), "key")
    )
    session.conf.set(BROADCAST_LIMIT_SETTING, "100")
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        facts_df.join(materialize_for_join(key_counts_df), "key")
    )


def test_per_row_overhead_counts_towards_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "200000")
    assert LookupTable.of(session.range(4000)).is_small
    assert not LookupTable.of(session.range(10_000)).is_small


def test_large_but_compressible_lookup_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "100000")
    compressible_df = session.range(1000).withColumn("text", repeat(lit("x"), 1000))
    assert "Broadcast" not in get_final_plan(
        session.range(10).join(materialize_for_join(compressible_df), "id")
    )
