"""Check every query that can be expressed in SQL against its reference SQL."""

import re
from functools import partial

import pytest

from newstide.plans import (
    breakdowns,
    curation,
    deliveries,
    networks,
    profiles,
    quality,
    rankings,
    record_files,
    streams,
    timelines,
    trends,
    upkeep,
)
from newstide.storage.workspace import materialize
from tests.odd_archive import write_edge_case_archive, write_tied_archive
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    record_files.daily_top_mentions_job: record_files.DAILY_TOP_MENTIONS_SQL,
    record_files.daily_top_levels_job: record_files.DAILY_TOP_LEVELS_SQL,
    record_files.daily_top_ten_job: record_files.DAILY_TOP_TEN_SQL,
    record_files.encoded_results_job: record_files.ENCODED_RESULTS_SQL,
    record_files.selected_files_job: record_files.SELECTED_FILES_SQL,
    record_files.monthly_backfill_resume: record_files.TOP_TEN_FROM_LINES_SQL,
    record_files.record_ingest_job: record_files.ACCEPTED_RECORDS_SQL,
    quality.line_quality_report: quality.LINE_QUALITY_SQL,
    quality.date_reading_audit: quality.DATE_PARSING_SQL,
    quality.name_list_audit: quality.NAME_LIST_DEFECTS_SQL,
    quality.top_list_comparison: quality.LIST_COMPARISON_SQL,
    deliveries.arrival_completeness: deliveries.COMPLETENESS_SQL,
    deliveries.top_list_settling: deliveries.RANKING_CONVERGENCE_SQL,
    deliveries.delivery_volume_report: deliveries.DELIVERY_VOLUMES_SQL,
    rankings.topic_mention_index: rankings.MENTION_INDEX_SQL,
    rankings.topic_counts_sorted: rankings.SORTED_COUNTS_SQL,
    rankings.daily_full_ranking: rankings.FULL_RANKING_SQL,
    rankings.daily_top_records_with_ties: rankings.TOP_WITH_TIES_SQL,
    rankings.period_top_topics: rankings.PERIOD_TOP_SQL,
    rankings.rolling_week_top_topics: rankings.ROLLING_WEEK_TOP_SQL,
    rankings.corrected_top_topics: rankings.CORRECTED_TOP_SQL,
    curation.normalized_top_topics: curation.NORMALIZED_TOP_SQL,
    curation.curated_top_topics: curation.CURATED_TOP_SQL,
    curation.alias_suggestions: curation.UNLINKED_VARIANTS_SQL,
    curation.stop_topic_suggestions: curation.BOILERPLATE_TOPICS_SQL,
    timelines.feed_publish_job: timelines.PUBLISHED_FEED_SQL,
    timelines.lines_to_timeline_job: timelines.TIMELINE_FROM_LINES_SQL,
    timelines.timeline_zoom_window: timelines.ZOOM_WINDOW_SQL,
    timelines.feed_timeline_job: timelines.FEED_TIMELINES_SQL,
    timelines.feed_entries: timelines.FEED_ENTRIES_SQL,
    timelines.feed_validation: timelines.FEED_VALIDATION_SQL,
    timelines.feed_axis_ticks: timelines.AXIS_TICKS_SQL,
    timelines.feed_zoom_views: timelines.ZOOM_PANES_SQL,
    timelines.ingest_to_page_job: timelines.PAGE_FROM_ACCEPTED_LINES_SQL,
    profiles.record_field_profile: profiles.FIELD_PROFILE_SQL,
    profiles.daily_content_scores: profiles.CONTENT_SCORES_SQL,
    upkeep.daily_topic_counts: upkeep.DAILY_TOPIC_COUNTS_SQL,
    upkeep.topic_counts_incremental_merge: upkeep.MERGED_COUNTS_SQL,
    upkeep.top_lists_late_refresh: upkeep.REFRESHED_LISTS_SQL,
    upkeep.latest_records_upsert: upkeep.LATEST_RECORDS_SQL,
    upkeep.archive_consolidation: upkeep.ARCHIVE_HISTORY_SQL,
    upkeep.archive_run_agreement: upkeep.RUN_AGREEMENT_SQL,
    trends.top_ten_movement: trends.RANK_CHANGES_SQL,
    trends.top_ten_streaks: trends.RANKING_STREAKS_SQL,
    trends.rising_topics: trends.BIGGEST_CHANGES_SQL,
    trends.topic_bursts: trends.BURSTS_SQL,
    trends.distinctive_daily_topics: trends.DISTINCTIVE_TOPICS_SQL,
    trends.topic_lifetimes: trends.LIFETIMES_SQL,
    trends.top_topic_series: trends.TOP_TOPIC_SERIES_SQL,
    trends.daily_attention_summary: trends.ATTENTION_SUMMARY_SQL,
    breakdowns.outlet_top_topics: breakdowns.OUTLET_TOP_SQL,
    breakdowns.daily_top_by_outlets: breakdowns.TOP_BY_OUTLETS_SQL,
    breakdowns.topic_spread: breakdowns.TOPIC_SPREAD_SQL,
    breakdowns.similar_outlets: breakdowns.SIMILAR_OUTLETS_SQL,
    breakdowns.country_top_topics: breakdowns.COUNTRY_TOP_SQL,
    breakdowns.daily_top_entities: breakdowns.TOP_ENTITIES_SQL,
    breakdowns.top_topic_tone: breakdowns.TOP_TOPIC_TONE_SQL,
    breakdowns.top_topic_articles: breakdowns.LEADING_ARTICLES_SQL,
    networks.daily_top_topic_pairs: networks.TOP_PAIRS_SQL,
    networks.related_topics: networks.RELATED_TOPICS_SQL,
    networks.frequent_topic_sets: networks.FREQUENT_SETS_SQL,
    networks.weekly_story_clusters: networks.WEEKLY_STORIES_SQL,
    streams.stream_daily_top_job: record_files.TOP_TEN_FROM_LINES_SQL,
    streams.stream_daily_topic_counts: streams.TIMED_COUNTS_SQL,
    streams.stream_corrected_counts: streams.CORRECTED_COUNTS_SQL,
    streams.stream_late_arrivals: streams.LATE_ARRIVALS_SQL,
    streams.stream_sliding_top_topics: streams.SLIDING_TOP_SQL,
    streams.stream_topic_episodes: streams.EPISODES_SQL,
    streams.stream_topic_alerts: streams.ALERTS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def odd_archive(spark, tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def tied_archive(spark, tmp_path_factory):
    return write_tied_archive(tmp_path_factory.mktemp("tied"))


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.fixture(scope="module", autouse=True)
def checked_writes(spark):
    """Check the plan of every write, since a job's result is only a scan of its written output."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_with_plan_check(df):
        assert_scalable_plan(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(write_with_plan_check))
        yield


def test_plan_check_detects_cross_join_in_materialized_table(spark):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def check(spark, table_dir, query):
    result_df = query(spark, table_dir)
    assert_matches_sql(result_df, REFERENCE_SQL_BY_QUERY[query], table_dir)
    assert_scalable_plan(result_df)


@parametrize_queries
def test_matches_sql_on_sample_archive(side_by_side, spark, archive, query):
    side_by_side(partial(check, spark, archive))


@parametrize_queries
def test_matches_sql_on_malformed_rows_in_non_utc_session_without_broadcast(
    side_by_side, spread_spark, odd_archive, query
):
    side_by_side(partial(check, spread_spark, odd_archive))


@pytest.mark.parametrize(
    "query",
    [
        networks.daily_top_topic_pairs,
        networks.related_topics,
        networks.frequent_topic_sets,
        networks.weekly_story_clusters,
        breakdowns.similar_outlets,
        curation.curated_top_topics,
    ],
    ids=lambda query: query.__name__,
)
def test_pruning_is_exact_with_many_ties(side_by_side, spark, tied_archive, query):
    side_by_side(partial(check, spark, tied_archive))
