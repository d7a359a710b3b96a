"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from newstide.jobs.counts import rebuild_sketches
from newstide.operators import sketches
from newstide.plans.inputs import daily_counts, dated_records, news_records
from newstide.sources.tables import get_table_path
from newstide.storage.workspace import new_scratch_path


def approx_daily_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate each day's ten most mentioned topics using a fixed amount of memory per day.

    The error of each estimate is at most 0.1% of the day's total mentions.

    Columns: date, rank, topic, estimate, total
    """
    return sketches.estimate_top_topics(dated_records(spark, table_dir))


def approx_distinct_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate distinct topic counts per day, week, month and overall from stored sketches.

    The standard error is about 1%.

    Columns: grain, period_start, days, topics
    """
    stored_sketches = rebuild_sketches(
        news_records(spark, table_dir), new_scratch_path(spark)
    )
    return sketches.estimate_distinct_topics_by_period(stored_sketches)


def approx_topic_reach(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the number of distinct articles and outlets per topic.

    The record count is exact; the distinct counts have a standard error of about 1%.

    Columns: topic, records, articles, outlets
    """
    return sketches.estimate_topic_reach(news_records(spark, table_dir))


def approx_count_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate daily quantiles of topic counts, for setting ranking and alert thresholds.

    Columns: date, percent, topics, value
    """
    return sketches.estimate_count_quantiles(daily_counts(spark, table_dir))


def sampled_top_topics(
    spark: SparkSession, table_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each month's top ten topics from a random sample of the records.

    Each estimate is the sample count divided by ``fraction``.

    Columns: month, rank, topic, estimate
    """
    path = get_table_path(table_dir, "news_records")
    return sketches.estimate_monthly_top_topics(
        news_records(spark, table_dir), path, fraction, seed
    )
