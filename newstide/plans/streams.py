"""Queries that replay the archive through the streaming jobs.

The archive is written to a watched directory in two batches. The stream processes the first,
stops, and resumes from its checkpoint for the second, simulating a scheduled catch-up run.
"""

from pyspark.sql import DataFrame, SparkSession

from newstide.plans.inputs import news_records
from newstide.plans.sql import DAILY_CTES_SQL, RECORD_CTES_SQL, row_number_sql
from newstide.plans.upkeep import LATEST_RECORDS_SQL
from newstide.sources.replay import export_lines, split_into_ordered_batches
from newstide.sources.streams import watch_files, watch_records
from newstide.sources.tables import read_table
from newstide.storage.paths import join_path
from newstide.storage.workspace import new_scratch_path, scratch_folder
from newstide.streaming.alerts import TopicAlerts
from newstide.streaming.counts import GracePeriodCounts, CorrectedCounts, DailyCounts
from newstide.streaming.episodes import TopicEpisodes
from newstide.streaming.job import StreamJob
from newstide.streaming.top_lists import DailyTopLists, SlidingTopLists


def _replay_records(spark: SparkSession, table_dir: str, job: StreamJob) -> DataFrame:
    with scratch_folder(spark) as scratch_dir:
        input_dir = join_path(scratch_dir, "inbox")
        for batch_df in split_into_ordered_batches(
            news_records(spark, table_dir), "arrived_at"
        ):
            batch_df.select(*job.columns).write.parquet(input_dir, mode="append")
            job.start(watch_records(spark, input_dir)).awaitTermination()
    return job.read(spark)


def stream_daily_top_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Update the published daily top tens as record files arrive in a watched directory.

    Columns: date, rank, topic, count
    """
    job = DailyTopLists(new_scratch_path(spark))
    with scratch_folder(spark) as scratch_dir:
        input_dir = join_path(scratch_dir, "inbox")
        for batch_df in split_into_ordered_batches(
            read_table(spark, table_dir, "record_lines"), "line_id"
        ):
            export_lines(batch_df, input_dir)
            job.start(watch_files(spark, input_dir)).awaitTermination()
    return job.read(spark)


def stream_daily_topic_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Maintain article counts per day and topic from a stream of records.

    Columns: date, topic, count, first_time, last_time
    """
    return _replay_records(spark, table_dir, DailyCounts(new_scratch_path(spark)))


TIMED_COUNTS_SQL = f"""{RECORD_CTES_SQL}
SELECT date, topic, count(*) AS count, min(time) AS first_time, max(time) AS last_time
FROM dated_named GROUP BY date, topic
"""


def stream_corrected_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Maintain daily counts from a stream with duplicate and corrected records.

    Only the latest version of each record is counted.

    Columns: date, topic, count
    """
    return _replay_records(spark, table_dir, CorrectedCounts(new_scratch_path(spark)))


CORRECTED_COUNTS_SQL = f"""
WITH source AS ({LATEST_RECORDS_SQL}), {DAILY_CTES_SQL} SELECT * FROM daily
"""


def stream_late_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count on-time and late articles, with a 48-hour grace period after the end of each day.

    Columns: date, topic, on_time, late
    """
    return _replay_records(spark, table_dir, GracePeriodCounts(new_scratch_path(spark)))


LATE_ARRIVALS_SQL = f"""{RECORD_CTES_SQL}
SELECT date, topic, count(*) FILTER (arrived_at < date + INTERVAL 72 HOUR) AS on_time,
       count(*) FILTER (arrived_at >= date + INTERVAL 72 HOUR) AS late
FROM dated_named GROUP BY date, topic
"""


def stream_sliding_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Maintain the top ten topics per 24-hour window, sliding every six hours.

    Windows start at 00:00, 06:00, 12:00 and 18:00 UTC.

    Columns: window_start, rank, topic, count
    """
    return _replay_records(spark, table_dir, SlidingTopLists(new_scratch_path(spark)))


SLIDING_TOP_SQL = f"""{RECORD_CTES_SQL},
windows AS (
    SELECT time_bucket(INTERVAL 6 HOUR, time) - to_hours(back) AS window_start, topic,
           count(*) AS count
    FROM dated_named, (VALUES (0), (6), (12), (18)) AS slides(back) GROUP BY ALL
)
SELECT window_start, {row_number_sql("window_start")} AS rank, topic, count
FROM windows QUALIFY rank <= 10
"""


def stream_topic_episodes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessionize each topic's articles into episodes of at least three articles.

    An inactivity gap of more than six hours ends an episode.

    Columns: topic, first_time, last_time, count
    """
    return _replay_records(spark, table_dir, TopicEpisodes(new_scratch_path(spark)))


EPISODES_SQL = f"""{RECORD_CTES_SQL},
marked AS (
    SELECT topic, time,
           time > lag(time) OVER (PARTITION BY topic ORDER BY time) + INTERVAL 6 HOUR AS is_start
    FROM dated_named
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY topic ORDER BY time) AS episode
    FROM marked
)
SELECT topic, min(time) AS first_time, max(time) AS last_time, count(*) AS count
FROM numbered GROUP BY topic, episode HAVING count(*) >= 3
"""


def stream_topic_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Emit an alert each time a topic's daily count reaches 5, 50 or 500 articles.

    ``reached_at`` is the arrival time of the article that reached the threshold.

    Columns: date, topic, threshold, reached_at
    """
    return _replay_records(spark, table_dir, TopicAlerts(new_scratch_path(spark)))


ALERTS_SQL = f"""{RECORD_CTES_SQL}
SELECT date, topic, {row_number_sql("date, topic", "arrived_at")} AS threshold, arrived_at AS reached_at
FROM dated_named QUALIFY threshold IN (5, 50, 500)
"""
