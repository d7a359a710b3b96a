"""Queries that run the table maintenance jobs against batches of archived data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newstide.jobs.archives import consolidate_archive
from newstide.jobs.counts import merge_counts, merged_counts_table, rebuild_counts
from newstide.jobs.refresh import read_published_lists, refresh_lists
from newstide.jobs.upsert import latest_records_table, upsert_records
from newstide.operators.archives import validate_archive_lines, compute_run_agreement
from newstide.plans.inputs import news_records
from newstide.plans.sql import (
    LATEST_VERSION_ORDER_SQL,
    RECORDS_SQL,
    RECORD_CTES_SQL,
    parse_iso_date_sql,
    json_count_sql,
    json_array_sql,
    json_topic_sql,
    row_number_sql,
)
from newstide.sources.replay import split_by_arrival_month
from newstide.sources.tables import read_table
from newstide.storage.workspace import materialize, new_scratch_path


def daily_topic_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rebuild the full table of mention and article counts per day and topic, and read it back.

    Columns: date, topic, mentions, records
    """
    return rebuild_counts(news_records(spark, table_dir), new_scratch_path(spark))


DAILY_TOPIC_COUNTS_SQL = f"""{RECORD_CTES_SQL}
SELECT date, topic, count(*) AS mentions, count(DISTINCT row_id) AS records
FROM (SELECT date, row_id, unnest(topics) AS topic FROM dated)
WHERE topic <> '' GROUP BY date, topic
"""


def topic_counts_incremental_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge daily counts in monthly batches, replaying the last batch to simulate a retry.

    Columns: date, topic, count, batches, last_arrival
    """
    output_path = new_scratch_path(spark)
    batches = list(split_by_arrival_month(news_records(spark, table_dir)).items())
    for month, batch_df in batches + batches[-1:]:
        merge_counts(batch_df, output_path, month)
    return merged_counts_table(spark, output_path).read()


MERGED_COUNTS_SQL = f"""{RECORD_CTES_SQL}
SELECT date, topic, count(*) AS count,
       CAST(count(DISTINCT date_trunc('month', arrived_at)) AS INTEGER) AS batches,
       max(arrived_at) AS last_arrival
FROM dated_named GROUP BY date, topic
"""


def top_lists_late_refresh(
    spark: SparkSession,
    table_dir: str,
    first_run: datetime = datetime(2020, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Publish the daily top tens, refresh them with later arrivals and report what changed.

    Records that arrived before ``first_run`` determine ``earlier_rank``. The remaining records are
    applied in the refresh.

    Columns: date, rank, topic, count, earlier_rank, rewritten
    """
    records_df = news_records(spark, table_dir)
    output_path = new_scratch_path(spark)
    refresh_lists(
        records_df.where(col("arrived_at") < first_run), output_path, "first-run"
    )
    initial_ranks_df = materialize(
        read_published_lists(spark, output_path).select(
            "date", "topic", col("rank").alias("earlier_rank")
        )
    )
    rewritten_dates = refresh_lists(
        records_df.where(col("arrived_at") >= first_run), output_path, "refresh"
    )
    return (
        read_published_lists(spark, output_path)
        .join(initial_ranks_df, ["date", "topic"], "left")
        .withColumn("rewritten", col("date").cast("string").isin(rewritten_dates))
        .select("date", "rank", "topic", "count", "earlier_rank", "rewritten")
    )


REFRESHED_LISTS_SQL = f"""{RECORD_CTES_SQL},
earlier AS (
    SELECT date, topic, {row_number_sql("date", "count(*) DESC, topic")} AS earlier_rank
    FROM dated_named WHERE arrived_at < TIMESTAMP '2020-02-01'
    GROUP BY date, topic QUALIFY earlier_rank <= 10
)
SELECT date, rank, topic, count, earlier_rank,
       date IN (SELECT date FROM dated_named WHERE arrived_at >= TIMESTAMP '2020-02-01')
           AS rewritten
FROM top_ten LEFT JOIN earlier USING (date, topic)
"""


def latest_records_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert records in monthly batches and return the latest version of each record.

    The most recent arrival overwrites the entire record, even where its fields are null.

    Columns: record_id, arrived_at, date_text, all_names, deliveries
    """
    output_path = new_scratch_path(spark)
    for month, batch_df in split_by_arrival_month(
        news_records(spark, table_dir)
    ).items():
        upsert_records(batch_df, output_path, month)
    latest_df = latest_records_table(spark, output_path).read()
    return latest_df.select(
        "record_id", "arrived_at", "date_text", "all_names", "deliveries"
    )


LATEST_RECORDS_SQL = f"""
SELECT record_id, arrived_at, date_text, all_names,
       count(*) OVER (PARTITION BY record_id) AS deliveries
FROM ({RECORDS_SQL}) WHERE record_id <> ''
QUALIFY {row_number_sql("record_id", LATEST_VERSION_ORDER_SQL)} = 1
"""


def archive_consolidation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Consolidate archived JSON lines into a flat history, keeping the latest run for each date.

    Columns: date, position, topic, count, run_id
    """
    return consolidate_archive(
        read_table(spark, table_dir, "archive_lines"), new_scratch_path(spark)
    )


_ARCHIVE_CTES_SQL = f"""
WITH lines AS (
    SELECT *, {parse_iso_date_sql("line ->> 'date'")} AS date,
           coalesce({json_array_sql("line -> 'result'")},
                    {json_array_sql("line -> 'results'")}) AS list
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS line FROM archive_lines)
),
usable AS (SELECT * FROM lines WHERE date IS NOT NULL AND list IS NOT NULL)"""

ARCHIVE_HISTORY_SQL = f"""{_ARCHIVE_CTES_SQL},
winners AS (
    SELECT * FROM usable
    QUALIFY {row_number_sql("date", "written_at DESC, run_id DESC, line_text DESC")} = 1
),
entries AS (
    SELECT date, run_id, CAST(generate_subscripts(list, 1) AS INTEGER) AS position,
           TRY_CAST(unnest(list) ->> '$' AS JSON) AS entry
    FROM winners
)
SELECT date, position, {json_topic_sql("entry")} AS topic,
       {json_count_sql("entry")} AS count, run_id
FROM entries
"""


def archive_run_agreement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the archived runs that list each date and topic, with their min and max counts.

    Columns: date, topic, runs, day_runs, lowest_count, highest_count
    """
    return compute_run_agreement(
        validate_archive_lines(read_table(spark, table_dir, "archive_lines"))
    )


RUN_AGREEMENT_SQL = f"""{_ARCHIVE_CTES_SQL},
days AS (SELECT date, count(DISTINCT run_id) AS day_runs FROM usable GROUP BY date),
entries AS (
    SELECT date, run_id, {json_topic_sql("entry")} AS topic, {json_count_sql("entry")} AS count
    FROM (SELECT date, run_id, TRY_CAST(unnest(list) ->> '$' AS JSON) AS entry FROM usable)
)
SELECT date, topic, count(DISTINCT run_id) AS runs, day_runs, min(count) AS lowest_count,
       max(count) AS highest_count
FROM entries JOIN days USING (date) WHERE topic IS NOT NULL GROUP BY date, topic, day_runs
"""
