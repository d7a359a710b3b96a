"""Queries that produce flat tables of topic mentions, counts and rankings."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators.counting import build_mention_index, count_records_by_topic
from newstide.operators.periods import get_rolling_top_topics, get_top_topics_by_period
from newstide.operators.ranking import (
    rank_all_topics,
    sort_counts_globally,
    top_topics,
    get_top_k_with_ties,
)
from newstide.operators.records import with_date
from newstide.operators.versions import get_latest_records
from newstide.plans.inputs import daily_counts, news_records
from newstide.plans.sql import (
    DAILY_CTES_SQL,
    LATEST_VERSION_ORDER_SQL,
    RECORDS_SQL,
    RECORD_CTES_SQL,
    date_range_sql,
    row_number_sql,
)
from newstide.storage.workspace import materialize


def topic_mention_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build the topic search index, with one row per topic mention in a record.

    Empty items count toward ``position``. ``is_first`` flags a topic's first mention in a record.

    Columns: record_id, date, position, topic, number, is_first
    """
    return build_mention_index(news_records(spark, table_dir))


MENTION_INDEX_SQL = f"""{RECORD_CTES_SQL},
items AS (
    SELECT row_id, record_id, CAST(time AS DATE) AS date, unnest(topics) AS topic,
           unnest(string_split(all_names, ';')) AS item, generate_subscripts(topics, 1) AS place
    FROM parsed
)
SELECT record_id, date, CAST(place AS INTEGER) AS position, topic,
       TRY_CAST(regexp_extract(item, ',([0-9]{{1,9}})$', 1) AS INTEGER) AS number,
       place = min(place) OVER (PARTITION BY row_id, topic) AS is_first
FROM items WHERE topic <> ''
"""


def topic_counts_sorted(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return all daily topic counts, globally sorted by count in descending order.

    Columns: position, date, topic, count
    """
    return sort_counts_globally(daily_counts(spark, table_dir))


SORTED_COUNTS_SQL = f"""{RECORD_CTES_SQL}
SELECT row_number() OVER (ORDER BY count DESC, date, topic) AS position, * FROM daily
"""


def daily_full_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank all topics within each day using rank, dense rank and row number.

    Tied topics share a ``rank`` (with gaps) and a ``level`` (dense rank, without gaps).
    ``position`` is the row number, with ties broken by topic.

    Columns: date, topic, count, rank, level, position, leads_level
    """
    return rank_all_topics(daily_counts(spark, table_dir))


FULL_RANKING_SQL = f"""{RECORD_CTES_SQL}
SELECT *, CAST(rank() OVER by_count AS INTEGER) AS rank,
       CAST(dense_rank() OVER by_count AS INTEGER) AS level, {row_number_sql("date")} AS position,
       topic = min(topic) OVER (PARTITION BY date, count) AS leads_level
FROM daily WINDOW by_count AS (PARTITION BY date ORDER BY count DESC)
"""


def daily_top_records_with_ties(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the daily top ten topics by article count, including ties at the cutoff.

    Columns: date, topic, count, rank
    """
    return get_top_k_with_ties(daily_counts(spark, table_dir))


TOP_WITH_TIES_SQL = f"""{RECORD_CTES_SQL}
SELECT *, CAST(rank() OVER (PARTITION BY date ORDER BY count DESC) AS INTEGER) AS rank
FROM daily QUALIFY rank <= 10
"""


def period_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the top ten topics per week, month and year, and for the full history.

    Counts cover all articles in a period, not just the daily top tens. Weeks start on Monday.

    Columns: grain, period_start, rank, topic, count
    """
    return get_top_topics_by_period(materialize(daily_counts(spark, table_dir)))


PERIOD_TOP_SQL = f"""{RECORD_CTES_SQL},
periods AS (
    SELECT grain, CAST(date_trunc(grain, date) AS DATE) AS period_start, topic
    FROM dated_named, (VALUES ('week'), ('month'), ('year')) AS grains(grain)
    UNION ALL SELECT 'all', min(date) OVER (), topic FROM dated_named
)
SELECT grain, period_start, {row_number_sql("grain, period_start")} AS rank, topic, count
FROM (SELECT *, count(*) AS count FROM periods GROUP BY ALL) QUALIFY rank <= 10
"""


def rolling_week_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the top ten topics for the rolling seven-day window ending on each date.

    Columns: end_date, rank, topic, count
    """
    return get_rolling_top_topics(materialize(daily_counts(spark, table_dir)), days=7)


ROLLING_WEEK_TOP_SQL = f"""{RECORD_CTES_SQL},
ends AS (SELECT {date_range_sql("min(date)", "max(date)")} AS end_date FROM daily),
weeks AS (
    SELECT end_date, topic, CAST(sum(count) AS BIGINT) AS count
    FROM ends JOIN daily ON date BETWEEN end_date - 6 AND end_date GROUP BY end_date, topic
)
SELECT end_date, {row_number_sql("end_date")} AS rank, topic, count FROM weeks QUALIFY rank <= 10
"""


def corrected_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the daily top ten topics after deduplicating records to their latest version.

    Rows without a record ID are dropped, consistent with the corrected counts stream.

    Columns: date, rank, topic, count
    """
    return top_topics(
        count_records_by_topic(
            with_date(get_latest_records(news_records(spark, table_dir)))
        )
    )


CORRECTED_TOP_SQL = f"""
WITH source AS (
    SELECT * FROM ({RECORDS_SQL})
    WHERE record_id <> '' QUALIFY {row_number_sql("record_id", LATEST_VERSION_ORDER_SQL)} = 1
),
{DAILY_CTES_SQL}
SELECT * FROM top_ten
"""
