"""Queries for day-over-day trends in topic coverage."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators import trends
from newstide.operators.ranking import top_topics
from newstide.plans.inputs import daily_counts, load_daily_totals
from newstide.plans.sql import RECORD_CTES_SQL, date_range_sql, row_number_sql
from newstide.storage.workspace import materialize


def top_ten_movement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify each topic's rank change between consecutive daily top tens.

    Each top ten is compared with the previous available one, regardless of the gap between dates.

    Columns: date, topic, previous_date, rank, previous_rank, movement
    """
    return trends.compute_rank_changes(
        materialize(top_topics(daily_counts(spark, table_dir)))
    )


RANK_CHANGES_SQL = f"""{RECORD_CTES_SQL},
steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous_date
    FROM (SELECT DISTINCT date FROM top_ten) QUALIFY previous_date IS NOT NULL
),
compared AS (
    SELECT steps.date, topic, previous_date,
           min(rank) FILTER (top_ten.date = steps.date) AS rank,
           min(rank) FILTER (top_ten.date = previous_date) AS previous_rank
    FROM steps JOIN top_ten ON top_ten.date IN (steps.date, previous_date) GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'out'
               WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
               ELSE 'same' END AS movement
FROM compared
"""


def top_ten_streaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long topics stay in the daily top ten without a break.

    One row per streak. A day without articles ends every streak.

    Columns: topic, first_date, last_date, days, best_rank, total
    """
    return trends.find_ranking_streaks(top_topics(daily_counts(spark, table_dir)))


RANKING_STREAKS_SQL = f"""{RECORD_CTES_SQL},
streaks AS (
    SELECT date AS first_date, * FROM top_ten AS today
    WHERE NOT EXISTS (FROM top_ten WHERE topic = today.topic AND date = today.date - 1)
    UNION ALL
    SELECT first_date, top_ten.* FROM streaks
    JOIN top_ten ON top_ten.topic = streaks.topic AND top_ten.date = streaks.date + 1
)
SELECT topic, first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days,
       min(rank) AS best_rank, CAST(sum(count) AS BIGINT) AS total
FROM streaks GROUP BY topic, first_date
"""


def rising_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the ten largest day-over-day count increases and decreases for each date.

    Columns: date, direction, rank, topic, count, previous_count, change
    """
    return trends.get_top_count_changes(materialize(daily_counts(spark, table_dir)))


BIGGEST_CHANGES_SQL = f"""{RECORD_CTES_SQL},
days AS (SELECT date AS day FROM daily INTERSECT SELECT date + 1 FROM daily),
paired AS (
    SELECT day AS date, topic, count(*) FILTER (dated_named.date = day) AS count,
           count(*) FILTER (dated_named.date < day) AS previous_count
    FROM days JOIN dated_named ON dated_named.date BETWEEN day - 1 AND day GROUP BY day, topic
),
changes AS (
    SELECT *, count - previous_count AS change,
           if(count > previous_count, 'up', 'down') AS direction
    FROM paired WHERE count <> previous_count
)
SELECT date, direction, {row_number_sql("date, direction", "abs(change) DESC, topic")} AS rank,
       topic, count, previous_count, change
FROM changes QUALIFY rank <= 10
"""


def topic_bursts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect days when a topic's share is at least three times its trailing 14-day baseline.

    Columns: date, topic, count, expected
    """
    totals_df = materialize(load_daily_totals(spark, table_dir))
    return trends.detect_bursts(daily_counts(spark, table_dir), totals_df)


BURSTS_SQL = f"""{RECORD_CTES_SQL},
compared AS (
    SELECT date, topic, count, records,
           (SELECT coalesce(sum(count), 0) FROM daily WHERE topic = today.topic
               AND date BETWEEN today.date - 14 AND today.date - 1) AS baseline_count,
           (SELECT sum(records) FROM totals
             WHERE date BETWEEN today.date - 14 AND today.date - 1) AS baseline_records
    FROM daily AS today JOIN totals USING (date) WHERE count >= 5
)
SELECT date, topic, count, baseline_count * records / baseline_records AS expected
FROM compared WHERE count * baseline_records >= 3 * baseline_count * records
"""


def distinctive_daily_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each day's ten most distinctive topics, down-weighting those that are always popular.

    The score is the squared daily count divided by the topic's total count.

    Columns: date, rank, topic, count, total, score
    """
    return trends.get_distinctive_topics(daily_counts(spark, table_dir))


DISTINCTIVE_TOPICS_SQL = f"""{RECORD_CTES_SQL},
scored AS (
    SELECT *, count * count / total AS score
    FROM daily JOIN (SELECT topic, count(*) AS total FROM dated_named GROUP BY topic) USING (topic)
)
SELECT date, {row_number_sql("date", "score DESC, count DESC, topic")} AS rank,
       topic, count, total, score
FROM scored QUALIFY rank <= 10
"""


def topic_lifetimes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarize each topic's first and last appearance, frequency and peak.

    ``longest_gap`` is the maximum number of consecutive inactive days between two active days.

    Columns: topic, first_date, last_date, active_days, total, peak_date, peak_count, longest_gap
    """
    return trends.compute_topic_lifetimes(daily_counts(spark, table_dir))


LIFETIMES_SQL = f"""{RECORD_CTES_SQL}
SELECT topic, min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) AS INTEGER) AS active_days, CAST(sum(count) AS BIGINT) AS total,
       first(date ORDER BY count DESC, date) AS peak_date, max(count) AS peak_count,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM (SELECT *, date - lag(date) OVER (PARTITION BY topic ORDER BY date) - 1 AS gap FROM daily)
GROUP BY topic
"""


def top_topic_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build a gap-filled daily time series for every topic that has reached the top ten.

    Includes the topic's share of articles and a seven-day moving average of its count.

    Columns: topic, date, count, share, week_mean
    """
    return trends.build_top_topic_series(
        materialize(daily_counts(spark, table_dir)),
        materialize(load_daily_totals(spark, table_dir)),
    )


TOP_TOPIC_SERIES_SQL = f"""{RECORD_CTES_SQL},
calendar AS (SELECT {date_range_sql("min(date)", "max(date)")} AS date FROM totals),
filled AS (
    SELECT topic, date, coalesce(count, 0) AS count, records
    FROM (SELECT DISTINCT topic FROM top_ten) CROSS JOIN calendar
    LEFT JOIN daily USING (topic, date) LEFT JOIN totals USING (date)
)
SELECT topic, date, count, count / records AS share,
       avg(count) OVER (PARTITION BY topic ORDER BY date ROWS 6 PRECEDING) AS week_mean
FROM filled
"""


def daily_attention_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarize each day's article volume, new topics, topic concentration and top ten share.

    Columns: date, records, topics, new_topics, single_topics, top_ten_share, effective_topics
    """
    counts_df = materialize(daily_counts(spark, table_dir))
    return trends.summarize_daily_attention(
        counts_df, load_daily_totals(spark, table_dir)
    )


ATTENTION_SUMMARY_SQL = f"""{RECORD_CTES_SQL},
shares AS (
    SELECT *, count / sum(count) OVER (PARTITION BY date) AS p, {row_number_sql("date")} AS place,
           date = min(date) OVER (PARTITION BY topic) AS is_new
    FROM daily
)
SELECT date, records, count(*) AS topics, count(*) FILTER (is_new) AS new_topics,
       count(*) FILTER (count = 1) AS single_topics, sum(p) FILTER (place <= 10) AS top_ten_share,
       1 / sum(p * p) AS effective_topics
FROM shares JOIN totals USING (date) GROUP BY date, records
"""
