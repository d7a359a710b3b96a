"""Top topics by outlet, country and entity type, with their tone and leading articles."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators import breakdowns, outlets
from newstide.operators.ranking import top_topics
from newstide.plans.inputs import daily_counts, dated_records, news_records
from newstide.plans.sql import TOPICS_SQL, RECORD_CTES_SQL, row_number_sql

_OUTLET_CTES_SQL = f"""{RECORD_CTES_SQL},
carried AS (
    SELECT lower(source_common_name) AS outlet, time, topic
    FROM named WHERE source_common_name <> ''
)"""


def outlet_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each news outlet's top ten topics per month, with their share of its articles.

    The outlet is the lowercased source name. Articles without one are excluded.

    Columns: outlet, month, rank, topic, count, share
    """
    return outlets.get_monthly_top_topics_by_outlet(dated_records(spark, table_dir))


OUTLET_TOP_SQL = f"""{_OUTLET_CTES_SQL},
monthly AS (
    SELECT outlet, CAST(date_trunc('month', time) AS DATE) AS month, topic, count(*) AS count
    FROM carried GROUP BY ALL
),
sizes AS (
    SELECT lower(source_common_name) AS outlet, CAST(date_trunc('month', time) AS DATE) AS month,
           count(*) AS records
    FROM dated GROUP BY ALL
)
SELECT outlet, month, {row_number_sql("outlet, month")} AS rank, topic, count, count / records AS share
FROM monthly JOIN sizes USING (outlet, month) QUALIFY rank <= 10
"""


def daily_top_by_outlets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the daily top ten topics by distinct outlet count.

    Counting outlets prevents a single high-volume source from dominating the ranking.

    Columns: date, rank, topic, outlets, count
    """
    return outlets.get_top_topics_by_outlet_count(dated_records(spark, table_dir))


TOP_BY_OUTLETS_SQL = f"""{_OUTLET_CTES_SQL},
reach AS (
    SELECT CAST(time AS DATE) AS date, topic, count(DISTINCT outlet) AS outlets, count(*) AS count
    FROM carried WHERE time IS NOT NULL GROUP BY ALL
)
SELECT date, {row_number_sql("date", "outlets DESC, count DESC, topic")} AS rank, topic, outlets, count
FROM reach QUALIFY rank <= 10
"""


def topic_spread(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report which outlet covered each topic first and how quickly others followed.

    Only topics covered by at least five outlets are included.

    Columns: topic, outlets, first_outlet, first_time, seconds_to_fifth, first_day_outlets
    """
    return outlets.compute_pickup_speed(dated_records(spark, table_dir))


TOPIC_SPREAD_SQL = f"""{_OUTLET_CTES_SQL},
pickups AS (
    SELECT *, {row_number_sql("topic", "time, outlet")} AS place,
           min(time) OVER (PARTITION BY topic) AS first_time
    FROM (SELECT topic, outlet, min(time) AS time FROM carried WHERE time IS NOT NULL GROUP BY ALL)
)
SELECT topic, count(*) AS outlets, min(outlet) FILTER (place = 1) AS first_outlet, first_time,
       date_diff('second', first_time, min(time) FILTER (place = 5)) AS seconds_to_fifth,
       count(*) FILTER (time < first_time + INTERVAL 24 HOUR) AS first_day_outlets
FROM pickups GROUP BY topic, first_time HAVING count(*) >= 5
"""


def similar_outlets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the five most similar outlets for each outlet, by overlap of their top ten topics.

    Two outlets must share at least three of their top topics.

    Columns: outlet, rank, other_outlet, shared
    """
    return outlets.find_similar_outlets(news_records(spark, table_dir))


SIMILAR_OUTLETS_SQL = f"""{_OUTLET_CTES_SQL},
agendas AS (
    SELECT outlet, topic FROM carried GROUP BY outlet, topic
    QUALIFY {row_number_sql("outlet", "count(*) DESC, topic")} <= 10
),
compared AS (
    SELECT own.outlet, other.outlet AS other_outlet, CAST(count(*) AS INTEGER) AS shared
    FROM agendas AS own JOIN agendas AS other USING (topic)
    WHERE own.outlet <> other.outlet GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT outlet, {row_number_sql("outlet", "shared DESC, other_outlet")} AS rank, other_outlet, shared
FROM compared QUALIFY rank <= 5
"""


def country_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the weekly top ten topics in articles about each country.

    An article counts once for each distinct country in its locations.

    Columns: country, week_start, rank, topic, count
    """
    return breakdowns.top_by_country(dated_records(spark, table_dir))


COUNTRY_TOP_SQL = f"""{RECORD_CTES_SQL},
placed AS (
    SELECT upper(split_part(unnest(string_split(locations, ';')), '#', 3)) AS country,
           CAST(date_trunc('week', date) AS DATE) AS week_start, topic, row_id
    FROM dated_named
),
weekly AS (
    SELECT country, week_start, topic, count(DISTINCT row_id) AS count
    FROM placed WHERE country <> '' GROUP BY ALL
)
SELECT country, week_start, {row_number_sql("country, week_start")} AS rank, topic, count
FROM weekly QUALIFY rank <= 10
"""


def daily_top_entities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the daily top ten persons, organizations and themes.

    Columns: kind, date, rank, name, count
    """
    return breakdowns.top_entities(dated_records(spark, table_dir))


TOP_ENTITIES_SQL = f"""{RECORD_CTES_SQL},
lists AS (
    SELECT 'person' AS kind, date, v2_persons AS all_names FROM dated
    UNION ALL SELECT 'organization', date, v2_organizations FROM dated
    UNION ALL SELECT 'theme', date, v2_themes FROM dated
),
entities AS (
    SELECT *, count(*) AS count
    FROM (SELECT kind, date, unnest(list_distinct({TOPICS_SQL})) AS name FROM lists)
    WHERE name <> '' GROUP BY ALL
)
SELECT kind, date, {row_number_sql("kind, date", "count DESC, name")} AS rank, name, count
FROM entities QUALIFY rank <= 10
"""


def top_topic_tone(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarize the tone (sentiment) of the articles on each day's top ten topics.

    An article counts as ``rated`` if the first value in its tone field is a plain decimal.

    Columns: date, rank, topic, count, rated, negative, mean_tone
    """
    return breakdowns.top_with_tone(dated_records(spark, table_dir))


TOP_TOPIC_TONE_SQL = f"""{RECORD_CTES_SQL},
toned AS (
    SELECT date, topic, split_part(v2_tone, ',', 1) AS figure,
           CASE WHEN regexp_full_match(figure, '-?[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(figure AS DOUBLE) END AS tone
    FROM dated_named
)
SELECT date, rank, topic, count, count(tone) AS rated, count(*) FILTER (tone < 0) AS negative,
       avg(tone) AS mean_tone
FROM top_ten JOIN toned USING (date, topic) GROUP BY date, rank, topic, count
"""


def top_topic_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the three articles with the most mentions of each daily top topic.

    Columns: date, topic, position, document_identifier, mentions
    """
    rankings = top_topics(daily_counts(spark, table_dir))
    return breakdowns.top_articles(dated_records(spark, table_dir), rankings)


LEADING_ARTICLES_SQL = f"""{RECORD_CTES_SQL},
articles AS (
    SELECT date, topic, document_identifier,
           CAST(max(len(list_filter(topics, lambda item: item = topic))) AS INTEGER) AS mentions
    FROM top_ten JOIN dated_named USING (date, topic)
    WHERE document_identifier <> '' GROUP BY date, topic, document_identifier
)
SELECT date, topic, {row_number_sql("date, topic", "mentions DESC, document_identifier")} AS position,
       document_identifier, mentions
FROM articles QUALIFY position <= 3
"""
