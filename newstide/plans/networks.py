"""Topic co-occurrence and graph queries."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators import associations, networks
from newstide.plans.inputs import dated_records, news_records
from newstide.plans.sql import RECORD_CTES_SQL, row_number_sql

_PAIR_CTES_SQL = f"""{RECORD_CTES_SQL},
frequency AS (SELECT topic, count(*) AS records FROM named GROUP BY topic),
paired AS (
    SELECT row_id, one.time, one.topic AS a, other.topic AS b
    FROM named AS one JOIN named AS other USING (row_id) WHERE one.topic <> other.topic
)"""


def daily_top_topic_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each day's ten topic pairs that co-occur in the most articles.

    Columns: date, rank, topic_a, topic_b, count
    """
    return associations.top_pairs(dated_records(spark, table_dir))


TOP_PAIRS_SQL = f"""{_PAIR_CTES_SQL},
pairs AS (
    SELECT CAST(time AS DATE) AS date, a AS topic_a, b AS topic_b, count(*) AS count
    FROM paired WHERE a < b AND time IS NOT NULL GROUP BY ALL
)
SELECT date, {row_number_sql("date", "count DESC, topic_a, topic_b")} AS rank, topic_a, topic_b, count
FROM pairs QUALIFY rank <= 10
"""


def related_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the five most similar topics for each topic, by Jaccard similarity.

    Similarity is the number of articles mentioning both topics divided by the number mentioning
    either. A pair must co-occur in at least three articles.

    Columns: topic, rank, related, together, similarity
    """
    return associations.top_jaccard_partners(news_records(spark, table_dir))


RELATED_TOPICS_SQL = f"""{_PAIR_CTES_SQL},
scored AS (
    SELECT a AS topic, b AS related, together,
           together / (one.records + other.records - together) AS similarity
    FROM (SELECT a, b, count(*) AS together FROM paired GROUP BY a, b HAVING count(*) >= 3)
    JOIN frequency AS one ON one.topic = a JOIN frequency AS other ON other.topic = b
)
SELECT topic, {row_number_sql("topic", "similarity DESC, together DESC, related")} AS rank,
       related, together, similarity
FROM scored QUALIFY rank <= 5
"""


def frequent_topic_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three topics, with their lift.

    An itemset needs a support of at least five articles and 0.1% of all articles with a topic.

    Columns: topics, size, count, lift
    """
    return associations.find_frequent_itemsets(news_records(spark, table_dir))


FREQUENT_SETS_SQL = f"""{_PAIR_CTES_SQL},
corpus AS (SELECT count(DISTINCT row_id) AS total FROM named),
common AS (
    SELECT row_id, topic, records / total AS share, total
    FROM named JOIN frequency USING (topic), corpus WHERE records >= 5 AND records * 1000 >= total
),
sets AS (
    SELECT row_id, [topic] AS members, share, total FROM common
    UNION ALL
    SELECT row_id, list_append(members, topic), sets.share * common.share, sets.total
    FROM sets JOIN common USING (row_id) WHERE len(members) < 3 AND topic > members[-1]
)
SELECT members AS topics, CAST(len(members) AS INTEGER) AS size, count(*) AS count,
       count(*) / total / min(share) AS lift
FROM sets WHERE len(members) > 1
GROUP BY members, total HAVING count(*) >= 5 AND count(*) * 1000 >= total
"""


def weekly_story_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster each week's topics into stories: connected components of the co-occurrence graph.

    Two topics share an edge if they co-occur in at least three articles and have a Jaccard
    similarity of at least 0.2.

    Columns: week_start, topic, story, story_size
    """
    return networks.cluster_weekly_stories(dated_records(spark, table_dir))


WEEKLY_STORIES_SQL = f"""{_PAIR_CTES_SQL},
weekly AS (
    SELECT date_trunc('week', time) AS week, topic, count(*) AS records FROM named GROUP BY ALL
),
together AS (SELECT date_trunc('week', time) AS week, a, b, count(*) AS n FROM paired GROUP BY ALL),
ties AS (
    SELECT together.week, a, b FROM together
    JOIN weekly AS one ON one.week = together.week AND one.topic = a
    JOIN weekly AS other ON other.week = together.week AND other.topic = b
    WHERE n >= 3 AND 5 * n >= one.records + other.records - n
),
reached(week, topic, member) AS (
    SELECT week, a, a FROM ties
    UNION SELECT week, topic, b FROM reached JOIN ties USING (week) WHERE a = member
)
SELECT CAST(week AS DATE) AS week_start, topic, min(member) AS story, count(*) AS story_size
FROM reached GROUP BY week, topic
"""


def topic_centrality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each topic's PageRank in the co-occurrence graph.

    Two topics share an edge if they co-occur in at least three articles. The scores sum to 1.

    Columns: topic, links, score
    """
    return networks.compute_topic_centrality(news_records(spark, table_dir))


def topic_communities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect communities, such as news beats, in the topic co-occurrence graph.

    Every topic that co-occurs with another is assigned to a community. Each community is labeled
    with its most frequent topic.

    Columns: topic, records, community, community_size
    """
    return networks.detect_topic_communities(news_records(spark, table_dir))
