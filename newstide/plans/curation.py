"""Topic normalization, alias resolution, stop list filtering and lookup table suggestions."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators.curation import find_boilerplate_names, find_unaliased_variants
from newstide.operators.ranking import top_topics
from newstide.operators.spellings import (
    count_canonical_topics,
    build_canonical_names,
    count_normalized_topics,
)
from newstide.plans.inputs import dated_records, news_records
from newstide.plans.sql import RECORD_CTES_SQL, row_number_sql
from newstide.sources.tables import read_table

_NORMALIZED_TOPIC_SQL = (
    r"trim(regexp_replace(lower(nfc_normalize(topic)), '[\t-\r\x85\pZ]+', ' ', 'g'))"
)

_ALIAS_CTES_SQL = f"""{RECORD_CTES_SQL},
links AS (
    SELECT unnest([topic, same_as]) AS a, unnest([same_as, topic]) AS b
    FROM topic_aliases WHERE topic <> '' AND same_as <> ''
),
reached(spelling, other) AS (
    SELECT topic, topic FROM named
    UNION SELECT spelling, b FROM reached JOIN links ON a = other
)"""


def _load_canonical_names(spark: SparkSession, table_dir: str) -> DataFrame:
    return build_canonical_names(
        read_table(spark, table_dir, "topic_aliases"),
        read_table(spark, table_dir, "stop_topics"),
    )


def normalized_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the daily top ten topics after normalizing case, whitespace and Unicode form.

    Columns: date, rank, topic, count, spellings
    """
    return top_topics(count_normalized_topics(dated_records(spark, table_dir)))


NORMALIZED_TOP_SQL = f"""{RECORD_CTES_SQL},
folded AS (SELECT date, row_id, topic AS spelling, {_NORMALIZED_TOPIC_SQL} AS name FROM dated_named),
merged AS (
    SELECT date, name AS topic, count(DISTINCT row_id) AS count,
           CAST(count(DISTINCT spelling) AS INTEGER) AS spellings
    FROM folded WHERE name <> '' GROUP BY date, name
)
SELECT date, {row_number_sql("date")} AS rank, topic, count, spellings FROM merged QUALIFY rank <= 10
"""


def curated_top_topics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the daily top ten topics after resolving aliases and applying the stop list.

    An alias group's canonical name is its shortest spelling. An article counts once per group.

    Columns: date, rank, topic, count
    """
    canonical_names = _load_canonical_names(spark, table_dir)
    return top_topics(
        count_canonical_topics(dated_records(spark, table_dir), canonical_names)
    )


CURATED_TOP_SQL = f"""{_ALIAS_CTES_SQL},
curated AS (
    SELECT spelling, first(other ORDER BY length(other), other) AS name
    FROM reached LEFT JOIN stop_topics ON topic = other GROUP BY spelling HAVING count(topic) = 0
),
merged AS (
    SELECT date, name AS topic, count(DISTINCT row_id) AS count
    FROM dated_named JOIN curated ON spelling = dated_named.topic GROUP BY date, name
)
SELECT date, {row_number_sql("date")} AS rank, topic, count FROM merged QUALIFY rank <= 10
"""


def alias_suggestions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find spelling variants that the alias table does not yet link to their most frequent form.

    Columns: topic, same_as, records, same_as_records
    """
    return find_unaliased_variants(
        news_records(spark, table_dir), _load_canonical_names(spark, table_dir)
    )


UNLINKED_VARIANTS_SQL = f"""{_ALIAS_CTES_SQL},
spellings AS (SELECT topic, {_NORMALIZED_TOPIC_SQL} AS form, count(*) AS records FROM named GROUP BY topic),
paired AS (
    SELECT topic, first(topic) OVER by_use AS same_as, records,
           first(records) OVER by_use AS same_as_records
    FROM spellings WHERE form <> ''
    WINDOW by_use AS (PARTITION BY form ORDER BY records DESC, topic)
)
SELECT * FROM paired ANTI JOIN reached ON spelling = topic AND other = same_as
"""


def stop_topic_suggestions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find likely boilerplate: names that are frequent in one outlet's articles but rare elsewhere.

    Columns: topic, outlet, count, share, share_elsewhere, is_stopped
    """
    stop_topics = read_table(spark, table_dir, "stop_topics")
    return find_boilerplate_names(news_records(spark, table_dir), stop_topics)


BOILERPLATE_TOPICS_SQL = f"""{RECORD_CTES_SQL},
sizes AS (
    SELECT lower(source_common_name) AS outlet, count(*) AS records,
           sum(count(*)) OVER () - count(*) AS other_records,
           count(DISTINCT date_trunc('week', time)) AS outlet_weeks
    FROM parsed WHERE source_common_name <> '' GROUP BY 1
),
carried AS (
    SELECT lower(source_common_name) AS outlet, topic, count(*) AS count,
           sum(count(*)) OVER (PARTITION BY topic) - count(*) AS other_count,
           count(DISTINCT date_trunc('week', time)) AS weeks
    FROM named WHERE source_common_name <> '' GROUP BY 1, 2
)
SELECT topic, outlet, count, count / records AS share,
       coalesce(other_count / nullif(other_records, 0), 0) AS share_elsewhere,
       EXISTS (FROM stop_topics WHERE stop_topics.topic = carried.topic) AS is_stopped
FROM carried JOIN sizes USING (outlet)
WHERE count >= 10 AND share >= 0.25 AND 2 * weeks >= outlet_weeks AND share_elsewhere <= 0.01
"""
