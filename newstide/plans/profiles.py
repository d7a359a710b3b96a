"""Data profiling of record fields and aggregation of content scores."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators.profiles import aggregate_content_scores, profile_fields
from newstide.plans.inputs import dated_records, news_records
from newstide.plans.sql import RECORDS_SQL, RECORD_CTES_SQL
from newstide.schema import RECORD_FIELDS


def record_field_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and size of each of the 27 fields by arrival month.

    Columns: month, field, records, missing, distinct_values, total_bytes, longest_bytes,
    top_value, top_count
    """
    return profile_fields(news_records(spark, table_dir))


_FIELD_VALUES_SQL = ", ".join(
    f"nullif(CAST({name} AS VARCHAR), '')" for name in RECORD_FIELDS
)
FIELD_PROFILE_SQL = f"""
WITH cells AS (
    SELECT CAST(date_trunc('month', arrived_at) AS DATE) AS month,
           unnest({list(RECORD_FIELDS)}) AS field, unnest([{_FIELD_VALUES_SQL}]) AS value
    FROM ({RECORDS_SQL})
),
counted AS (SELECT *, count(value) OVER (PARTITION BY month, field, value) AS uses FROM cells)
SELECT month, field, count(*) AS records, count(*) - count(value) AS missing,
       count(DISTINCT value) AS distinct_values,
       CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS total_bytes,
       coalesce(max(strlen(value)), 0) AS longest_bytes,
       first(value ORDER BY uses DESC, value) AS top_value, max(uses) AS top_count
FROM counted GROUP BY month, field
"""


def daily_content_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Aggregate the content scores in the delimited ``gcam`` field by date and code.

    Columns: date, code, records, total, per_thousand_words
    """
    return aggregate_content_scores(dated_records(spark, table_dir))


CONTENT_SCORES_SQL = f"""{RECORD_CTES_SQL},
items AS (
    SELECT date, row_id, unnest(parts) AS item, generate_subscripts(parts, 1) AS place
    FROM (SELECT date, row_id, string_split(gcam, ',') AS parts FROM dated)
),
scores AS (
    SELECT date, row_id, split_part(item, ':', 1) AS code,
           arg_max(TRY_CAST(split_part(item, ':', 2) AS DOUBLE), place) AS value
    FROM items WHERE regexp_full_match(item, '[^:]+:-?[0-9]+([.][0-9]+)?') GROUP BY 1, 2, 3
),
sized AS (SELECT date, row_id, value AS words FROM scores WHERE code = 'wc' AND value > 0),
daily_words AS (SELECT date, sum(words) AS words FROM sized GROUP BY date)
SELECT date, code, count(*) AS records, sum(value) AS total,
       1000 * total / any_value(words) AS per_thousand_words
FROM scores SEMI JOIN sized USING (row_id) JOIN daily_words USING (date)
WHERE code <> 'wc' GROUP BY date, code
"""
