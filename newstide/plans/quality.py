"""Data quality checks on the input and reconciliation of results across jobs."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators.counting import count_mentions_and_records
from newstide.operators.quality import (
    summarize_date_parsing,
    count_line_defects,
    count_name_list_defects,
)
from newstide.operators.ranking import compare_ranking_rules
from newstide.operators.records import parse_record_lines, with_date
from newstide.plans.inputs import dated_records, news_records
from newstide.plans.sql import PARSE_TIME_SQL, LINE_CTES_SQL, RECORD_CTES_SQL
from newstide.sources.tables import read_table
from newstide.storage.workspace import materialize


def line_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the lines in each input file that the jobs would drop, misparse or double-count.

    Lines are classified by field count as too short (under 24), incomplete (24 to 26), complete
    (27) or too long (over 27).

    Columns: file_name, lines, too_short, incomplete, complete, too_long, bad_time, no_names,
    leading_quote, repeats
    """
    return count_line_defects(read_table(spark, table_dir, "record_lines"))


LINE_QUALITY_SQL = f"""
WITH split AS (SELECT *, string_split(line_text, chr(9)) AS fields FROM record_lines),
measured AS (SELECT *, len(fields) AS width, fields[2] AS date_text FROM split)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (width < 24) AS too_short,
       count(*) FILTER (width BETWEEN 24 AND 26) AS incomplete,
       count(*) FILTER (width = 27) AS complete,
       count(*) FILTER (width > 27) AS too_long,
       count(*) FILTER (width >= 24 AND {PARSE_TIME_SQL} IS NULL) AS bad_time,
       count(*) FILTER (width >= 24 AND fields[24] = '') AS no_names,
       count(*) FILTER (len(list_filter(fields, lambda field: field LIKE '"%')) > 0)
           AS leading_quote,
       count(*) - count(DISTINCT line_text) AS repeats
FROM measured GROUP BY file_name
"""


def date_reading_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare dates extracted by substring with dates from parsing the full timestamp.

    The verdict is missing, too_short, valid, day_only (valid date in an invalid timestamp) or
    no_day.

    Columns: cut_date, verdict, parsed_date, records
    """
    return summarize_date_parsing(news_records(spark, table_dir))


DATE_PARSING_SQL = f"""{RECORD_CTES_SQL}
SELECT CASE WHEN length(date_text) >= 8
            THEN concat_ws('-', date_text[1:4], date_text[5:6], date_text[7:8])
            ELSE '' END AS cut_date,
       CASE WHEN coalesce(date_text, '') = '' THEN 'missing'
            WHEN length(date_text) < 8 THEN 'too_short'
            WHEN time IS NOT NULL THEN 'valid'
            WHEN regexp_matches(date_text, '^[0-9]{{8}}') AND date_text >= '0001'
             AND try_strptime(date_text[1:8], '%Y%m%d') IS NOT NULL THEN 'day_only'
            ELSE 'no_day' END AS verdict,
       CAST(time AS DATE) AS parsed_date, count(*) AS records
FROM parsed GROUP BY 1, 2, 3
"""


def name_list_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the name list defects per day that cause mention and article counts to differ.

    Columns: date, records, no_list, items, empty_topics, repeats, no_number, longest_list
    """
    return count_name_list_defects(dated_records(spark, table_dir))


NAME_LIST_DEFECTS_SQL = f"""{RECORD_CTES_SQL},
items AS (
    SELECT row_id, len(topics) AS size, unnest(topics) AS topic,
           unnest(string_split(all_names, ';')) AS item
    FROM dated WHERE all_names <> ''
)
SELECT date, count(DISTINCT row_id) AS records, count(*) - count(item) AS no_list,
       count(item) AS items, count(*) FILTER (topic = '') AS empty_topics,
       count(*) FILTER (topic <> '')
           - count(DISTINCT (row_id, topic)) FILTER (topic <> '') AS repeats,
       count(*) FILTER (NOT regexp_matches(item, ',[0-9]{{1,9}}$')) AS no_number,
       CAST(coalesce(max(size), 0) AS INTEGER) AS longest_list
FROM dated LEFT JOIN items USING (row_id) GROUP BY date
"""


def top_list_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare the daily top topics of the mentions job and the levels job, with both counts.

    Columns: date, topic, mentions, records, in_mention_list, in_level_list
    """
    records = with_date(
        parse_record_lines(read_table(spark, table_dir, "record_lines"))
    )
    return compare_ranking_rules(
        materialize(count_mentions_and_records(records, keep_empty_topic=True))
    )


LIST_COMPARISON_SQL = f"""{LINE_CTES_SQL},
measures AS (
    SELECT date, topic, count(*) AS mentions, count(DISTINCT row_id) FILTER (topic <> '') AS records
    FROM (SELECT date, row_id, unnest(topics) AS topic FROM dated) GROUP BY date, topic
)
SELECT *, rank() OVER (PARTITION BY date ORDER BY mentions DESC) <= 10 AS in_mention_list,
       records > 0 AND dense_rank() OVER (PARTITION BY date ORDER BY records DESC) <= 10
           AND topic = min(topic) OVER (PARTITION BY date, records) AS in_level_list
FROM measures QUALIFY in_mention_list OR in_level_list
"""
