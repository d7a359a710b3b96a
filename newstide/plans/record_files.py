"""Queries that run the raw record file jobs against the archived ``record_lines`` table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newstide.jobs.backfill import backfill_months
from newstide.jobs.daily_top import run_top_levels, run_top_mentions, run_top_topics
from newstide.jobs.ingest import run_ingest
from newstide.operators.records import to_typed_records
from newstide.operators.results import flatten_results
from newstide.plans.inputs import archived_files
from newstide.plans.sql import (
    ENTRY_LIST_SQL,
    MATCHES_SCHEMA_SQL,
    LINE_CTES_SQL,
    row_number_sql,
)
from newstide.schema import ENCODED_RESULT_SCHEMA, INT_ENTRIES_TYPE, RECORD_FIELDS
from newstide.sources.record_files import read_records
from newstide.sources.results import read_results
from newstide.sources.tables import read_table
from newstide.storage.paths import join_path
from newstide.storage.workspace import materialize, new_scratch_path


def daily_top_mentions_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the daily top ten by mentions, including ties, as nested JSON and read it back.

    Empty items are counted as topic ``''``. Lines with an invalid timestamp are grouped under a
    null date.

    Columns: date, result
    """
    output_path = new_scratch_path(spark)
    with archived_files(spark, table_dir) as input_dir:
        run_top_mentions(spark, input_dir, "*", output_path)
    return read_results(spark, output_path, f"date date, result {INT_ENTRIES_TYPE}")


DAILY_TOP_MENTIONS_SQL = f"""{LINE_CTES_SQL},
items AS (SELECT CAST(time AS DATE) AS date, unnest(topics) AS topic FROM parsed),
kept AS (
    SELECT date, topic, count(*) AS count FROM items GROUP BY date, topic
    QUALIFY rank() OVER (PARTITION BY date ORDER BY count(*) DESC) <= 10
)
SELECT date, {ENTRY_LIST_SQL} AS result FROM kept GROUP BY date
"""


def daily_top_levels_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each day's ten highest distinct article counts, with one topic per count.

    The date is sliced from the timestamp string without validation, so invalid dates such as
    2020-99-99 are kept.

    Columns: date, results
    """
    output_path = new_scratch_path(spark)
    with archived_files(spark, table_dir) as input_dir:
        run_top_levels(spark, input_dir, "*", "remote", remote_output=output_path)
    return read_results(spark, output_path, f"date string, results {INT_ENTRIES_TYPE}")


DAILY_TOP_LEVELS_SQL = f"""{LINE_CTES_SQL},
cut AS (
    SELECT concat_ws('-', date_text[1:4], date_text[5:6], date_text[7:8]) AS date, topic,
           count(*) AS count
    FROM named WHERE length(date_text) >= 8 GROUP BY 1, 2
),
kept AS (
    SELECT date, count, min(topic) AS topic FROM cut GROUP BY date, count
    QUALIFY {row_number_sql("date", "count DESC")} <= 10
)
SELECT date, {ENTRY_LIST_SQL} AS results FROM kept GROUP BY date
"""


def daily_top_ten_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the daily top ten topics by article count, with ties broken by topic.

    The date is returned as the raw string from the JSON output.

    Columns: date, result
    """
    output_path = new_scratch_path(spark)
    with archived_files(spark, table_dir) as input_dir:
        run_top_topics(spark, input_dir, "*", output_path, length=10)
    return read_results(spark, output_path, f"date string, result {INT_ENTRIES_TYPE}")


DAILY_TOP_TEN_SQL = f"""{LINE_CTES_SQL}
SELECT CAST(date AS VARCHAR) AS date, {ENTRY_LIST_SQL} AS result FROM top_ten GROUP BY 1
"""


def encoded_results_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the daily top ten in the legacy format, where each entry is a JSON-encoded string.

    Columns: date, result
    """
    output_path = new_scratch_path(spark)
    with archived_files(spark, table_dir) as input_dir:
        run_top_topics(spark, input_dir, "*", output_path, encoded=True)
    return read_results(spark, output_path, ENCODED_RESULT_SCHEMA)


ENCODED_RESULTS_SQL = f"""{LINE_CTES_SQL}
SELECT date,
       list(CAST(json_object('topic', topic, 'count', count) AS VARCHAR) ORDER BY rank) AS result
FROM top_ten GROUP BY date
"""


def selected_files_job(
    spark: SparkSession,
    table_dir: str,
    selectors: Sequence[str] = ("20200123120000", "202001*", "2019*"),
) -> DataFrame:
    """Run the daily top ten job once per file selector and union the results.

    The default selectors match one file, one month and one year. Files are selected by name only,
    so late-arriving records can add dates from before the selected period.

    Columns: selector, date, rank, topic, count
    """
    output_paths = {selector: new_scratch_path(spark) for selector in selectors}
    with archived_files(spark, table_dir, named=True) as input_dir:
        for selector, output_path in output_paths.items():
            run_top_topics(spark, input_dir, selector, output_path)
    result_dfs = [
        flatten_results(read_results(spark, output_path)).select(
            lit(selector).alias("selector"), "*"
        )
        for selector, output_path in output_paths.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs)


SELECTED_FILES_SQL = f"""{LINE_CTES_SQL},
selected AS (
    SELECT selector, date, topic, count(*) AS count
    FROM dated_named JOIN (VALUES ('20200123120000'), ('202001*'), ('2019*')) AS runs(selector)
      ON file_name LIKE replace(selector, '*', '%') || '.gkg.csv'
    GROUP BY selector, date, topic
)
SELECT selector, date, {row_number_sql("selector, date")} AS rank, topic, count
FROM selected QUALIFY rank <= 10
"""


def monthly_backfill_resume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Backfill the daily top ten for all files, stopping after one month and then resuming.

    The result matches that of an uninterrupted run.

    Columns: date, rank, topic, count
    """
    lines_df = read_table(spark, table_dir, "record_lines")
    output_path = new_scratch_path(spark)
    file_names = [name for (name,) in lines_df.select("file_name").distinct().collect()]
    backfill_months(lines_df, file_names, output_path, max_months=1)
    backfill_months(lines_df, file_names, output_path)
    return flatten_results(read_results(spark, join_path(output_path, "lists")))


TOP_TEN_FROM_LINES_SQL = f"{LINE_CTES_SQL} SELECT * FROM top_ten"


def record_ingest_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest lines that match the 27-field schema into a typed table partitioned by day.

    Duplicate lines are kept, and empty fields become null.

    Columns: record_id, date, source_collection, source_common_name, document_identifier, counts,
    v2_counts, themes, v2_themes, locations, v2_locations, persons, v2_persons, organizations,
    v2_organizations, v2_tone, dates, gcam, sharing_image, related_images, social_image_embeds,
    social_video_embeds, quotations, all_names, amounts, translation_info, extras
    """
    with archived_files(spark, table_dir) as input_dir:
        return run_ingest(spark, input_dir, "*", new_scratch_path(spark))


_TEXT_FIELDS_SQL = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(RECORD_FIELDS[3:], 4)
)
ACCEPTED_RECORDS_SQL = f"""{LINE_CTES_SQL}
SELECT nullif(fields[1], '') AS record_id, date,
       TRY_CAST(fields[3] AS INTEGER) AS source_collection, {_TEXT_FIELDS_SQL}
FROM dated WHERE {MATCHES_SCHEMA_SQL}
"""


def quoted_record_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse every non-blank line into 27 typed fields, with double-quote handling enabled.

    An unclosed quote consumes the rest of the line, leaving the remaining fields null.

    Columns: record_id, date, source_collection, source_common_name, document_identifier, counts,
    v2_counts, themes, v2_themes, locations, v2_locations, persons, v2_persons, organizations,
    v2_organizations, v2_tone, dates, gcam, sharing_image, related_images, social_image_embeds,
    social_video_embeds, quotations, all_names, amounts, translation_info, extras
    """
    with archived_files(spark, table_dir) as input_dir:
        return materialize(
            to_typed_records(read_records(spark, input_dir, quoted=True))
        )


def quoted_top_mentions_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each day's most mentioned topics, with double-quote handling as in legacy runs.

    Columns: date, result
    """
    output_path = new_scratch_path(spark)
    with archived_files(spark, table_dir) as input_dir:
        run_top_mentions(spark, input_dir, "*", output_path, quoted=True)
    return read_results(spark, output_path, f"date date, result {INT_ENTRIES_TYPE}")
