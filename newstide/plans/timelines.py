"""Queries for the timeline page: publishing its feed, parsing stored feeds and building views."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newstide.jobs.archives import repair_feeds
from newstide.jobs.backfill import group_files_by_month
from newstide.jobs.ingest import read_ingested_records, run_ingest
from newstide.jobs.publish import publish_feed, publish_page, run_timeline
from newstide.operators.feeds import (
    build_axis_ticks,
    build_feed_timelines,
    flatten_feed_entries,
    validate_feeds,
    build_zoom_panes,
)
from newstide.operators.timeline import build_zoom_window
from newstide.plans.inputs import archived_files, news_records
from newstide.plans.sql import (
    DAILY_CTES_SQL,
    ENTRY_LIST_SQL,
    MATCHES_SCHEMA_SQL,
    LINES_SQL,
    LINE_CTES_SQL,
    RECORD_CTES_SQL,
    date_range_sql,
    parse_iso_date_sql,
    json_count_sql,
    json_array_sql,
    json_topic_sql,
)
from newstide.schema import INT_ENTRIES_TYPE, RECORD_FILE_SUFFIX
from newstide.sources.record_files import file_names, read_lines
from newstide.sources.replay import with_record_file_suffix, restore_files
from newstide.sources.results import read_feed
from newstide.sources.tables import read_table
from newstide.storage.workspace import new_scratch_path, scratch_folder

_LABEL_SQL = (
    "lpad(CAST(day(date) AS VARCHAR), 2, ' ') || strftime(date, ' %b %Y') AS label"
)
_TOPIC_COLUMNS_SQL = ", ".join(
    f"coalesce(topics[{position}], '') AS t{position}" for position in range(1, 11)
)
_TICK_STEPS_SQL = "(VALUES (1), (2), (7), (30), (90), (365)) AS choices(step)"
_IS_TICK_SQL = """CASE step_days
    WHEN 1 THEN true
    WHEN 2 THEN day(date) % 2 = 1
    WHEN 7 THEN dayname(date) = 'Sunday'
    WHEN 30 THEN day(date) = 1
    WHEN 90 THEN day(date) = 1 AND month(date) IN (1, 4, 7, 10)
    ELSE dayofyear(date) = 1 END"""

_FEED_CTES_SQL = f"""
WITH arrays AS (
    SELECT feed_id, {json_array_sql("document")} AS elements
    FROM (SELECT feed_id, TRY_CAST(body AS JSON) AS document FROM archive_feeds)
),
readable AS (
    SELECT * FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
),
objects AS (
    SELECT feed_id, place, {parse_iso_date_sql("coalesce(item ->> 'date', item ->> 'data')")} AS date,
           (item ->> 'date') IS NULL AND (item ->> 'data') IS NOT NULL AS named_data,
           {json_array_sql("item -> 'result'")} AS entries,
           list_transform(entries, lambda e: {json_topic_sql("e")}) AS topics,
           list_transform(entries, lambda e: {json_count_sql("e")}) AS counts
    FROM (
        SELECT feed_id, unnest(elements) AS item, generate_subscripts(elements, 1) AS place
        FROM readable
    )
),
days AS (
    SELECT * FROM objects WHERE date IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY feed_id, date)
),
calendar AS (
    SELECT feed_id, max(date) - min(date) AS span, {date_range_sql("min(date)", "max(date)")} AS date
    FROM days GROUP BY feed_id
)"""


def feed_publish_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publish all daily top tens as a single JSON feed for the page and read it back.

    Columns: position, date, result
    """
    feed_path = publish_feed(news_records(spark, table_dir), new_scratch_path(spark))
    return read_feed(spark, feed_path, entries=INT_ENTRIES_TYPE)


PUBLISHED_FEED_SQL = f"""{RECORD_CTES_SQL}
SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position, date,
       {ENTRY_LIST_SQL} AS result
FROM top_ten GROUP BY date
"""


def lines_to_timeline_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build a gap-filled timeline from record files, via daily JSON results and the page feed.

    Columns: date, label, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10
    """
    with archived_files(spark, table_dir) as input_dir:
        return run_timeline(spark, input_dir, "*", new_scratch_path(spark))


TIMELINE_FROM_LINES_SQL = f"""{LINE_CTES_SQL},
lists AS (SELECT date, list(topic ORDER BY rank) AS topics FROM top_ten GROUP BY date),
calendar AS (SELECT {date_range_sql("min(date)", "max(date)")} AS date FROM lists)
SELECT date, {_LABEL_SQL}, {_TOPIC_COLUMNS_SQL} FROM calendar LEFT JOIN lists USING (date)
"""


def ingest_to_page_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest records into a typed table month by month, then publish the page's timeline.

    The first month is re-ingested at the end. Ingestion is idempotent, so the result is unchanged.

    Columns: date, records, result
    """
    with scratch_folder(spark) as scratch_dir:
        input_dir = new_scratch_path(spark, scratch_dir)
        table_path = new_scratch_path(spark, scratch_dir)
        restore_files(
            with_record_file_suffix(read_table(spark, table_dir, "record_lines")),
            input_dir,
        )
        input_files = file_names(read_lines(spark, input_dir))
        months = list(
            group_files_by_month(
                name.removesuffix(RECORD_FILE_SUFFIX) for name in input_files
            )
        )
        for month in months + months[:1]:
            run_ingest(spark, input_dir, re.escape(month) + "*", table_path)
        timeline_df = publish_page(
            read_ingested_records(spark, table_path), new_scratch_path(spark)
        )
    return timeline_df.withColumn(
        "result", timeline_df["result"].cast(INT_ENTRIES_TYPE)
    )


PAGE_FROM_ACCEPTED_LINES_SQL = f"""
WITH source AS (SELECT * FROM ({LINES_SQL}) WHERE {MATCHES_SCHEMA_SQL}), {DAILY_CTES_SQL},
lists AS (SELECT date, {ENTRY_LIST_SQL} AS result FROM top_ten GROUP BY date),
calendar AS (SELECT {date_range_sql("min(date)", "max(date)")} AS date FROM lists)
SELECT date, coalesce(records, 0) AS records, coalesce(result, []) AS result
FROM calendar LEFT JOIN lists USING (date) LEFT JOIN totals USING (date)
"""


def timeline_zoom_window(
    spark: SparkSession,
    table_dir: str,
    first_day: date = date(2020, 1, 21),
    last_day: date = date(2020, 2, 18),
    step_days: int = 2,
) -> DataFrame:
    """Build a zoomed timeline view with ten positions for each displayed date in the range.

    Unfilled positions are padded with topic ``''`` and a null count.

    Columns: date, position, label, topic, count
    """
    return build_zoom_window(
        news_records(spark, table_dir), first_day, last_day, step_days
    )


ZOOM_WINDOW_SQL = f"""{RECORD_CTES_SQL},
shown AS (SELECT {date_range_sql("DATE '2020-01-21'", "DATE '2020-02-18'", 2)} AS date),
grid AS (SELECT date, CAST(unnest(range(1, 11)) AS INTEGER) AS rank FROM shown)
SELECT date, rank AS position, {_LABEL_SQL}, coalesce(topic, '') AS topic, count
FROM grid LEFT JOIN top_ten USING (date, rank)
"""


def feed_timeline_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build a gap-filled daily timeline for each stored feed, with ten topic columns.

    Columns: feed_id, date, label, t1, t2, t3, t4, t5, t6, t7, t8, t9, t10
    """
    return build_feed_timelines(read_table(spark, table_dir, "archive_feeds"))


FEED_TIMELINES_SQL = f"""{_FEED_CTES_SQL}
SELECT feed_id, date, {_LABEL_SQL}, {_TOPIC_COLUMNS_SQL}
FROM calendar LEFT JOIN days USING (feed_id, date)
"""


def feed_entries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flatten the stored feeds into a table of dates, topics and counts.

    If a feed has duplicate dates, the last object is kept. Entry order is preserved.

    Columns: feed_id, date, position, topic, count
    """
    return flatten_feed_entries(read_table(spark, table_dir, "archive_feeds"))


FEED_ENTRIES_SQL = f"""{_FEED_CTES_SQL}
SELECT feed_id, date, CAST(generate_subscripts(topics, 1) AS INTEGER) AS position,
       unnest(topics) AS topic, unnest(counts) AS count
FROM days
"""


def feed_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validate each stored feed against the page's expected format and report its date range.

    The metrics count JSON objects in the feed, and are all null if the feed cannot be parsed.

    Columns: feed_id, readable, objects, named_data, bad_days, no_result, unsorted, repeated_days,
    first_day, last_day
    """
    return validate_feeds(read_table(spark, table_dir, "archive_feeds"))


FEED_VALIDATION_SQL = f"""{_FEED_CTES_SQL},
checked AS (
    SELECT feed_id, CAST(count(place) AS INTEGER) AS objects,
           CAST(count(place) FILTER (named_data) AS INTEGER) AS named_data,
           CAST(count(place) - count(date) AS INTEGER) AS bad_days,
           CAST(count(place) - count(entries) AS INTEGER) AS no_result,
           CAST(count(place) FILTER (
               len(list_filter(counts, lambda count, i: counts[i + 1] > count)) > 0
           ) AS INTEGER) AS unsorted,
           CAST(count(date) - count(DISTINCT date) AS INTEGER) AS repeated_days,
           min(date) AS first_day, max(date) AS last_day
    FROM readable LEFT JOIN objects USING (feed_id) GROUP BY feed_id
)
SELECT feed_id, objects IS NOT NULL AS readable, checked.* EXCLUDE (feed_id)
FROM archive_feeds LEFT JOIN checked USING (feed_id)
"""


def feed_axis_ticks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return about ten axis ticks for each stored feed's initial view, each with its top topic.

    Columns: feed_id, date, step_days, top_topic
    """
    return build_axis_ticks(read_table(spark, table_dir, "archive_feeds"))


AXIS_TICKS_SQL = f"""{_FEED_CTES_SQL},
steps AS (
    SELECT feed_id, arg_min(step, abs(ln(greatest(span, 1) / 10 / step))) AS step_days
    FROM calendar, {_TICK_STEPS_SQL} GROUP BY feed_id
)
SELECT feed_id, date, step_days, coalesce(topics[1], '') AS top_topic
FROM calendar JOIN steps USING (feed_id) LEFT JOIN days USING (feed_id, date)
WHERE {_IS_TICK_SQL}
"""


def feed_zoom_views(
    spark: SparkSession, table_dir: str, zooms: Sequence[int] = (2, 4, 8)
) -> DataFrame:
    """Split each stored feed into equal panes per zoom level, with ten topics per axis tick.

    Columns: feed_id, zoom, pane, date, step_days, topics
    """
    return build_zoom_panes(read_table(spark, table_dir, "archive_feeds"), zooms)


ZOOM_PANES_SQL = f"""{_FEED_CTES_SQL},
panes AS (
    SELECT feed_id, zoom, CAST(unnest(range(1, zoom + 1)) AS INTEGER) AS pane, first_day, step_days
    FROM (
        SELECT feed_id, zoom, min(date) AS first_day,
               arg_min(step, abs(ln(greatest(span, 1) / zoom / 10 / step))) AS step_days
        FROM calendar, {_TICK_STEPS_SQL}, (VALUES (2), (4), (8)) AS zooms(zoom) GROUP BY feed_id, zoom
    )
)
SELECT feed_id, zoom, pane, date, step_days,
       list_transform(range(1, 11), lambda n: coalesce(days.topics[n], '')) AS topics
FROM calendar JOIN panes USING (feed_id) LEFT JOIN days USING (feed_id, date)
WHERE (date - first_day) * zoom BETWEEN (pane - 1) * span AND pane * span AND {_IS_TICK_SQL}
"""


def feed_repair_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Normalize every parseable stored feed to the format the timeline page requires.

    Columns: feed_id, body
    """
    return repair_feeds(
        read_table(spark, table_dir, "archive_feeds"), new_scratch_path(spark)
    )
