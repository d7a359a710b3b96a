"""Shared DuckDB SQL fragments for the reference queries that define expected results."""


def row_number_sql(partition_by: str, order_by: str = "count DESC, topic") -> str:
    """Return SQL for the 1-based row number within a window partition."""
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER)"


def date_range_sql(start_date: str, end_date: str, step_days: int = 1) -> str:
    """Return SQL that generates a row per step from ``start_date`` to ``end_date``, inclusive."""
    return f"CAST(unnest(generate_series({start_date}, {end_date}, INTERVAL {step_days} DAY)) AS DATE)"


def parse_iso_date_sql(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` string as a date, or null if it is invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {format_check} AND ({expr}) >= '0001' THEN TRY_CAST({expr} AS DATE) END"


def json_array_sql(expr: str) -> str:
    """Return SQL that extracts the elements of a JSON value, or null if it is not an array."""
    return (
        f"CASE WHEN json_type({expr}) = 'ARRAY' THEN json_extract({expr}, '$[*]') END"
    )


def json_topic_sql(entry: str) -> str:
    """Return SQL that extracts a JSON entry's topic, or null if it is not a string."""
    return f"CASE WHEN json_type({entry}, '$.topic') = 'VARCHAR' THEN {entry} ->> 'topic' END"


def json_count_sql(entry: str) -> str:
    """Return SQL that extracts a JSON entry's count as an integer."""
    return f"TRY_CAST(regexp_extract({entry} ->> 'count', '^-?[0-9]+$') AS BIGINT)"


PARSE_TIME_SQL = """
CASE WHEN strftime(try_strptime(date_text, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = date_text
      AND regexp_full_match(date_text, '[0-9]{14}') AND date_text >= '0001'
     THEN try_strptime(date_text, '%Y%m%d%H%M%S') END"""

TOPICS_SQL = "list_transform(string_split(all_names, ';'), lambda item: split_part(item, ',', 1))"

# CTEs that compute the daily top ten. They require a "source" relation with date_text and all_names.
DAILY_CTES_SQL = f"""
parsed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, {PARSE_TIME_SQL} AS time, {TOPICS_SQL} AS topics FROM source
),
dated AS (SELECT *, CAST(time AS DATE) AS date FROM parsed WHERE time IS NOT NULL),
named AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(topics)) AS topic FROM parsed) WHERE topic <> ''
),
dated_named AS (SELECT *, CAST(time AS DATE) AS date FROM named WHERE time IS NOT NULL),
daily AS (SELECT date, topic, count(*) AS count FROM dated_named GROUP BY date, topic),
totals AS (SELECT date, count(*) AS records FROM dated GROUP BY date),
top_ten AS (
    SELECT date, {row_number_sql("date")} AS rank, topic, count FROM daily QUALIFY rank <= 10
)"""

RECORDS_SQL = """
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM news_records"""

LINES_SQL = """
SELECT file_name, fields, fields[2] AS date_text, nullif(fields[24], '') AS all_names
FROM (SELECT file_name, string_split(line_text, chr(9)) AS fields FROM record_lines)"""

MATCHES_SCHEMA_SQL = """len(fields) = 27 AND (
    fields[3] = ''
    OR regexp_full_match(fields[3], '[+-]?[0-9]+') AND TRY_CAST(fields[3] AS INTEGER) IS NOT NULL
)"""

RECORD_CTES_SQL = f"WITH RECURSIVE source AS ({RECORDS_SQL}), {DAILY_CTES_SQL}"
LINE_CTES_SQL = f"WITH source AS ({LINES_SQL}), {DAILY_CTES_SQL}"

LATEST_VERSION_ORDER_SQL = (
    "arrived_at DESC, date_text DESC NULLS LAST, all_names DESC NULLS LAST"
)

ENTRY_LIST_SQL = (
    "list({'topic': topic, 'count': CAST(count AS INTEGER)} ORDER BY count DESC, topic)"
)
