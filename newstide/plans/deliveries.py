"""Feed monitoring: late-arriving records and missing files."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators import deliveries
from newstide.plans.inputs import dated_records
from newstide.plans.sql import PARSE_TIME_SQL, RECORD_CTES_SQL, row_number_sql
from newstide.sources.tables import read_table

_GRACE_PERIOD_CTES_SQL = f"""{RECORD_CTES_SQL},
waits AS (
    SELECT date, grace_hours, date + to_hours(24 + grace_hours) AS closes
    FROM totals, (VALUES (0), (6), (24), (48), (168)) AS graces(grace_hours)
)"""


def arrival_completeness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the share of each day's records that arrived within each candidate grace period.

    Columns: date, grace_hours, records, arrived, share
    """
    return deliveries.compute_completeness(dated_records(spark, table_dir))


COMPLETENESS_SQL = f"""{_GRACE_PERIOD_CTES_SQL}
SELECT date, grace_hours, count(*) AS records, count(*) FILTER (arrived_at < closes) AS arrived,
       arrived / count(*) AS share
FROM dated JOIN waits USING (date) GROUP BY date, grace_hours
"""


def top_list_settling(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare each day's top ten at the end of each grace period with its final ranking.

    Columns: date, grace_hours, listed, found, in_place
    """
    return deliveries.compute_list_convergence(dated_records(spark, table_dir))


RANKING_CONVERGENCE_SQL = f"""{_GRACE_PERIOD_CTES_SQL},
early AS (
    SELECT date, grace_hours, topic,
           {row_number_sql("date, grace_hours", "count(*) DESC, topic")} AS early_rank
    FROM dated_named JOIN waits USING (date) WHERE arrived_at < closes
    GROUP BY date, grace_hours, topic QUALIFY early_rank <= 10
)
SELECT date, grace_hours, count(*) AS listed, count(early_rank) AS found,
       count(*) FILTER (early_rank = rank) AS in_place
FROM top_ten JOIN waits USING (date) LEFT JOIN early USING (date, grace_hours, topic)
GROUP BY date, grace_hours
"""


def delivery_volume_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flag six-hour deliveries that are missing or have abnormally low or high volume.

    Columns: period_start, lines, usual, status
    """
    return deliveries.compute_delivery_volumes(
        read_table(spark, table_dir, "record_lines")
    )


DELIVERY_VOLUMES_SQL = f"""
WITH stems AS (
    SELECT regexp_extract(file_name, '^(.*)[.]gkg[.]csv$', 1) AS date_text FROM record_lines
),
delivered AS (SELECT time_bucket(INTERVAL 6 HOUR, {PARSE_TIME_SQL}) AS period FROM stems),
periods AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 6 HOUR)) AS period_start
    FROM delivered
),
measured AS (
    SELECT period_start, count(period) AS lines,
           median(nullif(count(period), 0)) OVER (
               PARTITION BY hour(period_start) ORDER BY period_start
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
           ) AS usual
    FROM periods LEFT JOIN delivered ON period = period_start GROUP BY period_start
)
SELECT *, CASE WHEN lines = 0 THEN 'missing' WHEN 4 * lines < usual THEN 'thin'
               WHEN lines > 4 * usual THEN 'flood' ELSE 'normal' END AS status
FROM measured
"""
