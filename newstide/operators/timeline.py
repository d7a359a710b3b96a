"""Date spines and daily topic rankings formatted for the timeline page."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
)

from newstide.functions.times import day_label
from newstide.operators.counting import count_records_by_topic
from newstide.operators.ranking import top_topics
from newstide.operators.records import with_date
from newstide.schema import DEFAULT_TOP_K


def get_date_bounds(df: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum date as ``first_day`` and ``last_day``."""
    return df.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per calendar ``date`` from the earliest to the latest date in ``df``."""
    return get_date_bounds(df).select(
        explode(sequence("first_day", "last_day")).alias("date")
    )


def build_date_range(
    spark: SparkSession, first_day: date, last_day: date, step: int = 1
) -> DataFrame:
    """Return a ``date`` column from ``first_day`` through ``last_day`` in ``step``-day increments."""
    offsets = spark.range(0, (last_day - first_day).days + 1, step, numPartitions=1)
    return offsets.select(date_add(lit(first_day), col("id").cast("int")).alias("date"))


def get_topic_at(entries: Column, index: int) -> Column:
    """Return the topic at a zero-based index, or ``''`` if the array, entry or topic is missing."""
    return coalesce(get(entries, index)["topic"], lit(""))


def build_timeline_columns(entries: Column, k: int = DEFAULT_TOP_K) -> list[Column]:
    """Return the ``date`` and ``label`` columns, plus topics ``t1`` to ``tk`` from ``entries``."""
    topic_columns = [
        get_topic_at(entries, index).alias(f"t{index + 1}") for index in range(k)
    ]
    return [col("date"), day_label(col("date")).alias("label"), *topic_columns]


def timeline(results: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return one row per day in the results' date range, with empty topics for missing days."""
    daily_results = build_date_spine(results).join(results, "date", "left")
    return daily_results.select(*build_timeline_columns(col("result"), k))


def build_zoom_window(
    records: DataFrame,
    first_day: date,
    last_day: date,
    step_days: int = 1,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return k ranking positions for every ``step_days``-th day, starting at ``first_day``.

    The range filter uses the raw ``date_text`` column so it can be pushed down to the scan.
    """
    if step_days < 1 or last_day < first_day:
        raise ValueError(
            "the step must be positive and the range must not end before it starts"
        )
    start_text, end_text = (
        day.isoformat().replace("-", "") for day in (first_day, last_day)
    )
    in_range = records.where(col("date_text").between(start_text, end_text + "235959"))
    selected = with_date(in_range).where(
        datediff("date", lit(first_day)) % step_days == 0
    )
    rankings = top_topics(count_records_by_topic(selected), k).withColumnRenamed(
        "rank", "position"
    )
    dates = build_date_range(records.sparkSession, first_day, last_day, step_days)
    grid = dates.withColumn("position", explode(sequence(lit(1), lit(k))))
    return grid.join(rankings, ["date", "position"], "left").select(
        "date",
        "position",
        day_label(col("date")).alias("label"),
        coalesce("topic", lit("")).alias("topic"),
        "count",
    )
