"""Merge archived JSON Lines output from previous runs into a single history.

Three formats are supported: an array named ``result``, an array named ``results``, and an array of
JSON-encoded entry strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    posexplode_outer,
    when,
)

from newstide.functions.fields import evaluate_once, let
from newstide.functions.json_text import (
    json_elements,
    extract_json_fields,
    extract_json_string,
    parse_json_value,
    list_entry,
)
from newstide.functions.times import iso_day
from newstide.operators.lookups import LookupTable
from newstide.operators.ranking import get_top_k_per_group
from newstide.storage.workspace import materialize


def _parse_archive_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each JSON object into a ``line`` struct and extract its array as ``elements``."""
    json_value = parse_json_value(col("line_text"))
    line = let(
        json_value,
        lambda value: extract_json_fields(value, "date", "result", "results"),
    )
    elements = coalesce(
        json_elements(col("line.result")), json_elements(col("line.results"))
    )
    return lines_df.withColumn("line", evaluate_once(line)).withColumn(
        "elements", elements
    )


def validate_archive_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``date`` and a rejection ``reason``, which is null for valid lines."""
    reason = (
        when(col("line").isNull(), "not_a_json_object")
        .when(col("date").isNull(), "bad_date")
        .when(col("elements").isNull(), "no_list")
    )
    dated_df = _parse_archive_lines(lines_df).withColumn(
        "date", iso_day(extract_json_string(col("line.date")))
    )
    return dated_df.withColumn("reason", reason).drop("line", "elements")


def _explode_entries(valid_df: DataFrame) -> DataFrame:
    """Explode lines to one row per entry. An empty array yields a row with a null ``position``."""
    elements_df = _parse_archive_lines(valid_df).select(
        "date", "run_id", posexplode_outer("elements").alias("index", "element")
    )
    encoded = extract_json_string(col("element"))
    decoded = when(encoded.isNull(), col("element")).otherwise(
        parse_json_value(encoded)
    )
    return elements_df.withColumn(
        "entry", evaluate_once(let(decoded, list_entry))
    ).select(
        "date",
        (col("index") + 1).alias("position"),
        "entry.topic",
        "entry.count",
        "run_id",
    )


def get_latest_history(validated_df: DataFrame) -> DataFrame:
    """Return the entries of each date's latest valid line, which fully replaces older lines."""
    newest_first = [desc("written_at"), desc("run_id"), desc("line_text")]
    latest_df = get_top_k_per_group(
        validated_df.where(col("reason").isNull()), ["date"], newest_first, 1
    )
    return _explode_entries(latest_df).where(col("position").isNotNull())


def compute_run_agreement(validated_df: DataFrame) -> DataFrame:
    """Per date and topic, count the ``runs`` (of ``day_runs``) listing it, with min/max counts."""
    entries_df = materialize(
        _explode_entries(validated_df.where(col("reason").isNull()))
    )
    daily_runs_df = entries_df.groupBy("date").agg(
        count_distinct("run_id").alias("day_runs")
    )
    topic_stats_df = (
        entries_df.where(col("topic").isNotNull())
        .groupBy("date", "topic")
        .agg(
            count_distinct("run_id").alias("runs"),
            F.min("count").alias("lowest_count"),
            F.max("count").alias("highest_count"),
        )
    )
    joined_df = LookupTable.of(daily_runs_df).join(topic_stats_df, "date")
    return joined_df.select(
        "date", "topic", "runs", "day_runs", "lowest_count", "highest_count"
    )
