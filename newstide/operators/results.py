"""Convert between flat ranked lists and the nested output formats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
)


def nest_ranked_lists(ranked_topics: DataFrame, field: str = "result") -> DataFrame:
    """Return one row per date with an array of ``{topic, count}`` structs, ordered by rank."""
    sorted_entries = sort_array(collect_list(struct("rank", "topic", "count")))
    entries = transform(sorted_entries, lambda entry: entry.dropFields("rank"))
    return ranked_topics.groupBy("date").agg(entries.alias(field))


def flatten_results(results: DataFrame, field: str = "result") -> DataFrame:
    """Explode nested results into one row per entry, with its 1-based position as ``rank``."""
    return results.select("date", posexplode(field).alias("index", "entry")).select(
        "date", (col("index") + 1).alias("rank"), "entry.topic", "entry.count"
    )


def encode_entries(results: DataFrame, field: str = "result") -> DataFrame:
    """Serialize each entry as a JSON string, as in the legacy output format."""
    return results.withColumn(field, transform(field, lambda entry: to_json(entry)))
