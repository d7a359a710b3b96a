"""Normalize and canonicalize names so that spelling variants count as one topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    struct,
)

from newstide.functions.names import distinct_topics, normalized_topics
from newstide.operators.counting import flag_first_mentions
from newstide.operators.graphs import connected_components
from newstide.operators.lists import translated_lists
from newstide.operators.lookups import LookupTable


def count_normalized_topics(dated_records: DataFrame) -> DataFrame:
    """Count records and ``spellings`` per date and topic, ignoring case, spacing and Unicode form.

    A record with several spellings of a topic is counted once, under the first of them.
    """
    topic_lists = dated_records.select(
        "date", distinct_topics(col("all_names")).alias("spelling")
    )
    topic_lists = topic_lists.withColumn("joined", array_join("spelling", ","))
    topic_lists = topic_lists.withColumn("topic", normalized_topics(col("joined")))
    return (
        flag_first_mentions(topic_lists, arrays_zip("topic", "spelling"), "date")
        .where(col("topic") != "")
        .groupBy("date", "topic", "spelling")
        .agg(count_if("is_first").alias("count"))
        .groupBy("date", "topic")
        .agg(F.sum("count").alias("count"), count("*").cast("int").alias("spellings"))
    )


def build_canonical_names(aliases: DataFrame, stop_topics: DataFrame) -> DataFrame:
    """Return ``spelling, name, is_stopped`` for every spelling in the curated alias and stop lists.

    Spellings linked transitively by aliases use the shortest of them as their canonical name. If
    any of them is a stop topic, they are all flagged as ``is_stopped``.
    """
    links = aliases.select(col("topic").alias("a"), col("same_as").alias("b"))
    components = connected_components(links.where((col("a") != "") & (col("b") != "")))
    stop_nodes = stop_topics.select(
        col("topic").alias("node"), lit(True).alias("stop")
    ).dropna()
    spellings = components.join(stop_nodes.distinct(), "node", "full").select(
        col("node").alias("spelling"),
        coalesce("component", "node").alias("component"),
        col("stop").isNotNull().alias("stop"),
    )
    shortest_spelling = F.min(struct(length("spelling"), "spelling"))["spelling"]
    component_names = spellings.groupBy("component").agg(
        shortest_spelling.alias("name"), F.max("stop").alias("is_stopped")
    )
    return spellings.join(component_names, "component").select(
        "spelling", "name", "is_stopped"
    )


def count_canonical_topics(
    dated_records: DataFrame, canonical_names: DataFrame
) -> DataFrame:
    """Count records per date and canonical topic name, excluding stop topics.

    Each list is mapped to canonical names before it is exploded, so two spellings in one record
    count once and the counts still benefit from map-side aggregation.
    """
    vocabulary = canonical_names.selectExpr(
        "spelling AS topic", "if(is_stopped, '', name) AS item"
    )
    return (
        translated_lists(
            dated_records, LookupTable.of(vocabulary), ["date"], keep_unknown=True
        )
        .select("date", explode("items").alias("topic"), "copies")
        .where(col("topic") != "")
        .groupBy("date", "topic")
        .agg(F.sum("copies").alias("count"))
    )
