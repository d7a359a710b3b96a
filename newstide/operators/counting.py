"""Topic counts by mention and by record.

*Mentions* counts every occurrence of a topic. *Records* counts each article once per topic. Topics
are deduplicated within the row, so either metric is a single aggregation with a map-side combine:
a skewed date or topic key reaches the shuffle as one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    array_size,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from newstide.functions.fields import null_if_empty
from newstide.functions.names import (
    distinct_topics,
    item_number,
    split_list_items,
    listed_topics,
    named_topics,
)
from newstide.functions.times import record_day, record_time

Keys = Sequence[str]


def explode_record_topics(
    records_df: DataFrame, *passthrough_cols: str | Column
) -> DataFrame:
    """Return one row per record and distinct non-empty ``topic``, with ``passthrough_cols``."""
    # Project before exploding so passthrough expressions are evaluated per record, not per topic.
    projected_df = records_df.select(*passthrough_cols, "all_names")
    topics = explode(distinct_topics(col("all_names")))
    return projected_df.withColumn("topic", topics).drop("all_names")


def unit_counts(dated_df: DataFrame, by: Keys = ("date",)) -> DataFrame:
    """Emit a ``count`` of 1 per record and topic, to merge with stored counts in one aggregation."""
    return explode_record_topics(dated_df, *by).withColumn(
        "count", lit(1).cast("bigint")
    )


def timed_unit_counts(dated_df: DataFrame) -> DataFrame:
    """Return unit counts with the record's time as both ``first_time`` and ``last_time``."""
    timestamped_df = dated_df.withColumn("first_time", record_time(col("date_text")))
    return unit_counts(timestamped_df, ["date", "first_time"]).withColumn(
        "last_time", col("first_time")
    )


def count_records_by_topic(dated_df: DataFrame, by: Keys = ("date",)) -> DataFrame:
    """Return the ``count`` of records that mention each non-empty topic."""
    return explode_record_topics(dated_df, *by).groupBy(*by, "topic").count()


def count_mentions_by_topic(dated_df: DataFrame, by: Keys = ("date",)) -> DataFrame:
    """Return the ``count`` of mentions of each topic. Empty items count under the topic ``''``."""
    non_empty_df = dated_df.where(col("all_names") != "")
    mentions_df = non_empty_df.select(
        *by, explode(listed_topics(col("all_names"))).alias("topic")
    )
    return mentions_df.groupBy(*by, "topic").count()


def flag_first_mentions(
    records_df: DataFrame, items: Column, *passthrough_cols: str | Column
) -> DataFrame:
    """Explode an array of structs whose first field is ``topic`` and add an ``is_first`` flag.

    The flag marks the smallest struct for each topic within a record. Sorting the array and
    comparing adjacent elements avoids both a shuffle and a scan of the array for every item.
    """
    sorted_df = records_df.select(*passthrough_cols, sort_array(items).alias("item"))
    prev_topics = array_prepend("item.topic", lit(None).cast("string")).alias("before")
    passthrough_names = sorted_df.columns[:-1]
    is_first = ~col("before").eqNullSafe(col("item.topic"))
    return (
        sorted_df.select(*passthrough_names, inline(arrays_zip("item", prev_topics)))
        .where(col("item").isNotNull())
        .select(*passthrough_names, "item.*", is_first.alias("is_first"))
    )


def count_mentions_and_records(
    dated_df: DataFrame, keep_empty_topic: bool = False
) -> DataFrame:
    """Count ``mentions`` and ``records`` per date and topic in one pass. ``''`` has 0 records."""
    names = col("all_names")
    topics = (
        listed_topics(null_if_empty(names)) if keep_empty_topic else named_topics(names)
    )
    # Explode the full array (for mentions) followed by its deduplicated copy (for records).
    exploded_topics = posexplode(concat("topics", array_distinct("topics"))).alias(
        "index", "topic"
    )
    is_mention = col("index") < col("items")
    return (
        dated_df.select("date", topics.alias("topics"))
        .select("date", size("topics").alias("items"), exploded_topics)
        .groupBy("date", "topic")
        .agg(
            count_if(is_mention).alias("mentions"),
            count_if(~is_mention & (col("topic") != "")).alias("records"),
        )
    )


def count_total_records(dated_df: DataFrame, by: Keys = ("date",)) -> DataFrame:
    """Count all ``records`` per group, with or without topics. Does not read ``all_names``."""
    return dated_df.groupBy(*by).agg(count("*").alias("records"))


def add_counts(counts: DataFrame, by: Keys = ("date",)) -> DataFrame:
    """Sum partial counts per group and topic."""
    return counts.groupBy(*by, "topic").agg(F.sum("count").alias("count"))


def build_mention_index(records_df: DataFrame) -> DataFrame:
    """Return one row per non-empty topic mention, with its list position and parsed number."""
    parsed_df = records_df.select(
        "record_id",
        record_day(col("date_text")).alias("date"),
        listed_topics(col("all_names")).alias("topic"),
        split_list_items(col("all_names")).alias("text"),
    )
    positions = sequence(lit(1), array_size("text")).alias("position")
    items = arrays_zip("topic", positions, "text")
    return (
        flag_first_mentions(parsed_df, items, "record_id", "date")
        .where(col("topic") != "")
        .withColumn("number", item_number(col("text")))
        .select("record_id", "date", "position", "topic", "number", "is_first")
    )
