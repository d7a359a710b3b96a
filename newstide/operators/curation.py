"""Suggest entries for the manually maintained alias table and topic stop list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, try_divide

from newstide.functions.fields import evaluate_once
from newstide.functions.names import normalized_topic
from newstide.functions.times import record_day
from newstide.operators.counting import count_records_by_topic, count_total_records
from newstide.operators.lookups import LookupTable
from newstide.operators.outlets import with_outlet
from newstide.operators.ranking import top_topics
from newstide.storage.workspace import materialize


def find_unaliased_variants(
    records: DataFrame, canonical_names: DataFrame
) -> DataFrame:
    """Find spellings that differ only in case, spacing or Unicode form but have no alias yet.

    Each such ``topic`` is paired only with the most frequent spelling of its normalized form,
    ``same_as``. ``canonical_names`` maps each known spelling to its curated name.
    """
    spellings = materialize(
        LookupTable.of(canonical_names.selectExpr("spelling AS topic", "name"))
        .join(count_records_by_topic(records, by=()), "topic", "left")
        .withColumn("form", evaluate_once(normalized_topic(col("topic"))))
        .where(col("form") != "")
        .withColumn("name", coalesce("name", "topic"))
    )
    top_spellings = top_topics(spellings, 1, ["form"]).select(
        "form",
        col("topic").alias("same_as"),
        col("count").alias("same_as_records"),
        col("name").alias("usual_name"),
    )
    return (
        LookupTable.of(top_spellings)
        .join(spellings, "form")
        .where(col("name") != col("usual_name"))
        .select("topic", "same_as", col("count").alias("records"), "same_as_records")
    )


def find_boilerplate_names(
    records: DataFrame,
    stop_topics: DataFrame,
    min_count: int = 10,
    min_share: float = 0.25,
    min_week_share: float = 0.5,
    max_share_elsewhere: float = 0.01,
) -> DataFrame:
    """Find names that are likely an outlet's page boilerplate rather than news content.

    A name qualifies if it appears in at least ``min_share`` of the outlet's articles and
    ``min_week_share`` of its active weeks, but in at most ``max_share_elsewhere`` of all other
    outlets' articles. This excludes short-lived stories and popular names that a small outlet
    happens to favour. ``is_stopped`` indicates whether the name is already on the stop list.
    """
    week = trunc(record_day(col("date_text")), "week")
    outlet_records = with_outlet(records).withColumn("week", week)
    topic_counts = materialize(
        count_records_by_topic(outlet_records, ["outlet", "week"])
        .groupBy("outlet", "topic")
        .agg(F.sum("count").alias("count"), count("week").alias("weeks"))
    )
    outlet_totals = LookupTable.of(
        count_total_records(outlet_records, ["outlet", "week"])
        .groupBy("outlet")
        .agg(F.sum("records").alias("records"), count("week").alias("outlet_weeks"))
    )
    total_records = outlet_totals.table.agg(F.sum("records")).first()[0] or 0
    candidates = LookupTable.of(
        outlet_totals.join(topic_counts.where(col("count") >= min_count), "outlet")
        .withColumn("share", col("count") / col("records"))
        .where(col("share") >= min_share)
        .where(col("weeks") >= min_week_share * col("outlet_weeks"))
    )
    topic_totals = (
        candidates.join(topic_counts, "topic", "left_semi")
        .groupBy("topic")
        .agg(F.sum("count").alias("total"))
    )
    other_share = try_divide(
        col("total") - col("count"), total_records - col("records")
    )
    stop_flags = stop_topics.select("topic", lit(True).alias("is_stopped")).distinct()
    return (
        candidates.table.join(topic_totals.join(stop_flags, "topic", "left"), "topic")
        .withColumn("share_elsewhere", other_share)
        .fillna({"share_elsewhere": 0.0, "is_stopped": False})
        .where(col("share_elsewhere") <= max_share_elsewhere)
        .select("topic", "outlet", "count", "share", "share_elsewhere", "is_stopped")
    )
