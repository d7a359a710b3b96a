"""Top-k breakdowns using other record fields: locations, entities, tone and URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    size,
    trunc,
)

from newstide.functions.fields import country_codes, tone_value
from newstide.functions.names import distinct_topics, listed_topics
from newstide.operators.counting import count_records_by_topic, explode_record_topics
from newstide.operators.ranking import (
    get_top_k_per_group,
    collect_topics_by_date,
    top_topics,
)
from newstide.schema import DEFAULT_TOP_K
from newstide.storage.workspace import materialize_for_join

# Maps each entity type to the column that holds its name list.
ENTITY_FIELDS = {
    "person": "v2_persons",
    "organization": "v2_organizations",
    "theme": "v2_themes",
}


def top_by_country(dated_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top k topics per week and country, based on the locations articles mention."""
    # Use explode_outer: with plain explode, Spark infers a filter that parses each list again.
    mentions_df = (
        dated_df.select(
            trunc("date", "week").alias("week_start"),
            country_codes(col("locations")).alias("countries"),
            distinct_topics(col("all_names")).alias("topics"),
        )
        .select(explode_outer("countries").alias("country"), "week_start", "topics")
        .select("country", "week_start", explode_outer("topics").alias("topic"))
        .where(col("country").isNotNull() & col("topic").isNotNull())
    )
    group_keys = ["country", "week_start"]
    return top_topics(mentions_df.groupBy(*group_keys, "topic").count(), k, group_keys)


def top_entities(dated_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each date's top k persons, organizations and themes in a single pass."""
    renamed_df = dated_df.select(
        "date", *[col(field).alias(kind) for kind, field in ENTITY_FIELDS.items()]
    )
    unpivoted_df = renamed_df.unpivot("date", list(ENTITY_FIELDS), "kind", "all_names")
    group_keys = ["kind", "date"]
    return top_topics(
        count_records_by_topic(unpivoted_df, group_keys), k, group_keys
    ).withColumnRenamed("topic", "name")


def top_with_tone(dated_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each date's top k topics with tone statistics for their articles.

    Tone is aggregated along with the counts, which is cheaper than a second pass over the records.
    """
    counts_df = (
        explode_record_topics(
            dated_df, "date", tone_value(col("v2_tone")).alias("tone")
        )
        .groupBy("date", "topic")
        .agg(
            count("*").alias("count"),
            count("tone").alias("rated"),
            count_if(col("tone") < 0).alias("negative"),
            avg("tone").alias("mean_tone"),
        )
    )
    return top_topics(counts_df, k)


def top_articles(
    dated_df: DataFrame, top_topics_df: DataFrame, k: int = 3
) -> DataFrame:
    """For each date and top topic, return the k articles that mention the topic most often.

    Articles delivered more than once are deduplicated by taking their highest mention count.
    """
    daily_topics_df = materialize_for_join(collect_topics_by_date(top_topics_df))
    mention_count = size("topics") - size(array_remove("topics", col("topic")))
    article_counts_df = (
        dated_df.where(col("document_identifier") != "")
        .select(
            "date",
            "document_identifier",
            listed_topics(col("all_names")).alias("topics"),
        )
        .join(daily_topics_df, "date")
        .withColumn("topic", explode(array_intersect("listed", "topics")))
        .groupBy("date", "topic", "document_identifier")
        .agg(F.max(mention_count).alias("mentions"))
    )
    order_by = [desc("mentions"), "document_identifier"]
    return get_top_k_per_group(
        article_counts_df, ["date", "topic"], order_by, k, "position"
    ).select("date", "topic", "position", "document_identifier", "mentions")
