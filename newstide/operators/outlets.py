"""Topic coverage by news outlet, and how topics spread between outlets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
)

from newstide.functions.fields import normalize_outlet_name
from newstide.functions.times import DAY_SECONDS, record_time
from newstide.operators.counting import (
    add_counts,
    count_records_by_topic,
    explode_record_topics,
    count_total_records,
    unit_counts,
)
from newstide.operators.lookups import LookupTable
from newstide.operators.partitioning import spread
from newstide.operators.ranking import get_top_k_per_group, top_topics
from newstide.schema import DEFAULT_TOP_K
from newstide.storage.workspace import materialize

# The two halves of the 128-bit hash that identifies a set of topics.
_SUBSET_KEY_COLUMNS = ["high", "low"]

# Candidate topics per date, as multiples of k. These affect performance only, never the result.
_SHORTLISTED, _SHORTLISTED_AT_MOST = 10, 100


def with_outlet(records: DataFrame) -> DataFrame:
    """Add the normalized ``outlet`` column and drop records that have no source name."""
    source = col("source_common_name")
    return records.where(source != "").withColumn(
        "outlet", normalize_outlet_name(source)
    )


def get_monthly_top_topics_by_outlet(
    dated_records: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each outlet's top k topics per month, with their ``share`` of its articles."""
    keys = ["outlet", "month"]
    monthly_records = with_outlet(dated_records).withColumn(
        "month", trunc("date", "month")
    )
    return (
        top_topics(count_records_by_topic(monthly_records, keys), k, keys)
        .join(count_total_records(monthly_records, keys), keys)
        .withColumn("share", col("count") / col("records"))
        .drop("records")
    )


def _rank_by_outlet_count(outlet_counts: DataFrame, k: int) -> DataFrame:
    coverage = outlet_counts.groupBy("date", "topic").agg(
        count("*").alias("outlets"), F.sum("count").alias("count")
    )
    ranked = get_top_k_per_group(
        coverage, ["date"], [desc("outlets"), desc("count"), "topic"], k
    )
    return ranked.select("date", "rank", "topic", "outlets", "count")


def _select_candidate_topics(counts: DataFrame, k: int) -> DataFrame:
    """Return each date's top topics with multiple articles. High-volume dates get longer lists."""
    base_limit = _SHORTLISTED * k
    # Each frequent topic forms its own group, so the first limit only applies to the others.
    frequent_topic = when(col("count") > base_limit, col("topic"))
    multi_article_counts = counts.where(col("count") > 1).withColumn(
        "busy", frequent_topic
    )
    candidates = top_topics(multi_article_counts, base_limit, ["date", "busy"])
    return top_topics(candidates.select(counts.columns), _SHORTLISTED_AT_MOST * k)


def _collect_epoch_days(df: DataFrame) -> list[int]:
    return [day for (day,) in df.select(unix_date("date")).dropna().collect()]


def _is_in_epoch_days(days: list[int]) -> Column:
    return unix_date("date").isin(days).eqNullSafe(True)


def _build_candidate_lookup(candidates: LookupTable) -> LookupTable:
    """Build a lookup keyed by date and topic, or by topic alone if that would be too large.

    Top topics recur across days, so distinct topics grow far more slowly than the daily lists.
    """
    if candidates.is_small:
        return candidates.select("date", "topic")
    return LookupTable.of(candidates.table.select("topic").distinct())


def _filter_candidate_mentions(
    mentions: DataFrame, lookup: LookupTable, candidates: DataFrame, k: int
) -> DataFrame:
    """Keep mentions of candidate topics, and all mentions on dates with fewer than k candidates."""
    has_k_candidates = _is_in_epoch_days(
        _collect_epoch_days(candidates.where(col("rank") == k))
    )
    flagged = lookup.select("*", "true AS wanted").join(
        mentions, lookup.table.columns, "left"
    )
    return flagged.where(col("wanted").isNotNull() | ~has_k_candidates)


def _find_days_to_recompute(
    ranked: DataFrame, candidates: DataFrame, k: int
) -> list[int]:
    """Return the epoch days on which a pruned topic could outrank the k-th topic.

    At best, a pruned topic has as many articles as the last candidate, each from a different
    outlet, and a name that sorts after that candidate's.
    """
    possibly_truncated = candidates.where(col("rank") >= _SHORTLISTED * k)
    cutoffs = possibly_truncated.groupBy("date").agg(
        F.min("count").alias("fewest_articles"),
        max_by("topic", "rank").alias("last_topic"),
    )
    kth_topics = ranked.where(col("rank") == k).join(cutoffs, "date")
    min_articles = col("fewest_articles")
    may_lose_tie = (col("count") == min_articles) & (col("topic") > col("last_topic"))
    return _collect_epoch_days(
        kth_topics.where((col("outlets") < min_articles) | may_lose_tie)
    )


def get_top_topics_by_outlet_count(
    dated_records: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each date's top k topics by the number of distinct outlets that cover them.

    Per-outlet counts gain little from map-side aggregation, so they are computed only for the
    candidate topics with the most articles. The result is exact: no topic has more outlets than
    articles, and any date where this bound does not rule out all other topics is fully recomputed.
    """
    outlet_records = with_outlet(dated_records)
    keys = ["date", "outlet"]
    candidates = LookupTable.of(
        _select_candidate_topics(count_records_by_topic(outlet_records), k)
    )
    lookup = _build_candidate_lookup(candidates)
    if not lookup.is_small:
        # A shuffle join with the candidates would move more data than the pruning saves.
        return _rank_by_outlet_count(count_records_by_topic(outlet_records, keys), k)
    candidate_mentions = _filter_candidate_mentions(
        unit_counts(outlet_records, keys), lookup, candidates.table, k
    )
    ranked = materialize(_rank_by_outlet_count(add_counts(candidate_mentions, keys), k))
    recompute_days = _find_days_to_recompute(ranked, candidates.table, k)
    if not recompute_days:
        return ranked
    recomputed = _rank_by_outlet_count(
        count_records_by_topic(
            outlet_records.where(_is_in_epoch_days(recompute_days)), keys
        ),
        k,
    )
    return ranked.where(~_is_in_epoch_days(recompute_days)).unionByName(recomputed)


def compute_pickup_speed(dated_records: DataFrame) -> DataFrame:
    """Return the first outlet and pickup speed of each topic covered by at least five outlets."""
    epoch_seconds = unix_seconds(record_time(col("date_text"))).alias("second")
    pickups = materialize(
        explode_record_topics(with_outlet(dated_records), "outlet", epoch_seconds)
        .groupBy("topic", "outlet")
        .agg(F.min("second").alias("second"))
    )
    early_coverage = (
        get_top_k_per_group(pickups, ["topic"], ["second", "outlet"], 5)
        .groupBy("topic")
        .agg(
            min_by("outlet", "rank").alias("first_outlet"),
            F.min("second").alias("first_second"),
            F.max(when(col("rank") == 5, col("second"))).alias("fifth_second"),
        )
        .where(col("fifth_second").isNotNull())
    )
    within_first_day = col("second") < col("first_second") + DAY_SECONDS
    return (
        LookupTable.of(early_coverage)
        .join(pickups, "topic")
        .groupBy(*early_coverage.columns)
        .agg(
            count("*").alias("outlets"),
            count_if(within_first_day).alias("first_day_outlets"),
        )
        .select(
            "topic",
            "outlets",
            "first_outlet",
            timestamp_seconds("first_second").alias("first_time"),
            (col("fifth_second") - col("first_second")).alias("seconds_to_fifth"),
            "first_day_outlets",
        )
    )


def _xor_subset_hashes(hashes: str) -> Column:
    """XOR the elements of the ``hashes`` array column that are selected by the bits of ``mask``."""
    xor_terms = (
        f"if(bit_get(mask, {bit}) = 1, {hashes}[{bit}], 0L)"
        for bit in range(DEFAULT_TOP_K)
    )
    return expr(" ^ ".join(xor_terms)).alias(hashes)


def _generate_topic_subsets(outlet_topics: DataFrame, min_shared: int) -> DataFrame:
    """Return ``outlet``, size (``shared``) and hash of each subset another outlet might share."""
    shared_topics = outlet_topics.groupBy("topic").count().where(col("count") > 1)
    hashes = [
        collect_list(xxhash64(lit(key), "topic")).alias(key)
        for key in _SUBSET_KEY_COLUMNS
    ]
    outlet_hashes = (
        spread(LookupTable.of(shared_topics).join(outlet_topics, "topic"), "outlet")
        .groupBy("outlet")
        .agg(F.pow(2, count("*")).cast("int").alias("masks"), *hashes)
    )
    return (
        outlet_hashes.withColumn("mask", explode(sequence(lit(1), col("masks") - 1)))
        .withColumn("shared", bit_count("mask"))
        .where(col("shared") >= min_shared)
        .select("outlet", "shared", *map(_xor_subset_hashes, _SUBSET_KEY_COLUMNS))
    )


def find_similar_outlets(
    records: DataFrame, max_neighbors: int = 5, min_shared: int = 3
) -> DataFrame:
    """For each outlet, find the other outlets whose top ten topics overlap most with its own.

    Nearly all outlets share a few top topics, so a self-join on topic would pair all outlets.
    Instead, the join key is a subset of an outlet's top topics (at most 1,023 per outlet), and each
    subset keeps its first ``max_neighbors + 1`` outlets by name. The result is exact: an outlet
    pruned from the subset it shares with another is outranked there by ``max_neighbors`` outlets
    that share at least as many topics.
    """
    outlet_topics = top_topics(
        count_records_by_topic(with_outlet(records), ["outlet"]), by=["outlet"]
    )
    subsets = _generate_topic_subsets(
        materialize(outlet_topics.select("outlet", "topic")), min_shared
    )
    candidates = (
        get_top_k_per_group(subsets, _SUBSET_KEY_COLUMNS, ["outlet"], max_neighbors + 1)
        .withColumn("holders", count("*").over(Window.partitionBy(_SUBSET_KEY_COLUMNS)))
        .where(col("holders") > 1)
        .select(*_SUBSET_KEY_COLUMNS, col("outlet").alias("other_outlet"))
    )
    overlaps = (
        LookupTable.of(candidates)
        .join(subsets, _SUBSET_KEY_COLUMNS)
        .where(col("outlet") != col("other_outlet"))
        .groupBy("outlet", "other_outlet")
        .agg(F.max("shared").alias("shared"))
    )
    ranked = get_top_k_per_group(
        overlaps, ["outlet"], [desc("shared"), "other_outlet"], max_neighbors
    )
    return ranked.select("outlet", "rank", "other_outlet", "shared")
