"""Topic co-occurrence: daily top pairs, most similar topics and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    product,
    size,
    sort_array,
    xxhash64,
)

from newstide.functions.fields import evaluate_once
from newstide.functions.names import distinct_topics
from newstide.operators.counting import explode_record_topics
from newstide.operators.lists import trimmed_lists
from newstide.operators.lookups import LookupTable
from newstide.operators.pairs import count_pairs, find_frequent_pairs, build_topic_graph
from newstide.operators.ranking import (
    get_top_k_per_group,
    collect_topics_by_date,
    top_topics,
)
from newstide.schema import DEFAULT_TOP_K
from newstide.storage.workspace import materialize

_SEED_TOPICS_PER_PAIR = 5


def union_record_count() -> Column:
    """Return the number of records that mention at least one topic of a pair."""
    return col("count_a") + col("count_b") - col("together")


def _rank_pairs(pair_counts_df: DataFrame, k: int) -> DataFrame:
    pairs_df = pair_counts_df.toDF("date", "topic_a", "topic_b", "count")
    ranked_df = get_top_k_per_group(
        pairs_df, ["date"], [desc("count"), "topic_a", "topic_b"], k
    )
    return ranked_df.select("date", "rank", "topic_a", "topic_b", "count")


def _top_pairs_among_seeds(
    dated_df: DataFrame, seeds_df: DataFrame, k: int
) -> DataFrame:
    """Return each date's top k pairs among a few seed topics, using per-row array intersection."""
    items = sort_array(array_intersect("listed", distinct_topics(col("all_names"))))
    transactions_df = (
        LookupTable.of(collect_topics_by_date(seeds_df))
        .join(dated_df.select("date", "all_names"), "date")
        .select("date", evaluate_once(items).alias("items"), lit(1).alias("copies"))
        .where(size("items") > 1)
    )
    return _rank_pairs(count_pairs(transactions_df, ["date"], all_short=True), k)


def _top_pairs_among_candidates(
    dated_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    """Return each date's top k pairs among any number of candidate topics.

    Topics that occur in exactly the same name lists have the same sum of list hashes and the same
    co-occurrence count with any other topic. Only the first k + 1 of them can be in a top-k pair.
    """
    pruned_df = get_top_k_per_group(
        candidates_df, ["date", "count", "lists"], ["topic"], k + 1
    )
    vocabulary = LookupTable.of(pruned_df.selectExpr("date", "topic", "topic AS item"))
    transactions_df = materialize(trimmed_lists(dated_df, vocabulary, ["date"]))
    return _rank_pairs(count_pairs(transactions_df, ["date"]), k)


def top_pairs(dated_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each date's top k topic pairs by the number of records that mention both.

    The first pass counts pairs among each date's most frequent (seed) topics. The k-th pair's count
    is a lower bound: a less frequent topic cannot be in a top-k pair. Usually only seed topics meet
    the bound, so the result is final. Other dates are recounted with every topic that meets it.
    """
    num_seeds = _SEED_TOPICS_PER_PAIR * k
    counts_df = materialize(
        explode_record_topics(dated_df, "date", xxhash64("all_names").alias("list"))
        .groupBy("date", "topic")
        .agg(
            count("*").alias("count"),
            F.sum(col("list").cast("decimal(20)")).alias("lists"),
        )
    )
    seed_pairs_df = materialize(
        _top_pairs_among_seeds(dated_df, top_topics(counts_df, num_seeds), k)
    )
    lower_bounds_df = seed_pairs_df.where(col("rank") == k).select(
        "date", col("count").alias("floor")
    )
    meets_lower_bound = col("count") >= coalesce("floor", lit(1))
    candidates_df = counts_df.join(lower_bounds_df, "date", "left").where(
        meets_lower_bound
    )
    recount_dates = LookupTable.of(
        candidates_df.groupBy("date")
        .count()
        .where(col("count") > num_seeds)
        .select("date")
    )
    if recount_dates.table.isEmpty():
        return seed_pairs_df
    recount_records_df = recount_dates.join(
        dated_df.select("date", "all_names"), "date"
    )
    recounted_pairs_df = _top_pairs_among_candidates(
        recount_records_df, recount_dates.join(candidates_df, "date"), k
    )
    return recount_dates.join(seed_pairs_df, "date", "left_anti").unionByName(
        recounted_pairs_df
    )


def top_jaccard_partners(
    records_df: DataFrame, k: int = 5, min_cooccurrences: int = 3
) -> DataFrame:
    """Return each topic's top k related topics by Jaccard similarity of their record sets."""
    edges_df = build_topic_graph(records_df, min_cooccurrences).with_ends()
    scored_df = edges_df.select(
        expr("stack(2, topic_a, topic_b, topic_b, topic_a) AS (topic, related)"),
        "together",
        (col("together") / union_record_count()).alias("similarity"),
    )
    order_by = [desc("similarity"), desc("together"), "related"]
    ranked_df = get_top_k_per_group(scored_df, ["topic"], order_by, k)
    return ranked_df.select("topic", "rank", "related", "together", "similarity")


def _count_triples(transactions_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Count triples as pairs among the later items that form a frequent pair with a head item."""
    successors_df = pairs_df.groupBy(col("a").alias("head")).agg(
        collect_list("b").alias("partners")
    )
    tail = sort_array(array_intersect("partners", "items"))
    tails_df = (
        LookupTable.of(successors_df.where(size("partners") > 1))
        .join(transactions_df.withColumn("head", explode("items")), "head")
        .select("head", evaluate_once(tail).alias("items"), "copies")
        .where(size("items") > 1)
    )
    return count_pairs(materialize(tails_df), ["head"])


def find_frequent_itemsets(
    records_df: DataFrame, min_count: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find frequent itemsets of two or three topics and compute their ``lift``.

    An itemset must occur in at least ``min_count`` records and at least a ``min_support`` fraction
    of the records that have topics. Pairs are built only from frequent topics, and triples only
    from frequent pairs (Apriori). The number of frequent topics is bounded by the mean list length
    divided by ``min_support``, regardless of input size.
    """
    # Each record with topics has exactly one at index 0, so this pass also counts those records.
    counts_df = materialize(
        records_df.select(
            posexplode(distinct_topics(col("all_names"))).alias("index", "topic")
        )
        .groupBy("topic")
        .agg(count("*").alias("count"), count_if(col("index") == 0).alias("opens"))
    )
    num_records = counts_df.agg(F.sum("opens")).first()[0] or 1
    count_threshold = max(min_count, math.ceil(num_records * min_support))
    # Assign item IDs in ascending frequency order so the most common topics have few successors.
    vocabulary = LookupTable.of(
        counts_df.where(col("count") >= count_threshold)
        .orderBy("count", "topic")
        .select(
            "topic",
            (col("count") / num_records).alias("share"),
            monotonically_increasing_id().alias("item"),
        )
    )
    transactions_df = materialize(trimmed_lists(records_df, vocabulary))
    pairs_df = find_frequent_pairs(transactions_df, count_threshold)
    triples_df = _count_triples(transactions_df, pairs_df).where(
        col("together") >= count_threshold
    )
    itemsets_df = pairs_df.select(array("a", "b").alias("items"), "together").union(
        triples_df.select(array("head", "a", "b"), "together")
    )
    return (
        vocabulary.join(itemsets_df.withColumn("item", explode("items")), "item")
        .groupBy("items", col("together").alias("count"))
        .agg(
            sort_array(collect_list("topic")).alias("topics"),
            product("share").alias("by_chance"),
        )
        .select(
            "topics",
            size("topics").alias("size"),
            "count",
            (col("count") / num_records / col("by_chance")).alias("lift"),
        )
    )
