"""Centrality, story clustering and community detection on the topic co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, size, trunc

from newstide.operators.associations import union_record_count
from newstide.operators.graphs import (
    connected_components,
    louvain_communities,
    page_rank,
)
from newstide.operators.lists import set_members, topic_sets
from newstide.operators.lookups import LookupTable
from newstide.operators.pairs import build_topic_graph
from newstide.storage.workspace import materialize, scratch_folder


def compute_topic_centrality(
    records: DataFrame, min_cooccurrences: int = 3
) -> DataFrame:
    """Return each linked topic's degree (``links``) and weighted PageRank ``score``."""
    graph = build_topic_graph(records, min_cooccurrences)
    ranks = page_rank(graph.links.withColumnRenamed("together", "weight"))
    return graph.topics.join(ranks, "node").select("topic", "links", "score")


def cluster_weekly_stories(
    dated_records: DataFrame, min_cooccurrences: int = 3, min_jaccard: float = 0.2
) -> DataFrame:
    """Cluster each week's topics into stories, each labelled with the topic that sorts first.

    Two topics are linked if they co-occur in at least ``min_cooccurrences`` records and the Jaccard
    similarity of their record sets is at least ``min_jaccard``. A story is a connected component.
    """
    weekly_records = dated_records.withColumn("week_start", trunc("date", "week"))
    graph = build_topic_graph(weekly_records, min_cooccurrences, ["week_start"])
    links = graph.with_ends().where(
        col("together") / union_record_count() >= min_jaccard
    )
    members = graph.topics.join(connected_components(links), "node")
    stories = members.groupBy("component").agg(
        F.min("topic").alias("story"), count("*").alias("story_size")
    )
    labelled = LookupTable.of(stories).join(members, "component")
    return labelled.select("week_start", "topic", "story", "story_size")


def _majority_vote(
    votes: DataFrame, key_col: str, weight_col: str = "copies"
) -> DataFrame:
    """Return the ``community`` with the most weight per key; ties go to the one that sorts first."""
    totals = votes.groupBy(key_col, "community").agg(F.sum(weight_col).alias("votes"))
    return totals.groupBy(key_col).agg(
        expr("min(struct(-votes, community)).community AS community")
    )


def _propagate_communities(
    members: DataFrame, core_labels: LookupTable, scratch_dir: str
) -> DataFrame:
    """Propagate ``core_labels`` to all members of topic lists and return ``topic, community``.

    A list takes the community with the highest total vote weight (``say``) among its labelled
    topics, and an unlabelled topic takes the majority community of its lists. Remaining topics are
    grouped into connected components by shared lists. Each component is assigned by the same vote
    or, if it has no labelled neighbours, becomes its own community.
    """

    def get_unlabelled_members(df: DataFrame, labels: LookupTable) -> DataFrame:
        list_labels = _majority_vote(labels.join(df, "topic"), "list", "say")
        unlabelled = labels.join(df, "topic", "left_anti")
        return materialize(unlabelled.join(list_labels, "list", "left"), scratch_dir)

    non_core = get_unlabelled_members(members, core_labels)
    one_hop_labels = LookupTable.of(
        _majority_vote(non_core.where("community IS NOT NULL"), "topic"), scratch_dir
    )
    remaining = get_unlabelled_members(
        non_core.where("community IS NULL").drop("community"), one_hop_labels
    )
    min_topics = remaining.groupBy("list").agg(F.min("topic").alias("b"))
    components = connected_components(
        remaining.join(min_topics, "list").withColumnRenamed("topic", "a")
    )
    remaining = LookupTable.of(components.toDF("topic", "group"), scratch_dir).join(
        remaining, "topic", "left"
    )
    remaining = remaining.withColumn("group", coalesce("group", "topic"))
    group_labels = LookupTable.of(
        _majority_vote(remaining.where("community IS NOT NULL"), "group"), scratch_dir
    )
    remaining_labels = group_labels.join(
        remaining.select("topic", "group").distinct(), "group", "left"
    )
    return core_labels.table.union(one_hop_labels.table).union(
        remaining_labels.select("topic", coalesce("community", "group"))
    )


def _label_communities(members: DataFrame) -> DataFrame:
    """Label each community with its most frequent topic and add ``community_size``."""
    communities = members.groupBy("community").agg(
        expr("min(struct(-count, topic)).topic AS name"),
        count("*").alias("community_size"),
    )
    labelled = LookupTable.of(communities).join(members, "community")
    return labelled.selectExpr(
        "topic", "count AS records", "name AS community", "community_size"
    )


def detect_topic_communities(
    records: DataFrame, min_cooccurrences: int = 3
) -> DataFrame:
    """Assign every topic that co-occurs with another to a densely linked community.

    The Louvain method runs on links supported by at least ``min_cooccurrences`` records. All other
    topics are assigned by label propagation through their topic lists, without generating their
    pairs. Returns one row per topic with its number of ``records``, its ``community`` (labelled
    with the most frequent member) and the ``community_size``.
    """
    graph = build_topic_graph(records, min_cooccurrences)
    core_communities = louvain_communities(
        graph.links.withColumnRenamed("together", "weight")
    )
    with scratch_folder(records.sparkSession) as scratch_dir:
        core_labels = _label_communities(
            graph.topics.join(core_communities, "node")
        ).select("topic", "community")
        sets = materialize(topic_sets(records), scratch_dir)
        counts = set_members(sets).groupBy("topic").agg(F.sum("copies").alias("count"))
        counts = LookupTable.of(counts, scratch_dir)
        cooccurring = counts.join(set_members(sets.where(size("topics") > 1)), "topic")
        # Weight votes by inverse topic frequency, or a few hubs would decide every list's label.
        cooccurring = cooccurring.withColumn("say", expr(f"{1 << 40} div count"))
        assignments = _propagate_communities(
            cooccurring, LookupTable.of(core_labels, scratch_dir), scratch_dir
        )
        return _label_communities(materialize(counts.join(assignments, "topic")))
