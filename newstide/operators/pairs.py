"""Topic co-occurrence counts: how often two topics appear in the same record.

A list of n names yields n(n-1)/2 pairs, and long lists are never truncated. Four optimizations
keep the cost manageable without changing the result:

* Each list is first pruned to the topics that can still appear in the result.
* Identical lists are deduplicated into one weighted row, so duplicates add no work.
* When a few large lists would produce most of the pairs, they are probed instead of expanded.
* Long lists are split into tiles across tasks, which bounds how far any one row can explode.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    when,
)

from newstide.operators.counting import Keys, count_records_by_topic
from newstide.operators.graphs import symmetrize_links
from newstide.operators.lists import trimmed_lists
from newstide.operators.lookups import LookupTable
from newstide.operators.partitioning import spread
from newstide.storage.workspace import materialize

TILE_SIZE = 64
LARGE_LIST_THRESHOLD = 256
PAIRS_PER_TASK = 20_000_000


class TopicGraph(NamedTuple):
    """Co-occurrence graph of ``topics`` (``topic, node, count``) and ``links`` (``a, b, together``)."""

    topics: LookupTable
    links: DataFrame

    def with_ends(self) -> DataFrame:
        """Join each link to the topic columns of both endpoints, suffixed ``_a`` and ``_b``."""
        links = self.links
        topic_columns = self.topics.table.drop("node").columns
        for endpoint in ("a", "b"):
            aliased_columns = [f"{name} AS {name}_{endpoint}" for name in topic_columns]
            links = self.topics.select(f"node AS {endpoint}", *aliased_columns).join(
                links, endpoint
            )
        return links


def _split_into_tiles(lists: DataFrame, by: Keys) -> DataFrame:
    """Pair each ``left`` slice of a list with every later slice as ``right``, and once with null."""

    def explode_offsets(start: Column) -> Column:
        return explode(sequence(start, size("items"), lit(TILE_SIZE)))

    left = F.slice("items", "row", TILE_SIZE)
    right = when(col("column") > col("row"), F.slice("items", "column", TILE_SIZE))
    return (
        lists.withColumn("row", explode_offsets(lit(1)))
        .withColumn("column", explode_offsets(col("row")))
        .select(*by, left.alias("left"), right.alias("right"), "copies")
    )


def _estimate_pair_count() -> Column:
    return F.pow(size("items"), 2) / 2


def count_pairs(lists: DataFrame, by: Keys = (), all_short: bool = False) -> DataFrame:
    """Count co-occurring items in materialized lists as ``a, b, together``, with ``a < b``.

    Tiles are repartitioned according to the estimated number of pairs. Set ``all_short`` when all
    lists are known to be short: this skips the repartition, and ``lists`` need not be materialized.
    """
    tiles = _split_into_tiles(lists, by)
    if not all_short:
        estimated_pairs = lists.agg(F.sum(_estimate_pair_count())).first()[0] or 0
        tiles = spread(tiles, tasks=math.ceil(estimated_pairs / PAIRS_PER_TASK))
    subsequent_items = coalesce("right", F.slice("left", col("index") + 2, TILE_SIZE))
    return (
        tiles.select("*", posexplode_outer("left").alias("index", "a"))
        .select(*by, "a", explode(subsequent_items).alias("b"), "copies")
        .groupBy(*by, "a", "b")
        .agg(F.sum("copies").alias("together"))
    )


def _count_pairs_with_pruning(
    short_lists: DataFrame, large_lists: DataFrame, min_support: int
) -> DataFrame:
    """Count every pair that can reach ``min_support``, without fully expanding the large lists.

    A pair can reach the threshold from large lists alone only if both items do. Such items form
    the core of a large list and are paired directly. Any other frequent pair must also occur in a
    short list, so it is generated there and then looked up in the few large lists that contain its
    non-core item.
    """
    members = large_lists.select("list", "copies", explode("items").alias("item"))
    support = members.groupBy("item").agg(
        (F.sum("copies") >= min_support).alias("in_core")
    )
    members = LookupTable.of(LookupTable.of(support).join(members, "item"))
    core_items = sort_array(collect_list("item")).alias("items")
    core_lists = (
        members.table.where("in_core").groupBy("list", "copies").agg(core_items)
    )
    candidate_pairs = materialize(
        count_pairs(short_lists.unionByName(materialize(core_lists)))
    )
    non_core_members = members.where("NOT in_core").select(
        "item AS a", "list", "copies"
    )
    large_list_matches = (
        members.select("item AS b", "list", "in_core")
        .join(
            non_core_members.join(symmetrize_links(candidate_pairs), "a"), ["b", "list"]
        )
        .where("in_core OR a < b")
        .select(least("a", "b"), greatest("a", "b"), "copies")
    )
    return (
        candidate_pairs.union(large_list_matches)
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def find_frequent_pairs(lists: DataFrame, min_support: int) -> DataFrame:
    """Return ``a, b, together`` for pairs in at least ``min_support`` lists, weighted by ``copies``."""
    lists = materialize(
        lists.select("items", "copies", monotonically_increasing_id().alias("list"))
    )
    is_large = size("items") > LARGE_LIST_THRESHOLD
    pair_count = _estimate_pair_count()
    if lists.agg(F.sum(when(is_large, pair_count)) > F.sum(pair_count) / 2).first()[0]:
        pairs = _count_pairs_with_pruning(
            lists.where(~is_large), lists.where(is_large), min_support
        )
    else:
        pairs = count_pairs(lists)
    return materialize(pairs.where(col("together") >= min_support))


def build_topic_graph(
    records: DataFrame, min_support: int, by: Keys = ()
) -> TopicGraph:
    """Build a graph linking the topics that co-occur in at least ``min_support`` records.

    Most topics are too rare to have a link and are dropped before pairs are generated. The rest get
    integer node IDs, which are materialized to keep them stable. With ``by``, a topic has a
    separate node in each group, so links never cross groups.
    """
    frequent_topics = count_records_by_topic(records, by).where(
        col("count") >= min_support
    )
    topics = LookupTable.of(
        frequent_topics.withColumn("node", monotonically_increasing_id())
    )
    lists = trimmed_lists(records, topics.select("*", "node AS item"), by)
    return TopicGraph(topics, find_frequent_pairs(lists, min_support))
