"""Near-duplicate detection using tensored MinHash LSH, with edges verified on full shingle sets.

Any two texts that share a bucket and meet the similarity threshold end up in the same group,
without enumerating all pairs in any bucket, regardless of its size:

1. Texts with identical shingle sets are deduplicated into one node.
2. Each node is compared with the representative of each of its buckets, which resolves close
   duplicates.
3. Nodes whose buckets still span several groups can match only through one of their rarest shingles
   (prefix filtering; Xiao et al., 2008). This exact filter prunes texts that merely share a
   passage. The rest are compared against their entire candidate groups, one tile at a time.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from newstide.llm.batches import sizes_to_offsets, make_text_udf
from newstide.llm.columns import digest, assign_tiles
from newstide.llm.groups import label_duplicate_groups
from newstide.llm.shingles import TensoredBanding
from newstide.operators.graphs import connected_components
from newstide.operators.lookups import HotKeys, LookupTable, get_rows_per_slice
from newstide.storage.workspace import materialize, scratch_folder

SIMILARITY_THRESHOLD = Fraction(3, 4)
SETS_PER_TILE = 128

ColumnOrArray = Column | np.ndarray


def _meets_jaccard_threshold(
    overlap: ColumnOrArray, size_sum: ColumnOrArray, similarity: Fraction
) -> ColumnOrArray:
    """Check whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
    return (
        overlap * similarity.denominator >= (size_sum - overlap) * similarity.numerator
    )


def _find_shared_half_keys(nodes: DataFrame, scratch_dir: str) -> DataFrame:
    """Return nodes with at least two shared half keys in ``halves``, each with its ``count``.

    A bucket key can collide only if both its halves do, so most texts need no bucket key.
    ``typical`` scores how representative a node is: the more frequent its half keys, the higher.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = LookupTable.of(
        half_keys.groupBy("half").count().where("count > 1"), scratch_dir
    )
    halves_col = sort_array(collect_list(struct("half", "count"))).alias("halves")
    score_col = (F.sum("count") + xxhash64("node") / 2.0**64).alias("typical")
    candidates = (
        shared_keys.join(half_keys, "half").groupBy("node").agg(halves_col, score_col)
    )
    return materialize(candidates.where("size(halves) > 1"), scratch_dir)


def _table_keys(candidates: DataFrame) -> DataFrame:
    """Emit one ``bucket`` per pair of a node's half keys, with an upper bound on bucket size."""
    return (
        candidates.selectExpr("*", "posexplode(halves) AS (place, one)")
        .selectExpr("*", "explode(slice(halves, place + 2, size(halves))) AS other")
        .selectExpr(
            *candidates.drop("halves").columns,
            "xxhash64(one.half, other.half) AS bucket",
            "least(one.count, other.count) AS at_most",
        )
    )


def _assign_lsh_buckets(
    candidates: DataFrame, scratch_dir: str, **aggs: Column
) -> DataFrame:
    """Return one row per node and bucket, with the bucket's ``members`` count and ``aggs``.

    Buckets known to be small use a window function. Potentially skewed buckets use a group-by,
    which partially aggregates before the shuffle, and the result is joined back.
    """
    aggs, limit = {"members": count("*"), **aggs}, get_rows_per_slice(
        candidates.sparkSession
    )
    bucket_window = Window.partitionBy("bucket")
    small = _table_keys(candidates).where(col("at_most") <= limit)
    small = small.withColumns(
        {name: agg.over(bucket_window) for name, agg in aggs.items()}
    )
    skewed = _table_keys(candidates.where(col("typical") > limit)).where(
        col("at_most") > limit
    )
    bucket_stats = skewed.groupBy("bucket").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return small.unionByName(
        LookupTable.of(bucket_stats, scratch_dir).join(skewed, "bucket")
    )


def _iter_shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        end_offsets = np.cumsum(batch["shingles"].value_lengths().to_numpy())
        shingle_sets = np.split(
            batch["shingles"].flatten().to_numpy(), end_offsets[:-1]
        )
        keys = [
            batch[name].to_pylist() for name in ("group", "tile", "is_probe", "node")
        ]
        yield from zip(*keys, shingle_sets)


def _find_matching_probes(tile: Iterator[tuple], similarity: Fraction) -> Iterator[int]:
    """Yield the probes that match any member of the tile. Members must precede probes."""
    members, vocabulary = [], None
    for *_, is_probe, node, shingles in tile:
        if not is_probe:
            members.append(shingles)
        elif members:
            if vocabulary is None:
                sizes = np.array([len(member) for member in members])
                vocabulary, codes = np.unique(
                    np.concatenate(members), return_inverse=True
                )
            positions = np.searchsorted(vocabulary, shingles) % len(vocabulary)
            in_probe = np.zeros(len(vocabulary), np.int32)
            in_probe[positions[vocabulary[positions] == shingles]] = 1
            overlaps = np.add.reduceat(in_probe[codes], sizes_to_offsets(sizes)[:-1])
            if _meets_jaccard_threshold(
                overlaps, sizes + len(shingles), similarity
            ).any():
                yield node


def _compare_tiles(
    similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (group, _), tile in groupby(_iter_shingle_rows(batches), itemgetter(0, 1)):
        if matches := list(_find_matching_probes(tile, similarity)):
            yield pa.record_batch({"a": matches, "b": [group] * len(matches)})


def _verify_candidates(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    similarity: Fraction,
    scratch_dir: str,
) -> DataFrame:
    """Return an edge ``a, b`` from each probe to its group if it matches any group member.

    ``candidates`` is a materialized table of ``node, group, is_probe``.
    """
    grid_sizes = candidates.groupBy("group").agg(
        ceil(count_if("is_probe") / SETS_PER_TILE).alias("rows"),
        ceil(count_if(~col("is_probe")) / SETS_PER_TILE).alias("columns"),
    )
    tile = assign_tiles(col("is_probe"), xxhash64("node"), col("rows"), col("columns"))
    assignments = LookupTable.of(grid_sizes.where("rows > 0"), scratch_dir).join(
        candidates, "group"
    )
    assignments = LookupTable.of(
        assignments.select("node", "group", "is_probe", tile.alias("tile")), scratch_dir
    )
    tiles = assignments.join(shingle_sets, "node").repartition("group", "tile")
    tiles = tiles.sortWithinPartitions("group", "tile", "is_probe")
    return materialize(
        tiles.mapInArrow(partial(_compare_tiles, similarity), "a long, b long"),
        scratch_dir,
    )


def _find_remaining_candidates(
    unresolved: DataFrame, similarity: Fraction, scratch_dir: str
) -> DataFrame:
    """Prefix-filter ``node, group, shingles`` into probes and members for all cross-group edges.

    A shingle's ``reach`` is the maximum overlap between its node and another group if it is the
    rarest shingle they share. The larger set of each pair is the probe; the smaller one needs
    enough ``reach`` to match a set of its own size. The prefix index is aggregated by group, so
    near duplicates produce a single entry per shingle.
    """
    size, max_overlap = col("size"), col("reach")
    with_size = unresolved.withColumn("size", F.size("shingles").cast("long"))
    shingles = with_size.select(
        "node", "group", size, explode("shingles").alias("shingle")
    )
    spans_groups = (F.min("group") < F.max("group")).alias("spans")
    counts = shingles.groupBy("shingle").agg(count("*").alias("count"), spans_groups)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    probe_prefixes = materialize(
        LookupTable.of(counts.where("spans").drop("spans"), scratch_dir)
        .join(shingles, "shingle")
        .withColumn("reach", row_number().over(frequency_window).cast("long"))
        .where(_meets_jaccard_threshold(max_overlap, size + max_overlap, similarity)),
        scratch_dir,
    )
    index_prefixes = probe_prefixes.where(
        _meets_jaccard_threshold(max_overlap, 2 * size, similarity)
    )
    prefix_index = index_prefixes.groupBy("shingle", col("group").alias("other")).agg(
        F.min(size).alias("least_size"), F.max(max_overlap).alias("most_reach")
    )
    probes = (
        LookupTable.of(prefix_index, scratch_dir)
        .join(probe_prefixes, "shingle")
        .where("other != group AND least_size <= size")
        .where(
            _meets_jaccard_threshold(
                least(max_overlap, "most_reach"), size + col("least_size"), similarity
            )
        )
        .selectExpr("node", "other AS group", "true AS is_probe")
    )
    members = index_prefixes.selectExpr("node", "group", "false")
    return materialize(probes.union(members).distinct(), scratch_dir)


def _find_duplicate_components(
    texts: DataFrame,
    hot: HotKeys,
    nodes: DataFrame,
    banding: TensoredBanding,
    similarity: Fraction,
) -> LookupTable:
    """Map each connected ``node`` to its ``component``. Only colliding texts get a shingle set."""
    with scratch_folder(texts.sparkSession) as scratch_dir:
        candidates = _find_shared_half_keys(nodes, scratch_dir)
        buckets = _assign_lsh_buckets(
            candidates, scratch_dir, leader=max_by("node", "typical")
        ).where("members > 1")
        leader_pairs = buckets.selectExpr(
            "node", "leader AS group", "node != leader AS is_probe"
        )
        leader_pairs = materialize(leader_pairs.distinct(), scratch_dir)
        row_keys = LookupTable.of(
            nodes.select("node", "row").join(leader_pairs, "node", "left_semi"),
            scratch_dir,
        )
        shingles_udf = make_text_udf(texts.sparkSession, banding.sets, "array<long>")
        shingle_sets = row_keys.join(texts, "row", hot=hot).dropDuplicates(["node"])
        shingle_sets = materialize(
            shingle_sets.select("node", shingles_udf(col("text")).alias("shingles")),
            scratch_dir,
        )
        components = LookupTable.of(
            connected_components(
                _verify_candidates(leader_pairs, shingle_sets, similarity, scratch_dir)
            )
        )

        with_group = components.join(candidates, "node", "left").selectExpr(
            *candidates.columns, "coalesce(component, node) AS group"
        )
        # Skip two-member buckets, whose only pair has already been compared.
        mixed_buckets = _assign_lsh_buckets(
            with_group, scratch_dir, low=F.min("group"), high=F.max("group")
        )
        mixed_buckets = mixed_buckets.where("members > 2 AND low < high")
        unresolved = LookupTable.of(
            mixed_buckets.select("node", "group").distinct(), scratch_dir
        )
        if unresolved.table.isEmpty():
            return components
        remaining = _find_remaining_candidates(
            unresolved.join(shingle_sets, "node"), similarity, scratch_dir
        )
        new_edges = _verify_candidates(remaining, shingle_sets, similarity, scratch_dir)
        if new_edges.isEmpty():
            return components
        return LookupTable.of(connected_components(new_edges.union(components.table)))


def _build_duplicate_groups(
    documents: DataFrame, banding: TensoredBanding, similarity: Fraction
) -> DataFrame:
    """Return each document's duplicate group, with a ``row`` key hashed from its id and text."""
    texts = documents.select("doc_id", "text", digest("doc_id", "text").alias("row"))
    sketch_udf = make_text_udf(
        documents.sparkSession,
        banding.sketches,
        "size long, digest binary, halves array<long>",
    )
    sketches = texts.withColumn("sketch", sketch_udf(col("text")))
    sketches = materialize(sketches.select("doc_id", "row", "sketch.*"))
    nodes = materialize(
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("least_id"),
            count("*").alias("copies"),
            F.min("row").alias("row"),
            first("halves").alias("halves"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    hot_keys = HotKeys(sketches, "row")
    components = _find_duplicate_components(
        texts.drop("doc_id"), hot_keys, nodes, banding, similarity
    )
    doc_digests = sketches.selectExpr("doc_id", "size AS n_shingles", "row", "digest")
    return label_duplicate_groups(doc_digests, "doc_id", nodes, components)


def find_near_duplicate_groups(
    documents: DataFrame,
    banding: TensoredBanding = TensoredBanding(),
    similarity: Fraction = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row.

    Two texts are connected if the Jaccard similarity of their shingle sets is at least
    ``similarity``. ``component_id`` is the smallest id in the connected component, and that
    document is ``kept``. Texts that are null or have no words never match. Each row is evaluated on
    its own text, so duplicate rows get identical results. A row with a null id is kept only if all
    ids in its group are null. Other columns are ignored.
    """
    return _build_duplicate_groups(documents, banding, similarity).drop("row")


def drop_near_duplicates(
    documents: DataFrame,
    banding: TensoredBanding = TensoredBanding(),
    similarity: Fraction = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the ``kept`` rows unchanged, deduplicating rows with the same id and text."""
    groups = _build_duplicate_groups(documents, banding, similarity)
    row_counts = groups.groupBy("row", "kept").count()
    hot_keys = HotKeys(groups, "row")
    duplicate_keys = LookupTable.of(
        row_counts.where("NOT kept OR count > 1").drop("count")
    )
    records = documents.select(
        struct("*").alias("record"), digest("doc_id", "text").alias("row")
    )
    deduplicated = duplicate_keys.join(records, "row", "left_anti", hot_keys)
    repeated_keys = duplicate_keys.where("kept")
    if not repeated_keys.table.isEmpty():
        deduplicated = deduplicated.union(
            repeated_keys.join(records, "row", "left_semi", hot_keys).dropDuplicates(
                ["row"]
            )
        )
    return deduplicated.select("record.*")
