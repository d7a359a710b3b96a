"""Exact grouping of near-duplicate embeddings using dual-tree traversal of cover trees.

The top level of each label's tree is built in Spark: vectors are assigned to the cell of their
nearest centre, and cell pairs are pruned by covering radius. The remaining cells are split into
blocks to handle skew, and each task traverses the trees of two blocks. Tasks emit link counts and a
spanning forest instead of pairs, so the cost of a large duplicate group is linear in its size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from newstide.functions.fields import let
from newstide.llm.columns import digest, assign_tiles
from newstide.llm.cover_tree import (
    DISTANCE_EPSILON,
    CoverTree,
    cosine_to_distance,
    count_and_union_neighbours,
)
from newstide.llm.groups import label_duplicate_groups
from newstide.operators.graphs import connected_components
from newstide.operators.lookups import LookupTable
from newstide.storage.shipping import apply_to_groups
from newstide.storage.workspace import materialize, scratch_folder

# A vector is shuffled once per block it is compared with, so blocks are as large as a task allows.
VECTORS_PER_BLOCK = 8192
_MAX_ELEMENTS_PER_BLOCK = 1 << 22
# Fan-out of the root. This does not affect results, since a cell can hold any number of blocks.
_CELLS_PER_SPACE = 128


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return let(divisor, lambda d: transform(vector, lambda x: x / d))


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length, dividing by its max absolute value first to avoid overflow."""
    scaled = _divide_vector(vector, greatest(array_max(vector), -array_min(vector)))
    return let(
        scaled,
        lambda v: _divide_vector(v, sqrt(_array_sum(transform(v, lambda x: x * x)))),
    )


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    return sqrt(_array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def _assign_cells(
    nodes_df: DataFrame, block_size: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each node's nearest-centre cell, and each cell's ``centre, radius, blocks``."""
    num_blocks = ceil(
        greatest(
            count("*") / block_size, F.sum(size("vector")) / _MAX_ELEMENTS_PER_BLOCK
        )
    )
    num_cells = least(num_blocks, lit(_CELLS_PER_SPACE)).alias("cells")
    centres_df = materialize(
        LookupTable.of(nodes_df.groupBy("space").agg(num_cells), scratch_dir)
        .join(nodes_df, "space")
        .groupBy("space", pmod("digest.high", "cells").alias("cell"))
        .agg(min_by("vector", "digest.low").alias("centre")),
        scratch_dir,
    )
    candidates_df = centres_df.groupBy("space").agg(
        collect_list(struct("cell", "centre")).alias("all")
    )

    def distance_to_cell(candidate: Column) -> Column:
        distance = _euclidean_distance("vector", candidate["centre"])
        return struct(distance.alias("distance"), candidate["cell"].alias("cell"))

    assigned_df = LookupTable.of(candidates_df, scratch_dir).join(nodes_df, "space")
    assigned_df = assigned_df.withColumn(
        "nearest", array_min(transform("all", distance_to_cell))
    )
    assigned_df = materialize(
        assigned_df.select("space", "node", "copies", "vector", "nearest.*"),
        scratch_dir,
    )
    cells_df = assigned_df.groupBy("space", "cell").agg(
        F.max("distance").alias("radius"), num_blocks.alias("blocks")
    )
    return assigned_df, materialize(
        cells_df.join(centres_df, ["space", "cell"]), scratch_dir
    )


def _find_candidate_cell_pairs(cells_df: DataFrame, threshold: float) -> DataFrame:
    """Prune cell pairs by covering radius; return one row per side with the tile grid size."""
    left_df, right_df = (
        cells_df.select("space", struct("*").alias(side)) for side in ("one", "other")
    )
    min_distance = (
        _euclidean_distance("one.centre", "other.centre")
        - col("one.radius")
        - col("other.radius")
    )
    pairs_df = left_df.join(right_df, "space").where("one.cell <= other.cell")
    return pairs_df.where(
        min_distance <= float(cosine_to_distance(threshold)) + DISTANCE_EPSILON
    ).selectExpr(
        "space",
        "stack(2, one.cell, true, other.cell, false) AS (cell, is_row)",
        "one.cell AS row_cell",
        "other.cell AS column_cell",
        "one.blocks AS rows",
        "other.blocks AS columns",
    )


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the neighbour count (``reaches``) and component ``root`` of a tile's linked nodes.

    Counts include exact duplicates. A diagonal tile (``alone``) compares a block with itself, so
    each node's count then includes its own copies.
    """
    points = tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    is_row = tile["is_row"].to_numpy()
    copies = tile["copies"].to_numpy()
    trees = [
        CoverTree.of(points, np.flatnonzero(mask))
        for mask in (is_row, ~is_row)
        if mask.any()
    ]
    neighbour_counts = np.zeros_like(copies)
    roots = np.arange(len(tile))
    if len(trees) == 2 or tile["alone"][0].as_py():
        neighbour_counts, roots = count_and_union_neighbours(
            trees[0], trees[-1], copies, threshold
        )
    result = pa.table(
        {
            "node": tile["node"],
            "reaches": neighbour_counts,
            "root": tile["node"].take(roots),
        }
    )
    return result.filter(neighbour_counts > 0)


def _find_similarity_links(
    nodes_df: DataFrame, threshold: float, block_size: int, scratch_dir: str
) -> DataFrame:
    assigned_df, cells_df = _assign_cells(nodes_df, block_size, scratch_dir)
    tile = assign_tiles(col("is_row"), xxhash64("node"), col("rows"), col("columns"))
    # Within a cell, keep only the upper-triangle tiles and one side of each diagonal tile.
    diagonal_offset = expr(
        "if(row_cell = column_cell, tile % columns - tile div columns, 1)"
    )
    tiles = (
        LookupTable.of(_find_candidate_cell_pairs(cells_df, threshold), scratch_dir)
        .join(assigned_df, ["space", "cell"])
        .withColumn("tile", tile)
        .where((diagonal_offset > 0) | ((diagonal_offset == 0) & col("is_row")))
        .withColumn("alone", diagonal_offset == 0)
        .groupBy("space", "row_cell", "column_cell", "tile")
    )
    output_schema = "node long, reaches long, root long"
    return materialize(
        apply_to_groups(tiles, partial(_compare_tile, threshold), output_schema),
        scratch_dir,
    )


def find_vector_duplicate_groups(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity is at least ``threshold``. ``component_id`` is the smallest ID in the connected
    component, and that vector is marked ``kept``. A row has no links if its label is null, or its
    vector is null, empty, all zeros or contains a null or non-finite value. Duplicate rows link to
    each other. A row with a null ID is kept only if every ID in its group is null. Extra columns
    are ignored.

    Pruning relies on clustered data: for uniformly distributed high-dimensional vectors, any exact
    method degrades to comparing all pairs of blocks within a label.
    """
    if not -1 < threshold < 1 - DISTANCE_EPSILON**2:
        raise ValueError(f"the threshold must lie between -1 and 1, not at {threshold}")
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    vectors_df = embeddings_df.select(
        "vec_id",
        when(is_valid, digest("label", vector)).alias("digest"),
        concat_ws(" ", size(vector), col("label").cast("string")).alias("space"),
        vector.alias("vector"),
    )
    nodes_df = materialize(
        vectors_df.where("digest IS NOT NULL")
        .groupBy("digest", "space")
        .agg(
            F.min("vec_id").alias("least_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumns(
            {
                "vector": _l2_normalize(col("vector")),
                "node": monotonically_increasing_id(),
            }
        )
    )
    with scratch_folder(embeddings_df.sparkSession) as scratch_dir:
        links_df = _find_similarity_links(
            nodes_df, threshold, vectors_per_block, scratch_dir
        )
        edges_df = links_df.where("node != root").selectExpr("node AS a", "root AS b")
        components = LookupTable.of(connected_components(edges_df))
        degrees_df = links_df.groupBy("node").agg(
            (F.sum("reaches") - 1).alias("n_links")
        )
        degrees_df = (
            degrees_df.where("n_links > 0")
            .join(nodes_df, "node")
            .select("digest", "n_links")
        )
        link_counts_df = LookupTable.of(degrees_df).join(
            vectors_df.select("vec_id", "digest"), "digest", "left"
        )
    return label_duplicate_groups(
        link_counts_df.fillna(0, "n_links"), "vec_id", nodes_df, components
    )
