"""Bin-pack document pieces into fixed-size sequences and report the optimality gap.

Pieces are hash-partitioned into partitions of bounded size, each packed with best-fit decreasing
(Ding et al., 2024). Dual feasible functions give a lower bound on the number of sequences per
partition (Fekete and Schepers, 2001). A partition that meets its bound is provably optimal and is
not repacked. Partitions with a gap are paired in each round and repacked together.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newstide.operators.lookups import hashable_columns
from newstide.storage.shipping import apply_to_groups
from newstide.storage.workspace import materialize, scratch_folder

PIECES_PER_PARTITION = 1 << 16

_DUAL_FEASIBLE_PARAMS = range(1, 21)
_PLACEMENT_SCHEMA = "row long, draw long, length long, partition long, sequence_id long, offset long, gap long"


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first in the fullest bin they fit."""
    bins_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    space_bitmask, n_bins, assignments = 0, 0, []
    order = np.argsort(-lengths, kind="stable")
    for length in lengths[order].tolist():
        if fit_mask := space_bitmask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            assignments.append(bins_by_space[free_space].pop())
            if not bins_by_space[free_space]:
                space_bitmask ^= 1 << free_space
        else:
            assignments.append(n_bins)
            free_space, n_bins = capacity, n_bins + 1
        bins_by_space[free_space - length].append(assignments[-1])
        space_bitmask |= 1 << (free_space - length)
    return np.array(assignments, np.int64)[np.argsort(order)]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function rescales items so that any set that fit in a bin still does, so the
    rescaled total also gives a bound. This tries the identity and twenty step functions, each after
    dropping items below a threshold and rounding up those that leave less free space than it.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    functions = [sizes]
    for n_steps in _DUAL_FEASIBLE_PARAMS:
        step, remainder = np.divmod(sizes * (n_steps + 1), capacity)
        functions.append(np.where(remainder == 0, sizes * n_steps, step * capacity))
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_rounded_up = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(scaled_sizes: np.ndarray) -> int:
        prefix_sums = np.cumsum(counts * scaled_sizes)
        scaled_capacity = scaled_sizes[capacity]
        totals = (
            prefix_sums[capacity - thresholds]
            - prefix_sums[thresholds - 1]
            + n_rounded_up * scaled_capacity
        )
        return int(-(-totals.max() // scaled_capacity))

    return max(map(compute_bound, functions))


def _build_placement_table(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Return a partition's placements and ``gap``. Each sequence's id is its first ``row``."""
    order = np.argsort(bins, kind="stable")
    pieces = pieces.select(["row", "draw", "length"]).take(order)
    lengths = pieces["length"].to_numpy()
    _, first_indices, bins = np.unique(
        bins[order], return_index=True, return_inverse=True
    )
    starts = np.cumsum(lengths) - lengths
    placement_cols = {
        "partition": np.full(len(bins), partition),
        "sequence_id": pieces["row"].take(first_indices[bins]),
        "offset": starts - starts[first_indices[bins]],
        "gap": np.full(
            len(bins), len(first_indices) - bin_count_lower_bound(lengths, capacity)
        ),
    }
    return pa.table(dict(zip(pieces.column_names, pieces.columns)) | placement_cols)


def _pack_partition(capacity: int, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by([("draw", "ascending"), ("row", "ascending")])
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _build_placement_table(
        pieces, bins, pieces["partition"][0].as_py(), capacity
    )


def _repack_partition_pair(capacity: int, pair: pa.Table) -> pa.Table:
    """Repack two partitions together without increasing the bin count, then split them again.

    One partition gets the emptier bins and the other the fuller ones. This concentrates free space
    in a few partitions, where it can add up to whole sequences.
    """
    partition_ids = np.unique(pair["partition"].to_numpy()).tolist()
    if len(partition_ids) < 2:
        return pair
    pair = pair.sort_by([("draw", "ascending"), ("row", "ascending")])
    lengths = pair["length"].to_numpy()
    current_bins = np.unique(pair["sequence_id"].to_numpy(), return_inverse=True)[1]
    is_underfilled = np.bincount(current_bins, lengths)[current_bins] < capacity
    repacked_bins = current_bins.copy()
    repacked_bins[is_underfilled] = len(current_bins) + best_fit_decreasing(
        lengths[is_underfilled], capacity
    )
    packings = (repacked_bins, best_fit_decreasing(lengths, capacity), current_bins)
    bins = min(packings, key=lambda packing: len(np.unique(packing)))
    fill_key = (
        np.bincount(bins, lengths).astype(np.int64)[bins] * (bins.max() + 1) + bins
    )
    is_emptier = fill_key <= np.sort(fill_key)[(len(bins) - 1) // 2]
    splits = zip((is_emptier, ~is_emptier), partition_ids)
    return pa.concat_tables(
        _build_placement_table(pair.filter(mask), bins[mask], partition_id, capacity)
        for mask, partition_id in splits
    )


def _pack_short_pieces(
    short_pieces: DataFrame, capacity: int, pieces_per_partition: int, scratch_dir: str
) -> DataFrame:
    """Pack ``row, draw, length`` rows. Round i pairs partitions whose ids differ only in bit i."""
    n_rounds = (max(short_pieces.count() - 1, 0) // pieces_per_partition).bit_length()
    partitioned = short_pieces.withColumn(
        "partition", pmod(xxhash64("draw", "row"), lit(1 << n_rounds))
    )
    packed = apply_to_groups(
        partitioned.groupBy("partition"),
        partial(_pack_partition, capacity),
        _PLACEMENT_SCHEMA,
    )
    packed = materialize(packed, scratch_dir)
    optimal_dfs = []
    for bit in range(n_rounds):
        with_gap = packed.where("gap > 0")
        if not with_gap.agg(F.min("partition") < F.max("partition")).first()[0]:
            break
        optimal_dfs.append(packed.where("gap = 0"))
        pairs = with_gap.groupBy(col("partition").bitwiseOR(1 << bit))
        packed = materialize(
            apply_to_groups(
                pairs, partial(_repack_partition_pair, capacity), _PLACEMENT_SCHEMA
            ),
            scratch_dir,
        )
    return reduce(DataFrame.union, optimal_dfs, packed)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_partition: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    ``partition`` is where the piece was packed, and ``gap`` is that partition's sequence count
    minus its lower bound; 0 proves it optimal. A piece whose ``length`` equals ``capacity`` gets
    its own sequence and a null partition. A piece whose length is null or outside 1 to ``capacity``
    is left unassigned. Duplicate rows are separate pieces, and existing columns with these four
    names are overwritten. The packing rounds shuffle only keys and lengths. The placement of
    equal-length pieces may depend on the input's partitioning and row order.
    """
    pieces = pieces.drop("sequence_id", "offset", "partition", "gap")
    indexed = materialize(
        pieces.select(
            struct("*").alias("piece"),
            monotonically_increasing_id().alias("row"),
            xxhash64(*hashable_columns(pieces)).alias("draw"),
            col("length").cast("long"),
        )
    )
    is_short = coalesce(col("length").between(1, capacity - 1), lit(False))
    with scratch_folder(pieces.sparkSession) as scratch_dir:
        short_pieces = indexed.where(is_short).drop("piece")
        placements = _pack_short_pieces(
            short_pieces, capacity, pieces_per_partition, scratch_dir
        )
        placements = materialize(placements.drop("draw", "length"))
    packed = indexed.where(is_short).join(placements, "row")
    when_full = partial(when, col("length") == capacity)
    full_or_invalid = indexed.where(~is_short).select(
        "piece.*", when_full(col("row")), when_full(0), lit(None), when_full(0)
    )
    return packed.select("piece.*", "sequence_id", "offset", "partition", "gap").union(
        full_or_invalid
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one ``sequence_id, doc_ids, lengths, ids`` row per sequence."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("parts")).select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
