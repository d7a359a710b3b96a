import math

import numpy as np
import pytest

from newstide.llm.cover_tree import CoverTree, find_close_node_pairs
from newstide.llm.queries import embedding_duplicates, read_corpus_table
from newstide.llm.vector_duplicates import find_vector_duplicate_groups
from tests.llm.support import (
    find_connected_components,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count, dimensions, seed):
    """Generate unit vectors in tight, loose and overlapping clusters."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[rng.integers(0, 12, count)]
    noise = rng.normal(size=centres.shape) * rng.choice(
        [1e-9, 0.02, 0.3, 1], (count, 1)
    )
    points = centres + noise
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_duplicates(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.93) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return to_sorted_tuples(
        (n, degree, roots[n], n == roots[n]) for n, degree in zip(ids.tolist(), degrees)
    )


def test_cover_tree_levels_are_nested_with_halving_radii():
    points = make_clustered_vectors(800, 5, seed=0)
    tree = CoverTree.of(points, np.arange(800))
    for node in np.flatnonzero(tree.sizes > 1):
        (children, _), members = tree.below(np.array([node])), tree.members(
            np.array([node])
        )
        centres = points[tree.centres(children)]
        assert tree.centres(children)[0] == tree.centres(node)
        assert tree.members(children).tolist() == members.tolist()
        assert (
            np.linalg.norm(points[members] - centres[0], axis=1).max()
            <= tree.radii[node] + 1e-7
        )
        if len(children) < len(members):
            max_child_radius = 2.0 ** math.floor(math.log2(tree.radii[node]))
            distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 2 * np.eye(
                len(centres)
            )
            assert tree.radii[children].max() <= max_child_radius < distances.min()


@pytest.mark.parametrize("dimensions", [2, 6, 64])
def test_traversal_yields_each_close_pair_once_and_prunes(dimensions):
    points = make_clustered_vectors(900, dimensions, seed=1)
    left = CoverTree.of(points, np.arange(500))
    right = CoverTree.of(points[500:], np.arange(400))
    match_counts = np.zeros((500, 400), int)
    num_node_pairs = 0
    for left_nodes, right_nodes in find_close_node_pairs(left, right, 0.93):
        num_node_pairs += len(left_nodes)
        for left_node, right_node in zip(left_nodes[:, None], right_nodes[:, None]):
            match_counts[
                np.ix_(left.members(left_node), right.members(right_node))
            ] += 1
    assert (match_counts == (points[:500] @ points[500:].T >= 0.93)).all()
    assert num_node_pairs < match_counts.sum()


@pytest.mark.parametrize("dimensions", [3, 16])
def test_matches_brute_force_across_cells_and_blocks(spark, spread_spark, dimensions):
    points = (
        make_clustered_vectors(600, dimensions, seed=2) * np.arange(1, 601)[:, None]
    )
    points = np.vstack([points, points[[7] * 300]])
    rows = [
        (2000 - n, point.tolist(), int(n % 10 == 0)) for n, point in enumerate(points)
    ]
    embeddings_df = table(
        spark if dimensions == 3 else spread_spark, rows, VECTORS_SCHEMA
    )
    assert to_sorted_tuples(
        find_vector_duplicate_groups(embeddings_df, vectors_per_block=40)
    ) == brute_force_duplicates(rows)


def test_handles_threshold_boundary_and_edge_case_rows(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 20)] + [
        (1, [1.0, 0.0], 1),
        (2, make_unit_vector(0.93 + 1e-12), 1),
        (3, [1.0, 0.0], 2),
        (4, make_unit_vector(0.93 - 1e-12), 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (8, [1e300, 1e300], 3),
        (9, [1e-300, 1e-300], 3),
        (9, [1e-300, 1e-300], 3),
        (None, [2.0, 2.0], 3),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "node", "digest", "n_links", "vector"
    )
    singletons = [(n, 0, n, True) for n in [*range(3, 8), *range(20, 32)]]
    duplicates = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (8, 3, 8, True),
        (None, 3, 8, False),
    ]
    expected = singletons + duplicates + [(9, 3, 8, False)] * 2
    assert to_sorted_tuples(
        find_vector_duplicate_groups(embeddings_df)
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_vector_duplicate_groups(table(spark, [], VECTORS_SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, archive):
    rows = read_corpus_table(spark, archive, "embeddings").collect()
    assert to_sorted_tuples(
        embedding_duplicates(spark, archive)
    ) == brute_force_duplicates(rows)
