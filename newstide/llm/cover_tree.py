"""Cover trees over unit vectors, with a dual-tree traversal that finds all similar pairs.

See Beygelzimer, Kakade and Langford (2006) for the tree and Curtin et al. (2013) for the traversal.
Distances are Euclidean (chord lengths on the unit sphere), so they decrease as cosine similarity
increases and satisfy the triangle inequality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from newstide.llm.batches import sizes_to_offsets, concat_ranges

# Well above distance rounding error. Bounds this close to the threshold are inconclusive.
DISTANCE_EPSILON = 1e-6

_LEAF_SIZE = 16
_CENTRE_BATCH_SIZE = 128

NodePairs = Iterator[tuple[np.ndarray, np.ndarray]]


def cosine_to_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _assign_greedy_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to a centre within ``radius``, keeping centres further apart."""
    centres = np.empty(len(points), np.int64)
    remaining = np.arange(len(points))
    while len(remaining):
        within_radius = (
            points[remaining[:_CENTRE_BATCH_SIZE]] @ points[remaining].T
            >= 1 - radius**2 / 2
        )
        uncovered = np.ones(len(remaining), bool)
        for candidate, covers in enumerate(within_radius):
            if uncovered[candidate]:
                covers[candidate] = True
                centres[remaining[covers & uncovered]] = remaining[candidate]
                uncovered &= ~covers
        remaining = remaining[uncovered]
    return centres


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as flat arrays.

    Node i contains the ``sizes[i]`` points of ``order`` starting at ``starts[i]``. The first is its
    centre, and all lie within ``radii[i]`` of it. Its children are the nodes from ``children[i]``
    up to ``children[i + 1]``. Levels are nested: a node's first child has the same centre.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, indices: np.ndarray) -> "CoverTree":
        """Build a tree over the points at ``indices``, halving the cover radius at each level."""
        order = indices.copy()
        nodes = [(0, len(indices))]
        radii = []
        children = [1]
        for start, size in nodes:
            members = order[start : start + size]
            radii.append(
                cosine_to_distance(points[members] @ points[members[0]]).max()
                if size > 1
                else 0.0
            )
            if size > _LEAF_SIZE and radii[-1] > DISTANCE_EPSILON:
                centres = _assign_greedy_centres(
                    points[members],
                    2.0 ** np.floor(np.log2(radii[-1] - DISTANCE_EPSILON / 2)),
                )
                members[:] = members[np.argsort(centres, kind="stable")]
                sizes = np.unique(centres, return_counts=True)[1]
                nodes += zip(
                    (start + np.cumsum(sizes) - sizes).tolist(), sizes.tolist()
                )
            elif size > 1:
                nodes += ((start + offset, 1) for offset in range(size))
            children.append(len(nodes))
        return cls(
            points, order, *np.array(nodes).T, np.array(radii), np.array(children)
        )

    def below(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children and their parents' positions in ``nodes``. A leaf maps to itself."""
        counts = self.children[nodes + 1] - self.children[nodes]
        first_children = np.where(counts > 0, self.children[nodes], nodes)
        counts = np.maximum(counts, 1)
        return concat_ranges(first_children, counts), np.arange(len(nodes)).repeat(
            counts
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point index of each node's centre."""
        return self.order[self.starts[nodes]]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point indices of the given nodes, concatenated in node order."""
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of the points in each node."""
        prefix_sums = sizes_to_offsets(weights[self.order])
        return prefix_sums[self.starts + self.sizes] - prefix_sums[self.starts]


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> NodePairs:
    """Find node pairs that cover each point pair with cosine >= ``threshold`` exactly once.

    A node pair is pruned if the distance between its centres exceeds the distance threshold plus
    both radii, and accepted if it is below that threshold minus both radii. Otherwise both nodes
    are expanded. Adjacent nodes are batched so that each step is a single matrix product.
    """
    max_distance = cosine_to_distance(threshold)

    def visit(
        rows: np.ndarray, columns: np.ndarray, is_candidate: np.ndarray
    ) -> NodePairs:
        cosines = (
            left.points[left.centres(rows)] @ right.points[right.centres(columns)].T
        )
        margins = (left.radii[rows, None] + DISTANCE_EPSILON) + right.radii[columns]
        is_leaf_pair = (left.sizes[rows, None] == 1) & (right.sizes[columns] == 1)
        centre_matches = np.nonzero(is_candidate & (cosines >= threshold))
        is_full_match = is_leaf_pair[centre_matches] | (
            cosine_to_distance(cosines[centre_matches]) + margins[centre_matches]
            < max_distance
        )
        accepted = centre_matches[0][is_full_match], centre_matches[1][is_full_match]
        yield rows[accepted[0]], columns[accepted[1]]
        if is_leaf_pair.all():
            return
        is_candidate = (
            is_candidate
            & ~is_leaf_pair
            & (2 - 2 * cosines <= (max_distance + margins) ** 2)
        )
        is_candidate[accepted] = False
        candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
        left_children, left_parents = left.below(rows[candidate_rows])
        for start in range(0, len(left_children), _CENTRE_BATCH_SIZE):
            batch = slice(start, start + _CENTRE_BATCH_SIZE)
            parent_mask = is_candidate[candidate_rows[left_parents[batch]]]
            candidate_columns = np.flatnonzero(parent_mask.any(axis=0))
            right_children, right_parents = right.below(columns[candidate_columns])
            yield from visit(
                left_children[batch],
                right_children,
                parent_mask.take(candidate_columns[right_parents], 1),
            )

    return visit(np.array([0]), np.array([0]), np.array([[True]]))


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges and return each point's root, its component's lowest index."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def count_and_union_neighbours(
    left: CoverTree, right: CoverTree, weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's total neighbour weight in the other tree, and its component root.

    Both trees must index the same array of points, and may be the same tree. Pairs are streamed
    rather than materialized.
    """
    left_totals = left.totals(weights)
    right_totals = right.totals(weights)
    matched_weights = np.zeros_like(left_totals), np.zeros_like(right_totals)
    roots = np.arange(len(weights))
    for rows, columns in find_close_node_pairs(left, right, threshold):
        np.add.at(matched_weights[0], rows, right_totals[columns])
        np.add.at(matched_weights[1], columns, left_totals[rows])
        roots = _union_components(roots, left.centres(rows), right.centres(columns))
    neighbour_weights = np.zeros_like(weights)
    for tree, matched_weight in zip(
        [left] if left is right else [left, right], matched_weights
    ):
        matched_nodes = np.flatnonzero(matched_weight)
        members = tree.members(matched_nodes)
        sizes = tree.sizes[matched_nodes]
        np.add.at(
            neighbour_weights, members, matched_weight[matched_nodes].repeat(sizes)
        )
        roots = _union_components(
            roots, members, tree.centres(matched_nodes).repeat(sizes)
        )
    return neighbour_weights, roots
