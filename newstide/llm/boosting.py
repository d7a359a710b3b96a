"""Gradient-boosted trees for binary classification, trained by aggregation and scored in SQL.

Implements second-order, histogram-based boosting (Chen and Guestrin, 2016). Features are small
integers, so rows with identical features are pre-aggregated. Each tree level then takes a single
aggregation, and only the sums per node, feature and value are collected to the driver.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from newstide.storage.workspace import temporary_table

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Tree:
    """A decision tree. Node n routes rows with feature <= threshold to 2n, and others to 2n + 1."""

    splits: dict[int, tuple[str, int]]
    values: dict[int, float]

    def sql(self, leaf_to_sql: Callable[[int], str], node: int = 1) -> str:
        """Return a SQL expression that evaluates to ``leaf_to_sql(leaf)`` for each row's leaf."""
        if node not in self.splits:
            return leaf_to_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_to_sql, 2 * node)
        right = self.sql(leaf_to_sql, 2 * node + 1)
        return f"if({feature} <= {threshold}, {left}, {right})"

    def value_sql(self) -> str:
        """Return a SQL expression for the tree's contribution to a row's log odds."""
        return self.sql(lambda leaf: f"{self.values[leaf]:.9f}D")


def probability(trees: Sequence[Tree]) -> Column:
    """Return the positive-class probability, which is 0.5 if there are no trees."""
    log_odds = " + ".join(["0D", *[tree.value_sql() for tree in trees]])
    return expr(f"1 / (1 + exp(-({log_odds})))")


def _compute_histograms(
    aggregated_df: DataFrame,
    features: Sequence[str],
    trees: Sequence[Tree],
    current_tree: Tree,
) -> list[Row]:
    """Sum gradients (``slope``) and Hessians (``curve``), sorted by ``node, feature, value``."""
    stack_args = ", ".join(f"'{feature}', {feature}" for feature in features)
    histograms_df = (
        aggregated_df.withColumn("chance", probability(trees))
        .selectExpr(
            f"{current_tree.sql(str)} AS node",
            f"stack({len(features)}, {stack_args}) AS (feature, value)",
            "rows * chance - positives AS slope",
            "rows * chance * (1 - chance) AS curve",
        )
        .groupBy("node", "feature", "value")
        .agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve"))
    )
    return sorted(histograms_df.collect())


def _find_candidate_splits(bins: Sequence[Row]) -> list[tuple]:
    """Return the gain, feature, threshold and child Newton steps for each split of one node."""
    candidates = []
    for feature, feature_bins in groupby(bins, itemgetter("feature")):
        feature_bins = list(feature_bins)
        grad, hess = (
            sum(row[name] for row in feature_bins) for name in ("slope", "curve")
        )
        left_grad = left_hess = 0.0
        for row in feature_bins[:-1]:
            left_grad = left_grad + row.slope
            left_hess = left_hess + row.curve
            child_stats = (left_grad, left_hess + _L2_REGULARIZATION), (
                grad - left_grad,
                hess - left_hess + _L2_REGULARIZATION,
            )
            gain = sum(g * g / h for g, h in child_stats) - grad * grad / (
                hess + _L2_REGULARIZATION
            )
            # Round the gain so that floating-point summation order cannot break ties.
            candidates.append(
                (
                    float(f"{gain:.8g}"),
                    feature,
                    row.value,
                    [-g / h for g, h in child_stats],
                )
            )
    return candidates


def _grow_tree(
    aggregated_df: DataFrame,
    features: Sequence[str],
    trees: Sequence[Tree],
    max_depth: int,
    learning_rate: float,
) -> Tree:
    tree, frontier = Tree({}, {1: 0.0}), {1}
    while frontier and min(frontier) < 2**max_depth:
        bins = [
            row
            for row in _compute_histograms(aggregated_df, features, trees, tree)
            if row.node in frontier
        ]
        frontier = set()
        for node, node_bins in groupby(bins, itemgetter("node")):
            gain, *split = max(_find_candidate_splits(list(node_bins)), default=(0.0,))
            if gain >= _MIN_GAIN:
                feature, threshold, steps = split
                tree.splits[node] = feature, threshold
                for child, step in enumerate(steps, 2 * node):
                    tree.values[child] = learning_rate * step
                    frontier.add(child)
    return tree


def train_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    max_trees: int = 10,
    max_depth: int = 3,
    learning_rate: float = 0.6,
) -> tuple[Tree, ...]:
    """Train on all rows, which must have non-null integer ``features`` and a boolean label.

    Training stops early when no split reaches the minimum gain, so single-class input produces
    no trees.
    """
    count_exprs = count(label_col).alias("rows"), count_if(label_col).alias("positives")
    trees: list[Tree] = []
    with temporary_table(
        train_df.groupBy(*features).agg(*count_exprs)
    ) as aggregated_df:
        while len(trees) < max_trees:
            tree = _grow_tree(aggregated_df, features, trees, max_depth, learning_rate)
            if not tree.splits:
                break
            trees.append(tree)
    return tuple(trees)
