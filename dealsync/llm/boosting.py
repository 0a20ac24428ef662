"""Gradient-boosted trees for binary classification, fit by aggregation and scored as a column.

Features are discretized into fixed bins, and identical examples are collapsed into counts. Each
tree level takes one aggregation of gradients by node, feature and bin; only that histogram is
collected. Splits and leaf values use the second-order method of Chen and Guestrin (2016).
"""

import math
from collections import defaultdict
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asinh,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    lit,
    posexplode,
    transform,
    zeroifnull,
)

from dealsync.functions.expressions import ColumnOrName, collection_literal, let
from dealsync.llm.frames import checkpoint_and_release_shuffle

# Bins per unit of asinh(x): 1/32 wide near zero and 3% wide for large values.
_BIN_SCALE = 32
_NO_SPLIT = 2**31 - 1

_ROWS_PER_TASK = 20_000
_TREE_SCHEMA = "struct<features:array<int>,cuts:array<int>,values:array<double>>"


@dataclass(frozen=True)
class Tree:
    """A full binary tree in which node ``i`` has children ``2i + 1`` and ``2i + 2``.

    An example goes right if its binned feature exceeds the node's split threshold in ``cuts``.
    Every node has a value.
    """

    features: tuple[int, ...] = ()
    cuts: tuple[int, ...] = ()
    values: tuple[float, ...] = (0.0,)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predicted log odds are ``bias`` plus one leaf value per tree."""

    bias: float
    depth: int
    trees: tuple[Tree, ...] = ()

    def probability(self, features: ColumnOrName) -> Column:
        """Return the positive-class probability for an array of numeric features."""
        return let(_bin_features(features), self.probability_on_grid)

    def probability_on_grid(self, bins: Column) -> Column:
        """Return the positive-class probability for features that are already binned."""
        trees = collection_literal(
            [asdict(tree) for tree in self.trees], f"array<{_TREE_SCHEMA}>"
        )
        log_odds = aggregate(
            trees,
            lit(self.bias),
            lambda acc, tree: acc
            + get(tree["values"], _route_to_node(tree, bins, self.depth)),
        )
        return 1 / (1 + exp(-log_odds))


def fit_trees(
    examples: DataFrame,
    *,
    n_trees: int = 16,
    depth: int = 3,
    learning_rate: float = 0.5,
    l2: float = 1.0,
) -> BoostedTrees:
    """Fit a model that predicts the boolean ``label`` from the ``features`` array, using log loss.

    Unlabeled rows are ignored and null features are treated as 0. With fewer than two classes, the
    model has no trees and predicts the smoothed class prior.
    """
    label_counts = checkpoint_and_release_shuffle(
        examples.where(col("label").isNotNull())
        .groupBy(_bin_features("features").alias("cells"))
        .agg(count("*").alias("n"), count_if("label").alias("n_true"))
    )
    n_rows, n, n_true = (
        label_counts.agg(count("*"), F.sum("n"), F.sum("n_true")).fillna(0).first()
    )
    model = BoostedTrees(math.log((n_true + 1) / (n - n_true + 1)), depth)
    if n_true in (0, n):
        return model

    label_counts = checkpoint_and_release_shuffle(
        label_counts.coalesce(math.ceil(n_rows / _ROWS_PER_TASK))
    )
    for _ in range(n_trees):
        p = col("p")
        gradients = label_counts.withColumn(
            "p", model.probability_on_grid(col("cells"))
        ).select(
            "cells",
            (col("n") * p - col("n_true")).alias("slope"),
            (col("n") * p * (1 - p)).alias("curve"),
        )
        tree = Tree()
        for level in range(depth):
            tree = _split_leaves(
                tree, _compute_histogram(gradients, tree, level), learning_rate, l2
            )
        model = replace(model, trees=(*model.trees, tree))
    return model


def _bin_features(features: ColumnOrName) -> Column:
    return transform(
        features, lambda x: floor(asinh(zeroifnull(x)) * _BIN_SCALE).cast("int")
    )


def _route_to_node(tree: Column, bins: Column, depth: int) -> Column:
    """Return the index of the node an example reaches after ``depth`` splits."""

    def descend(node: Column, _: Column) -> Column:
        go_right = get(bins, get(tree["features"], node)) > get(tree["cuts"], node)
        return 2 * node + 1 + go_right.cast("int")

    return aggregate(array_repeat(lit(0), depth), lit(0), descend)


def _compute_histogram(gradients: DataFrame, tree: Tree, level: int) -> list[Row]:
    node = _route_to_node(
        collection_literal(asdict(tree), _TREE_SCHEMA), col("cells"), level
    )
    # Decimal sums are independent of row order, which keeps training deterministic.
    decimal_columns = [
        col(name).cast("decimal(18,6)").alias(name) for name in ("slope", "curve")
    ]
    return (
        gradients.select(node.alias("node"), "cells", *decimal_columns)
        .select("node", posexplode("cells").alias("feature", "cell"), "slope", "curve")
        .groupBy("node", "feature", "cell")
        .agg(F.sum("slope").cast("double"), F.sum("curve").cast("double"))
        .collect()
    )


def _split_leaves(
    tree: Tree, histogram: list[Row], learning_rate: float, l2: float
) -> Tree:
    """Grow the tree by one level, choosing the highest-gain split for each leaf."""
    by_node: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for node, feature, *bin_stats in sorted(histogram):
        by_node[node][feature].append(bin_stats)

    for node in range(len(tree.cuts), len(tree.values)):
        best_gain = -1.0
        feature = 0
        threshold = _NO_SPLIT
        values = (0.0, 0.0)
        for candidate, bins in by_node[node].items():
            _, total_grad, total_hess = map(sum, zip(*bins))
            left_grad = left_hess = 0.0
            for bin_id, bin_grad, bin_hess in bins:
                left_grad = left_grad + bin_grad
                left_hess = left_hess + bin_hess
                child_stats = (left_grad, left_hess), (
                    total_grad - left_grad,
                    total_hess - left_hess,
                )
                gain = sum(g * g / (h + l2) for g, h in child_stats)
                if gain > best_gain:
                    best_gain, feature = gain, candidate
                    threshold = bin_id if bin_id < bins[-1][0] else _NO_SPLIT
                    values = tuple(
                        -learning_rate * g / (h + l2) for g, h in child_stats
                    )
        tree = Tree(
            (*tree.features, feature), (*tree.cuts, threshold), (*tree.values, *values)
        )
    return tree
