"""Vectorised evaluation of trees as root-to-leaf paths, on Arrow batches inside Spark tasks.

For each leaf, a row is encoded as a bitmask called its *pattern*: one bit per feature on the leaf's path,
set if the row satisfies every split condition on that feature. The row reaches the leaf if all bits are
set. Shapley values depend only on the pattern, so they are computed per pattern rather than per row.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Contributions that cancel leave floating-point error of about this size, which is rounded to 0.
TOLERANCE = 1e-14

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Leaf:
    """A leaf with the ``(test, goes_left)`` split conditions for each feature on its path (``players``).

    ``pass_rates`` holds the probability that a feature excluded from a coalition satisfies its conditions.
    The matrix has one row per background group, and ``weights`` holds the weight of each row.
    """

    tree_no: int
    value: float
    players: list[int]
    steps: list[list[tuple[int, bool]]]
    pass_rates: np.ndarray
    weights: np.ndarray

    def bits(self, patterns: np.ndarray) -> np.ndarray:
        """Unpack each pattern into a row of 0s and 1s."""
        return ((patterns[:, None] >> np.arange(len(self.players))) & 1).astype(float)

    def shapley_values(
        self, patterns: np.ndarray, quad_nodes: np.ndarray, quad_weights: np.ndarray
    ) -> np.ndarray:
        """Compute each path feature's Shapley value at this leaf, per pattern.

        A coalition's value is a product over features, so by Owen's multilinear extension (1972) a Shapley
        value is the integral of a polynomial over [0, 1], which Gauss-Legendre quadrature evaluates exactly.
        """
        gains = self.bits(patterns)[:, None, :] - self.pass_rates
        integral = np.zeros_like(gains)
        for quad_node, quad_weight in zip(quad_nodes, quad_weights, strict=True):
            factors = self.pass_rates + quad_node * gains
            # Replacing a zero divisor is safe: a factor is 0 only where its feature's gain is also 0.
            integral += (
                quad_weight
                * factors.prod(axis=2, keepdims=True)
                / np.where(factors == 0, 1, factors)
            )
        return self.value * (gains * integral * self.weights[:, None]).sum(axis=1)


class LeafPaths:
    """The root-to-leaf paths of an ensemble. By default, excluded features are marginalised using training cover."""

    def __init__(self, trees: Sequence, features: Sequence[str]):
        self.tree_count = len(trees)
        self.features = list(features)
        self.tests: dict[tuple, int] = {}
        self.leaves: list[Leaf] = []
        for tree_idx, tree in enumerate(trees):
            self._descend(tree, tree_idx, {})

    def _descend(
        self, node, tree_idx: int, path: dict[int, tuple[list, float]]
    ) -> None:
        if node.is_leaf:
            steps, rates = [steps for steps, _ in path.values()], [
                rate for _, rate in path.values()
            ]
            self.leaves.append(
                Leaf(
                    tree_idx,
                    node.value,
                    list(path),
                    steps,
                    np.array([rates]),
                    np.ones(1),
                )
            )
            return
        split_idx = self.tests.setdefault(
            (node.feature, node.threshold, node.category, node.missing_left),
            len(self.tests),
        )
        feature_idx = self.features.index(node.feature)
        steps, rate = path.get(feature_idx, ([], 1.0))
        for child, goes_left in ((node.left, True), (node.right, False)):
            path_entry = [
                *steps,
                (split_idx, goes_left),
            ], rate * child.cover / node.cover
            self._descend(child, tree_idx, path | {feature_idx: path_entry})

    def base_value(self) -> float:
        """Return the expected model output, which is the value of the empty coalition."""
        return float(
            sum(
                leaf.value * (leaf.weights @ leaf.pass_rates.prod(axis=1))
                for leaf in self.leaves
            )
        )

    def patterns(self, batch: pa.StructArray) -> Iterator[tuple[Leaf, np.ndarray]]:
        """Yield each leaf with the pattern of every row in the batch."""
        goes_left = [
            _goes_left(batch.field(feature), *condition)
            for feature, *condition in self.tests
        ]
        for leaf in self.leaves:
            dtype = np.uint8 if len(leaf.players) <= 8 else np.int64
            pattern = np.zeros(len(batch), dtype=dtype)
            for bit, steps in enumerate(leaf.steps):
                satisfied = np.ones(len(batch), dtype=bool)
                for split_idx, is_left in steps:
                    satisfied &= (
                        goes_left[split_idx] if is_left else ~goes_left[split_idx]
                    )
                pattern += satisfied.view(np.uint8) * dtype(1 << bit)
            yield leaf, pattern

    def swapped_margins(
        self, batch: pa.StructArray, donors: pa.StructArray
    ) -> np.ndarray:
        """Return a features-by-rows matrix of margins, replacing one feature at a time with the donor row's value."""
        margins = np.zeros(len(batch))
        deltas = np.zeros((len(self.features), len(batch)))
        for (leaf, pattern), (_, donor_pattern) in zip(
            self.patterns(batch), self.patterns(donors), strict=True
        ):
            full_mask = (1 << len(leaf.players)) - 1
            in_leaf = pattern == full_mask
            diff_bits = pattern ^ donor_pattern
            margins[np.flatnonzero(in_leaf)] += leaf.value
            for bit, feature_idx in enumerate(leaf.players):
                changed_rows = np.flatnonzero(
                    ((pattern ^ (diff_bits & (1 << bit))) == full_mask) != in_leaf
                )
                deltas[feature_idx][changed_rows] += np.where(
                    in_leaf[changed_rows], -leaf.value, leaf.value
                )
        return margins + deltas

    def contributions(self, batch: pa.StructArray) -> np.ndarray:
        """Return a features-by-rows matrix of exact Shapley values."""
        max_path_features = max((len(leaf.players) for leaf in self.leaves), default=0)
        quad_nodes, quad_weights = np.polynomial.legendre.leggauss(
            max_path_features // 2 + 1
        )
        total = np.zeros((len(self.features), len(batch)))
        for leaf, pattern in self.patterns(batch):
            if len(leaf.players) <= 6:
                unique_patterns = np.arange(1 << len(leaf.players))
                pattern_indices = pattern.astype(np.intp)
            else:
                unique_patterns, pattern_indices = np.unique(
                    pattern, return_inverse=True
                )
            leaf_shap = leaf.shapley_values(
                unique_patterns, (quad_nodes + 1) / 2, quad_weights / 2
            )
            for feature_idx, feature_shap in zip(
                leaf.players, leaf_shap.T, strict=True
            ):
                total[feature_idx] += feature_shap.take(pattern_indices)
        return np.where(np.abs(total) < TOLERANCE, 0.0, total)


class NodeArrays:
    """The nodes of an ensemble as flat arrays. Traversal runs from root to leaf, so cost scales with tree depth."""

    def __init__(self, trees: Sequence):
        self.tree_count, self.tests, nodes, links = len(trees), {}, list(trees), []
        for node in nodes:
            split = node.feature, node.threshold, node.category, node.missing_left
            links.append(
                (-1, -1)
                if node.is_leaf
                else (self.tests.setdefault(split, len(self.tests)), len(nodes))
            )
            nodes += [] if node.is_leaf else [node.right, node.left]
        self.test, self.right = np.array(links, dtype=np.intp).reshape(-1, 2).T
        self.value = np.array([node.value for node in nodes], dtype=float)

    def tree_outputs(self, batch: pa.StructArray) -> np.ndarray:
        """Return a trees-by-rows matrix of leaf values. A left child is stored directly after its right sibling."""
        goes_left = np.array(
            [
                _goes_left(batch.field(feature), *condition)
                for feature, *condition in self.tests
            ]
        )
        node_indices = np.repeat(
            np.arange(self.tree_count)[:, None], len(batch), axis=1
        )
        for current in node_indices:
            while len(active := np.flatnonzero(self.test[current] >= 0)):
                current[active] = (
                    self.right[current[active]]
                    + goes_left[self.test[current[active]], active]
                )
        return self.value[node_indices]


def _goes_left(
    values: pa.Array, threshold: float, category: str | None, missing_left: bool
) -> np.ndarray:
    if category is not None:
        return (
            pc.equal(values, category)
            .fill_null(missing_left)
            .to_numpy(zero_copy_only=False)
        )
    numeric_values = values.to_numpy(zero_copy_only=False)
    return (
        ~(numeric_values >= threshold) if missing_left else numeric_values < threshold
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per column."""
    list_size, list_count = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(list_count + 1, dtype=np.int32) * list_size, matrix.T.ravel()
    )
