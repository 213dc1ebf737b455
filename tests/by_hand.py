"""Slow but easily verified reference implementations of scoring, request handling and Shapley values."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from holdfast.models.trees import Node, TreeEnsemble
from holdfast.presets.tables import NUMERIC_COLUMNS


def expected_tree_output(
    node: Node, row: Mapping, known_features: frozenset | None = None
) -> float:
    """Return the tree's expected output given the row's values for ``known_features`` (all features by default)."""
    if node.is_leaf:
        return node.value
    if known_features is not None and node.feature not in known_features:
        return (
            sum(
                child.cover * expected_tree_output(child, row, known_features)
                for child in (node.left, node.right)
            )
            / node.cover
        )
    value = row.get(node.feature)
    if value is None or (isinstance(value, float) and math.isnan(value)):
        goes_left = node.missing_left
    else:
        goes_left = (
            value < node.threshold if node.category is None else value == node.category
        )
    return expected_tree_output(
        node.left if goes_left else node.right, row, known_features
    )


def margin(model: TreeEnsemble, row: Mapping) -> float:
    return sum(expected_tree_output(tree, row) for tree in model.trees)


def compute_shapley_values(
    players: Sequence[str], value_fn: Callable[[frozenset], float]
) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every coalition."""
    count = len(players)
    values = {
        frozenset(s): value_fn(frozenset(s))
        for size in range(count + 1)
        for s in combinations(players, size)
    }
    return {
        p: sum(
            (values[s | {p}] - values[s]) / (count * math.comb(count - 1, len(s)))
            for s in values
            if p not in s
        )
        for p in players
    }


def compute_tree_shap(
    model: TreeEnsemble, row: Mapping, features: Sequence[str]
) -> dict[str, float]:
    shap_values = dict.fromkeys(features, 0.0)
    for tree in model.trees:
        contributions = compute_shapley_values(
            TreeEnsemble([tree]).features,
            lambda coalition, tree=tree: expected_tree_output(tree, row, coalition),
        )
        for feature, contribution in contributions.items():
            shap_values[feature] += contribution
    return shap_values


def score_request(
    model: TreeEnsemble, payload: str | None
) -> tuple[float | None, str | None]:
    """Score a JSON request payload and return ``(probability, error_code)``."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        values = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None, "bad_json"
    if not isinstance(values, dict):
        return None, "bad_json"
    if any(
        type(values.get(feature)) not in (int, float, type(None))
        for feature in NUMERIC_COLUMNS
    ):
        return None, "bad_value"
    return 1 / (1 + math.exp(-margin(model, values))), None
