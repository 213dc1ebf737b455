import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from holdfast.models import trees
from holdfast.models.leaf_paths import LeafPaths
from holdfast.models.trees import Node, TreeEnsemble
from holdfast.presets.tables import FEATURE_COLUMNS
from holdfast.queries import table_path
from holdfast.sources.saved_models import load_trees
from tests import by_hand
from tests.helpers import NAN, column, read_pandas_table, rows

PLAYERS = [*"abcdefg", "text", "unused"]
SCHEMA = f"id int, {', '.join(f'{name} double' for name in 'abcdefg')}, text string, unused double"


def random_tree(rng: random.Random, depth: int) -> Node:
    if depth == 0:
        return Node(rng.randint(1, 9), rng.randint(-64, 64) / 64)
    left = random_tree(rng, depth - 1)
    right = random_tree(rng, min(depth - 1, 1))
    feature = PLAYERS[depth % 8] if rng.random() < 0.8 else rng.choice("ab")
    category = rng.choice(["x", ""]) if feature == "text" else None
    split = feature, float(rng.randint(1, 3)), category, rng.random() < 0.5
    return Node(left.cover + right.cover, 0.0, *split, left=left, right=right)


@pytest.fixture(scope="module")
def model():
    """Build an ensemble of a single leaf, two shallow trees and a deep tree, with features repeated along a path."""
    rng = random.Random(5)
    return TreeEnsemble([random_tree(rng, depth) for depth in (0, 2, 4, 11)])


def random_rows(count: int) -> list[dict]:
    rng = random.Random(7)
    choices = {
        name: (
            ["x", "", "y", None] if name == "text" else [0.0, 1.0, 2.0, 3.0, None, NAN]
        )
        for name in PLAYERS
    }
    return [
        {"id": i, **{name: rng.choice(choices[name]) for name in PLAYERS}}
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def saved_model(spark, tiny_dir):
    return load_trees(spark, table_path(tiny_dir, "tree_nodes"))


@pytest.fixture(scope="module")
def customers(tiny_dir):
    unique_customers = read_pandas_table(tiny_dir, "holdout_shoppers").drop_duplicates(
        "customer_id"
    )
    return unique_customers.set_index("customer_id").sort_index()


@pytest.mark.parametrize("node_limit", [trees.MAX_SQL_NODES, 0], ids=["sql", "arrow"])
def test_tree_margins_match_reference_traversal(frame, model, monkeypatch, node_limit):
    monkeypatch.setattr(trees, "MAX_SQL_NODES", node_limit)
    data = random_rows(200)
    scored_df = model.transform(frame(SCHEMA, [row.values() for row in data]))
    assert column(scored_df, "margin") == [by_hand.margin(model, row) for row in data]


def test_executors_do_not_need_package_installed(model, tmp_path):
    serialized = cloudpickle.dumps(LeafPaths(model.trees, PLAYERS))
    script = "import pickle, sys; sys.modules['holdfast'] = None; pickle.load(sys.stdin.buffer).base_value()"
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )
