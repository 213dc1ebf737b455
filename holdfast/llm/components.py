"""Distributed connected components for graphs too large for one machine."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the edges ``(a, b)``. A component's ID is one of its nodes.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each iteration draws a new random ordering and
    merges nodes that share the same minimum node within two hops. A star contracts in one iteration and a path
    shrinks to a third, so there are O(log n) iterations on progressively smaller graphs. Neighbours are
    aggregated without being collected into lists, and plain equi-joins let adaptive query execution split
    partitions skewed by high-degree nodes.
    """
    mappings = []
    for seed in itertools.count():
        edges_df = checkpoint(
            edges_df.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges_df.isEmpty():
            break
        mappings.append(checkpoint(_min_within_two_hops(edges_df, seed)))
        for endpoint, other in ("ab", "ba"):
            edges_df = edges_df.join(
                mappings[-1], F.col(endpoint) == F.col("node")
            ).selectExpr(f"component AS {endpoint}", other)

    labels_df = (
        mappings.pop()
        if mappings
        else edges_df.selectExpr("a AS node", "b AS component")
    )
    for mapping_df in reversed(mappings):
        labels_df = mapping_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = labels_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _min_within_two_hops(edges_df: DataFrame, seed: int) -> DataFrame:
    min_component = F.expr(
        f"min_by(component, xxhash64({seed}, component)) AS component"
    )
    min_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS component"
    one_hop_df = (
        edges_df.selectExpr("explode(array(a, b)) AS neighbour", min_endpoint)
        .groupBy("neighbour")
        .agg(min_component)
    )
    bidirectional_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    # Checkpoint the aggregate because Spark splits a skewed join only if both sides come directly from a shuffle.
    return (
        bidirectional_df.join(checkpoint(one_hop_df), "neighbour")
        .groupBy("node")
        .agg(min_component)
    )
