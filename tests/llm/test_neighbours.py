import math
from collections import defaultdict

import numpy as np
import pytest

from holdfast.llm import learned_partitions, neighbours, queries

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows, query_id, k):
    query_vector = dict(rows)[query_id]
    scores = [
        (-math.sumprod(query_vector, vector), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]


def group_by_query(results_df):
    matches_by_query = defaultdict(list)
    for row in results_df.orderBy("rank").collect():
        matches_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(matches_by_query[row.query_id])
    return matches_by_query


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(size=(8, 16))[np.arange(count) % 8] + 0.2 * rng.normal(
        size=(count, 16)
    )


def test_partitions_are_balanced_with_low_edge_cut():
    graph = learned_partitions.build_knn_graph(
        learned_partitions.l2_normalise(make_clustered_vectors(800)), 10
    )
    partition_ids = learned_partitions.partition_graph(
        graph, 8, np.random.default_rng(0)
    )
    assert (
        85 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 115
    )
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_clustered_vectors_reach_high_recall_with_few_probes(frame):
    vectors_df = frame(SCHEMA, list(enumerate(make_clustered_vectors(800).tolist())))
    index = neighbours.build_vector_index(vectors_df, partitions=8, sample_rows=400)
    assert index.sizes.sum() == 800
    assert neighbours.recall_by_probes(index, vectors_df, k=10)[1] > 0.95


def test_probing_all_blocks_is_exact_and_breaks_ties_by_lowest_id(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_BLOCK", 16 * 12)
    embeddings = make_clustered_vectors(300)
    embeddings[::3] = embeddings[0]
    rows = list(enumerate(embeddings.tolist()))
    vectors_df = frame(SCHEMA, rows + rows[:40])
    index = neighbours.build_vector_index(vectors_df, partitions=4)
    results = group_by_query(
        neighbours.search(index, vectors_df.filter("vec_id % 10 = 0"), k=7, probes=4)
    )
    assert {
        query_id: [vec_id for vec_id, _ in top_k] for query_id, top_k in results.items()
    } == {
        query_id: [vec_id for vec_id, _ in brute_force_neighbours(rows, query_id, 7)]
        for query_id in range(0, 300, 10)
    }


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    frame, with_clashes
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.5]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=4),
    ]
    vectors_df = with_clashes(frame(SCHEMA, rows))
    assert group_by_query(
        neighbours.nearest_neighbours(vectors_df, vectors_df, k=20)
    ) == {
        1: [(2, 3.0), (3, 0.0)],
        2: [(1, 3.0), (3, -3.0)],
        3: [(1, 0.0), (2, -3.0)],
    }


def test_empty_table_returns_no_neighbours(frame):
    assert neighbours.nearest_neighbours(
        frame(SCHEMA, []), frame(SCHEMA, [(1, [1.0])]), k=3
    ).isEmpty()


def test_recall_on_embeddings_table(spark, small_dir, stored):
    rows = [(row["vec_id"], row["embedding"]) for row in stored("embeddings")]
    results = group_by_query(queries.nearest_neighbours(spark, small_dir))
    vectors = dict(rows)
    assert sorted(results) == [vec_id for vec_id in sorted(vectors) if vec_id % 20 == 0]
    for query_id, top_k in results.items():
        assert len(top_k) == 20 and top_k == sorted(
            top_k, key=lambda match: (-match[1], match[0])
        )
        assert [score for _, score in top_k] == pytest.approx(
            [math.sumprod(vectors[query_id], vectors[v]) for v, _ in top_k]
        )
    assert (
        np.mean(
            [
                len(
                    dict(top_k).keys()
                    & dict(brute_force_neighbours(rows, query_id, 20))
                )
                for query_id, top_k in results.items()
            ]
        )
        >= 18
    )
