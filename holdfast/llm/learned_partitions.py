"""Learned vector space partitioning from a bounded sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small classifier is then
trained to route any vector to those partitions.
"""

from dataclasses import dataclass

import numpy as np

from holdfast.llm.kernels import minimise_adam

GRAPH_DEGREE = 10
ROWS_PER_BATCH = 512
# Maximum relative deviation of a partition's size from the mean.
MAX_IMBALANCE = 0.15


@dataclass(frozen=True)
class PartitionRouter:
    """Softmax classifier that predicts which partitions contain a vector's neighbours from its direction."""

    centre: np.ndarray
    weights: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition logits for each vector."""
        return (l2_normalise(vectors) - self.centre) @ self.weights

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours by inner product, excluding itself."""
    graph = np.empty((len(points), degree), dtype=np.intp)
    for start in range(0, len(points), ROWS_PER_BATCH):
        scores = points[start : start + ROWS_PER_BATCH] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        graph[start : start + ROWS_PER_BATCH] = np.argpartition(
            scores, -degree, axis=1
        )[:, -degree:]
    return graph


def partition_graph(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions by recursive spectral bisection, refined by size-constrained label propagation."""
    labels = np.zeros(len(graph), dtype=np.intp)
    stack = [(np.arange(len(graph)), 0, num_partitions)]
    while stack:
        nodes, first_label, num_labels = stack.pop()
        labels[nodes] = first_label
        if num_labels > 1:
            half = num_labels // 2
            left, right = np.split(
                _spectral_order(graph, nodes, rng), [len(nodes) * half // num_labels]
            )
            stack += [
                (left, first_label, half),
                (right, first_label + half, num_labels - half),
            ]

    sizes = np.bincount(labels, minlength=num_partitions)
    avg_size = len(graph) / num_partitions
    for node in np.tile(rng.permutation(len(graph)), 4):
        src = labels[node]
        neighbour_counts = np.bincount(labels[graph[node]], minlength=num_partitions)
        dst = np.argmax(
            np.where(sizes + 1 <= avg_size * (1 + MAX_IMBALANCE), neighbour_counts, -1)
        )
        can_move = sizes[dst] + 1 <= avg_size * (1 + MAX_IMBALANCE) and sizes[
            src
        ] - 1 >= avg_size * (1 - MAX_IMBALANCE)
        if can_move and neighbour_counts[dst] > neighbour_counts[src]:
            labels[node], sizes[src], sizes[dst] = dst, sizes[src] - 1, sizes[dst] + 1
    return labels


def fit_router(sample: np.ndarray, num_partitions: int) -> PartitionRouter:
    """Partition the sample's k-NN graph and train a router on the partitions of each point and its neighbours."""
    if num_partitions == 1:
        return PartitionRouter(
            np.zeros(sample.shape[1]), np.zeros((sample.shape[1], 1))
        )
    points = l2_normalise(sample).astype(np.float32)
    graph = build_knn_graph(points, GRAPH_DEGREE)
    labels = partition_graph(graph, num_partitions, np.random.default_rng(0))
    targets = np.zeros((len(points), num_partitions), dtype=np.float32)
    np.add.at(
        targets,
        (np.arange(len(points))[:, None], np.column_stack([labels, labels[graph]])),
        1 / (GRAPH_DEGREE + 1),
    )

    centre = points.mean(axis=0)
    std = max(float((points - centre).std()), 1e-6)
    inputs = (points - centre) / std

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            inputs.T @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            + weights
        )

    weights = minimise_adam(
        gradient,
        np.zeros((points.shape[1], num_partitions), dtype=np.float32),
        steps=60,
        rate=0.1,
    )
    return PartitionRouter(centre, weights / std)


def _spectral_order(
    graph: np.ndarray, nodes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sort nodes along a sparse cut, approximating the Fiedler vector by smoothing random noise over the edges."""
    local_index = np.full(len(graph), -1)
    local_index[nodes] = np.arange(len(nodes))
    src, neighbour_idx = np.nonzero(local_index[graph[nodes]] >= 0)
    dst = local_index[graph[nodes[src], neighbour_idx]]
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    degree = np.maximum(np.bincount(src, minlength=len(nodes)), 1)
    signal = rng.normal(size=len(nodes))
    for _ in range(40):
        signal = (signal + np.bincount(src, signal[dst], len(nodes)) / degree) / 2
    return nodes[np.argsort(signal)]
