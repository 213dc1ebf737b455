"""Approximate maximum inner product search (MIPS) over learned partitions.

Each vector is stored in its most probable partition. A query probes its most probable partitions and ranks their
vectors exactly. The number of probes is tuned on recall measured against brute force, so poorly clustered data
increases runtime rather than reducing recall.

Input DataFrames have ``vec_id`` and ``embedding`` columns. A row is dropped if its id or vector is null, or if the
vector is zero or has a null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated on
id and vector together, so an id with several vectors may be returned once per vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.llm.learned_partitions import PartitionRouter, fit_router
from holdfast.llm.tables import balanced_sample
from holdfast.runtime import checkpoint

MIN_SAMPLE_ROWS_PER_PARTITION = 32
# Approximate number of values per block. A task compares a block of one partition's vectors with a block of its queries.
NUMBERS_PER_BLOCK = 1 << 21
SCORES_PER_BATCH = 1 << 21
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``rows`` with their ``partition`` column, and the row count per partition in ``sizes``."""

    rows: DataFrame
    router: PartitionRouter
    sizes: np.ndarray


def build_vector_index(
    vectors: DataFrame, partitions: int = 128, sample_rows: int = 10_000
) -> VectorIndex:
    """Learn at most ``partitions`` from at most ``sample_rows`` distinct vectors, and index every valid row."""
    valid_df = _filter_valid_vectors(vectors)
    [[dim]] = valid_df.selectExpr("coalesce(max(size(embedding)), 1)").collect()
    sample = _to_matrix(
        balanced_sample(valid_df, "true", "embedding", sample_rows, 1).toArrow()[
            "embedding"
        ],
        dim,
    )
    partitions = max(min(partitions, len(sample) // MIN_SAMPLE_ROWS_PER_PARTITION), 1)
    router = fit_router(sample, partitions)

    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.scores(_to_matrix(embeddings, dim)).argmax(axis=1), pa.int32()
        )

    indexed_df = checkpoint(
        valid_df.withColumn("partition", assign_partition("embedding"))
    )
    return VectorIndex(
        indexed_df, router, _count_rows_by_partition(indexed_df, partitions)
    )


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_queries: int = 256
) -> np.ndarray:
    """Return recall@k for each number of probes, starting from one.

    Recall is measured on at most ``sample_queries`` queries, against a brute-force scan of the whole index.
    """
    sample = balanced_sample(
        _prepare_queries(queries, index), "true", "vec_id", sample_queries, 1
    ).toArrow()
    dim = len(index.router.centre)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_matches(sample, pa.table(batch), k, dim).to_batches()

    true_matches = (
        _top_k_per_query(index.rows.mapInArrow(scan, MATCH_SCHEMA), k)
        .select("query_id", "partition")
        .collect()
    )
    if not true_matches:
        return np.ones(len(index.sizes))
    probe_ranks = np.argsort(
        index.router.ranked(_to_matrix(sample["embedding"], dim)), axis=1
    )
    ranks_by_query = dict(zip(sample["vec_id"].to_pylist(), probe_ranks, strict=True))
    hits = np.bincount(
        [ranks_by_query[query][partition] for query, partition in true_matches],
        minlength=len(index.sizes),
    )
    return np.cumsum(hits) / len(true_matches)


def search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in its top ``probes`` partitions, probing more if rows are too few.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision.
    Matches with the query's own id are excluded, and ties are broken by the smaller id.
    """
    router = index.router
    sizes = index.sizes
    dim = len(index.router.centre)

    @F.arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        ranked = router.ranked(_to_matrix(embeddings, dim))
        probe_mask = (np.arange(len(sizes)) < probes) | (
            np.cumsum(sizes[ranked], axis=1) - sizes[ranked] <= k
        )
        offsets = np.cumsum([0, *probe_mask.sum(axis=1)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, ranked[probe_mask].astype(np.int32))

    routed_df = checkpoint(
        _prepare_queries(queries, index).withColumn("partition", route("embedding"))
    )
    probes_df = routed_df.withColumn("partition", F.explode("partition"))
    block_rows = max(NUMBERS_PER_BLOCK // dim, 1)
    # Split partitions skewed by duplicate vectors, even if they would fit in one block.
    row_blocks = _block_count(sizes, min(block_rows, 2 * sizes.mean() + k))
    query_blocks = _block_count(
        _count_rows_by_partition(probes_df, len(sizes)), block_rows
    )

    def group_by_block(
        rows: DataFrame, this_side: tuple[str, str], other_side: tuple[str, str]
    ):
        salt_expr = f"pmod(hash(vec_id, embedding), {this_side[1]}) AS {this_side[0]}"
        replicate_expr = f"explode(sequence(0, {other_side[1]} - 1)) AS {other_side[0]}"
        return rows.selectExpr("*", salt_expr, replicate_expr).groupBy(
            "partition", "row_block", "query_block"
        )

    row_side = ("row_block", row_blocks)
    query_side = ("query_block", query_blocks)
    blocks = group_by_block(probes_df, query_side, row_side).cogroup(
        group_by_block(index.rows, row_side, query_side)
    )
    matches = blocks.applyInArrow(
        lambda left, right: _find_top_k_matches(left, right, k, dim), MATCH_SCHEMA
    )
    return _top_k_per_query(matches, k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.95
) -> DataFrame:
    """Index and search with the fewest ``probes`` whose ``measured_recall`` meets the target, adding both columns."""
    index = build_vector_index(vectors)
    recall = recall_by_probes(index, queries, k)
    probes = min(int(np.searchsorted(recall, target_recall)) + 1, len(recall))
    metric_columns = {
        "probes": F.lit(probes),
        "measured_recall": F.lit(float(recall[probes - 1])),
    }
    return search(index, queries, k, probes).withColumns(metric_columns)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _prepare_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    """Truncate queries to the index dimension, drop invalid rows and deduplicate."""
    return _filter_valid_vectors(
        queries.withColumn(
            "embedding", F.slice("embedding", 1, len(index.router.centre))
        )
    ).distinct()


def _count_rows_by_partition(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _block_count(sizes: np.ndarray, block_rows: float) -> str:
    return f"{sql.literal_array(max(math.ceil(size / block_rows), 1) for size in sizes)}[partition]"


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query. Spark applies this limit in every task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    matrix = np.zeros((len(list_array), dim))
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _find_top_k_matches(
    queries: pa.Table, candidates: pa.Table, k: int, dim: int
) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours among the candidate rows."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"], dim)
    ids, vectors = candidates["vec_id"].to_numpy(), _to_matrix(
        candidates["embedding"], dim
    )
    row_by_key = {
        (vec_id, vector.tobytes()): i
        for i, (vec_id, vector) in enumerate(zip(ids.tolist(), vectors))
    }
    unique_idx = np.fromiter(row_by_key.values(), dtype=np.intp)
    ids, vectors, partitions = (
        ids[unique_idx],
        vectors[unique_idx],
        candidates["partition"].to_numpy()[unique_idx],
    )

    tables = []
    batch_size = max(SCORES_PER_BATCH // max(len(ids), 1), 1)
    for start in range(0, max(len(query_vectors), 1), batch_size):
        batch_ids, batch_vectors = (
            query_ids[start : start + batch_size],
            query_vectors[start : start + batch_size],
        )
        query_idx, row_idx = _select_candidate_pairs(
            batch_vectors, vectors, batch_ids[:, None] != ids, k
        )
        # Sum in a fixed order so equal vectors get identical scores, which a matrix product does not guarantee.
        scores = sum(
            q[query_idx] * v[row_idx]
            for q, v in zip(batch_vectors.T, vectors.T, strict=True)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            batch_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            scores[top_k],
            partitions[row_idx[top_k]],
        ]
        tables.append(
            pa.table(columns, names=["query_id", "vec_id", "score", "partition"])
        )
    return pa.concat_tables(tables)


def _select_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of allowed pairs that score in a query's top ``k``, within floating-point tolerance."""
    if len(vectors) <= k:
        return np.nonzero(allowed)
    scores = np.where(allowed, queries @ vectors.T, -np.inf)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    return np.nonzero(
        allowed
        & (scores >= (np.partition(scores, -k, axis=1)[:, -k] - tolerance)[:, None])
    )
