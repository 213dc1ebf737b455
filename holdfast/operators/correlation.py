"""Pairwise correlation between numeric columns.

The number of cross products in a correlation matrix is quadratic in the column count. Each task
computes partial sums with matrix operations, and Spark adds the partial results element-wise.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators import lookups
from holdfast.operators.columns import aggregate
from holdfast.operators.ordering import with_running_totals
from holdfast.runtime import checkpoint, create_small_dataframe

# Each row has one rank per column pair, so wide tables are processed in chunks of fewer rows.
RANKS_PER_BATCH = 1 << 21


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the Pearson correlation matrix in one pass. Nulls count as 0, and constant columns yield NaN.

    Values are shifted by a reference row, which keeps the sums small and those of a constant column exactly 0.
    """
    # Append a column of ones, whose cross products give the column sums and the row count.
    values_df = df.selectExpr(
        *(
            f"double({column}) AS x{i}"
            for i, column in enumerate([*sql.names(columns), "1"])
        )
    )
    reference_row = values_df.first() or [0] * len(values_df.columns)
    offsets = np.nan_to_num(np.array([*reference_row[:-1], 0], dtype=float))

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        shifted = np.where(np.isnan(values), 0, values) - offsets[:, None]
        return shifted @ shifted.T

    products = _sum_over_batches(values_df, compute_cross_products, len(offsets))
    sums = products[-1, :-1]
    row_count = max(products[-1, -1], 1)
    centred = products[:-1, :-1] - np.outer(sums, sums) / row_count
    norms = np.sqrt(np.where(np.diag(centred) > 0, np.diag(centred), np.nan))
    return np.clip(centred / np.outer(norms, norms), -1.0, 1.0)


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, pair_count, spearman)`` for every ordered pair of columns.

    Each pair is ranked over the rows where both values are non-null, and ties get their average rank.
    To avoid exploding rows by the number of pairs, each distinct value of a column gets one rank per
    paired column, stored in a lookup table.
    """
    indices = range(len(columns))
    values_df = df.selectExpr(
        *(f"{numeric.number(column)} AS x{i}" for i, column in enumerate(columns))
    )
    ranks_df = checkpoint(_centred_ranks(values_df))
    agg_exprs = {
        "distinct_values": "count(*)",
        "pair_counts": sql.array(f"sum(with{j})" for j in indices),
        "squares": sql.array(
            f"sum(with{j} * ranks[{j}] * ranks[{j}])" for j in indices
        ),
    }
    column_stats = {
        row.position: row
        for row in aggregate(ranks_df, ["position"], agg_exprs).collect()
    }
    products = _sum_rank_products(
        values_df, ranks_df, {i: row.distinct_values for i, row in column_stats.items()}
    )

    def correlate_pair(i: int, j: int) -> tuple[int, float | None]:
        if i not in column_stats or j not in column_stats:
            return 0, None
        count = column_stats[i].pair_counts[j]
        denom_squared = column_stats[i].squares[j] * column_stats[j].squares[i]
        if denom_squared == 0:
            return count, None
        return count, (
            1.0
            if i == j
            else float(np.clip(products[i, j] / denom_squared**0.5, -1, 1))
        )

    rows = [
        (columns[i], columns[j], *correlate_pair(i, j))
        for i in indices
        for j in indices
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "column_a string, column_b string, pair_count bigint, spearman double",
    )


def _centred_ranks(values_df: DataFrame) -> DataFrame:
    """Compute mean-centred ranks per column and distinct value, over the rows where each paired column is non-null."""
    paired_columns = {f"with{j}": column for j, column in enumerate(values_df.columns)}
    long_df = values_df.selectExpr(
        "*", f"posexplode({sql.array(values_df.columns)}) AS (position, value)"
    )
    count_exprs = {
        alias: f"count({column})" for alias, column in paired_columns.items()
    }
    counts_df = aggregate(
        long_df.filter("value IS NOT NULL"), ["position", "value"], count_exprs
    )
    cumulative_df = with_running_totals(
        counts_df, ["value"], {alias: alias for alias in paired_columns}, ["position"]
    )
    ranks_expr = sql.array(
        f"{alias}_so_far - ({alias} + {alias}_total) / 2" for alias in paired_columns
    )
    return cumulative_df.selectExpr(
        "position", "value", *paired_columns, f"{ranks_expr} AS ranks"
    )


def _sum_rank_products(
    values_df: DataFrame, ranks_df: DataFrame, cardinalities: Mapping[int, int]
) -> np.ndarray:
    """Sum the products of centred ranks over all rows, for each pair of columns.

    Ranks of the lowest-cardinality columns are broadcast within a shared size limit. The rest are shuffle-joined.
    """
    num_columns = len(values_df.columns)
    sorted_indices = sorted(cardinalities, key=cardinalities.get)
    running_bytes = accumulate(
        cardinalities[i] * 8 * (num_columns + 1) for i in sorted_indices
    )
    broadcast_indices = [
        i
        for i, size in zip(sorted_indices, running_bytes, strict=True)
        if size <= lookups.BROADCAST_BYTES
    ]
    join_indices = sorted_indices[len(broadcast_indices) :]

    joined_df = values_df
    for i in join_indices:
        lookup_df = ranks_df.filter(f"position = {i}").selectExpr(
            f"value AS x{i}", f"ranks AS ranks{i}"
        )
        joined_df = lookups.join_lookup(
            joined_df, lookup_df, [f"x{i}"], broadcast=False, keys_from=values_df
        )
    rank_table = (
        ranks_df.filter(sql.is_in("position", broadcast_indices))
        .select("position", "value", "ranks")
        .toArrow()
        .sort_by("value")
    )
    positions = rank_table["position"].to_numpy()
    lookup_values = rank_table["value"].to_numpy()
    lookup_ranks = (
        rank_table["ranks"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_columns)
    )
    rank_lookups = {
        i: (lookup_values[positions == i], lookup_ranks[positions == i])
        for i in broadcast_indices
    }

    def compute_products(batch: pa.RecordBatch) -> np.ndarray:
        batch_ranks = np.zeros((num_columns, batch.num_rows, num_columns))
        for i in [*rank_lookups, *join_indices]:
            x = batch[f"x{i}"].to_numpy(zero_copy_only=False)
            not_null = ~np.isnan(x)
            if i in rank_lookups:
                batch_ranks[i, not_null] = rank_lookups[i][1][
                    np.searchsorted(rank_lookups[i][0], x[not_null])
                ]
            else:
                batch_ranks[i, not_null] = (
                    batch[f"ranks{i}"].flatten().to_numpy().reshape(-1, num_columns)
                )
        return np.einsum("inj,jni->ij", batch_ranks, batch_ranks)

    chunk_size = max(RANKS_PER_BATCH // num_columns**2, 1)

    def compute_products_in_chunks(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            compute_products(batch.slice(start, chunk_size))
            for start in range(0, batch.num_rows, chunk_size)
        )

    return _sum_over_batches(joined_df, compute_products_in_chunks, num_columns)


def _sum_over_batches(
    df: DataFrame, matrix_fn: Callable[[pa.RecordBatch], np.ndarray], dim: int
) -> np.ndarray:
    """Apply ``matrix_fn`` to each Arrow batch and sum the resulting symmetric matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(matrix_fn, batches), np.zeros((dim, dim)))
        upper_indices = np.triu_indices(dim)
        yield pa.record_batch(
            [*upper_indices, total[upper_indices]], ["a", "b", "cell"]
        )

    partial_df = df.mapInArrow(sum_partition, "a bigint, b bigint, cell double")
    a, b, sums = (
        column.to_numpy()
        for column in aggregate(partial_df, ["a", "b"], {"cell": "sum(cell)"}).toArrow()
    )
    matrix = np.zeros((dim, dim))
    matrix[a, b] = matrix[b, a] = sums
    return matrix
