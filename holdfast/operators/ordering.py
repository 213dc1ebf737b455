"""Running totals that avoid sorting a large group in a single task.

Exact ranks, quantiles, ROC curves and class quotas are all running totals. A plain window would
send each group to one task, and a skewed group may be most of the table. Instead, rows are split into
range buckets of similar size. Each bucket of each group is sorted independently, then offset by the
totals of the preceding buckets. Bucket boundaries only affect load balancing, never the result.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.columns import aggregate, over, with_exprs
from holdfast.operators.lookups import join_lookup
from holdfast.runtime import checkpoint, get_shuffle_partitions

# Tables at or below this row count are too small to benefit from bucketing.
SMALL_TABLE_ROWS = 50_000
ROWS_PER_SLICE = 2_000_000
# Buckets are hash-partitioned across tasks, so each task needs several to balance the load.
BUCKETS_PER_TASK = 8
MAX_BUCKETS = 16_384
SAMPLES_PER_SLICE = 20

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    bucket_filter: str | None = None,
) -> DataFrame:
    """Add ``<measure>_so_far`` (the cumulative sum including the current row) and ``<measure>_total``.

    ``order_by`` lists SQL expressions, sorted ascending. They must be non-null and together uniquely
    identify each row in a ``by`` group: aggregate ties first, or add an id. ``df`` is computed only once.

    ``bucket_filter`` is an optional SQL predicate that selects the buckets the caller needs. It can reference a
    bucket's sum ``<measure>``, ``<measure>_offset`` and ``<measure>_total``. Rows in other buckets may be pruned.
    """
    df = checkpoint(df)
    row_count = df.count()
    if by and row_count <= SMALL_TABLE_ROWS:
        windows = {"so_far": over(by, order_by, _CUMULATIVE_FRAME), "total": over(by)}
        sum_exprs = {
            f"{m}_{suffix}": f"sum({measures[m]}) {windows[suffix]}"
            for m in measures
            for suffix in windows
        }
        return with_exprs(df, sum_exprs)
    return _running_totals_by_bucket(
        df,
        _range_bucket_expr(df, order_by, row_count),
        order_by,
        measures,
        by,
        bucket_filter,
    )


def with_shuffled_positions(
    df: DataFrame, id_column: str, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``_position`` (zero-based, in seeded random order within each group) and ``_group_size``.

    Rows are ordered by a hash of the unique id, so the order is deterministic regardless of input
    partitioning or task retries. Hashes are uniform, so their leading bits give evenly sized buckets.
    """
    sort_key = random_sort_key(id_column, seed)
    bucket_bits = (
        min(
            BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS
        ).bit_length()
        - 1
    )
    totals_df = _running_totals_by_bucket(
        df,
        f"shiftright({sort_key}, {64 - bucket_bits})",
        [sort_key, sql.name(id_column)],
        {"_rows": "1"},
        by,
    )
    position_exprs = {"_position": "_rows_so_far - 1", "_group_size": "_rows_total"}
    return with_exprs(totals_df, position_exprs, drop=["_rows_so_far", "_rows_total"])


def sort_with_salt(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by SQL expressions, salting the key so that tied or identical rows can span partitions."""
    # Checkpointing fixes the row order, so row ids are stable across sampling, sorting and task retries.
    salted_df = with_exprs(checkpoint(df), {"_row": "monotonically_increasing_id()"})
    sort_keys = [F.expr(key) for key in [*order_by, "_row"]]
    # Set the partition count explicitly: identical rows compress so well that Spark would coalesce their partitions.
    return (
        salted_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .drop("_row")
    )


def random_sort_key(id_column: str, seed: int) -> str:
    """Return a SQL expression that hashes each id to a deterministic pseudorandom sort key."""
    return f"xxhash64({int(seed)}, {sql.name(id_column)})"


def _range_bucket_expr(df: DataFrame, order_by: Sequence[str], row_count: int) -> str:
    """Return a bucket id expression that increases with the sort key, using boundaries from a bounded sample."""
    num_buckets = max(
        BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession),
        math.ceil(row_count / ROWS_PER_SLICE),
    )
    num_buckets = min(num_buckets, MAX_BUCKETS, math.isqrt(row_count))
    fraction = min(1.0, num_buckets * SAMPLES_PER_SLICE / max(row_count, 1))
    sample = sorted(
        tuple(row)
        for row in df.selectExpr(*order_by).sample(fraction, seed=0).collect()
    )
    boundaries = sorted(set(sample[::SAMPLES_PER_SLICE]))
    if not boundaries:
        return "0"

    def build_sort_key(exprs: Sequence[str]) -> str:
        return (
            exprs[0]
            if len(exprs) == 1
            else sql.struct({f"key{i}": expr for i, expr in enumerate(exprs)})
        )

    boundaries_expr = sql.array(
        build_sort_key([sql.literal(value) for value in boundary])
        for boundary in boundaries
    )
    return f"coalesce({sql.search_sorted(build_sort_key(order_by), boundaries_expr, len(boundaries))}, 0)"


def _running_totals_by_bucket(
    df: DataFrame,
    bucket_expr: str,
    order_by: Sequence[str],
    measures: Mapping[str, str],
    by: Sequence[str],
    bucket_filter: str | None = None,
) -> DataFrame:
    # Wrap the group keys in a struct to make the join to the offsets null-safe.
    group_key = {"_group": f"struct({', '.join(sql.names(by))})"} if by else {}
    bucket_keys = ["_slice", *group_key]
    bucketed_df = with_exprs(df, {"_slice": bucket_expr, **group_key})

    offset_exprs = {}
    local_sum_exprs = {}
    running_total_exprs = {}
    for measure, expr in measures.items():
        offset_exprs[f"{measure}_offset"] = (
            f"sum({measure}) {over(group_key, ['_slice'], _CUMULATIVE_FRAME)} - {measure}"
        )
        offset_exprs[f"{measure}_total"] = f"sum({measure}) {over(group_key)}"
        local_sum_exprs[f"{measure}_so_far"] = (
            f"sum({expr}) {over(bucket_keys, order_by, _CUMULATIVE_FRAME)}"
        )
        running_total_exprs[f"{measure}_so_far"] = (
            f"{measure}_so_far + {measure}_offset"
        )

    # Each window partition has one row per bucket of a group, so at most MAX_BUCKETS rows.
    offsets_df = aggregate(
        bucketed_df,
        bucket_keys,
        {measure: f"sum({expr})" for measure, expr in measures.items()},
    )
    offsets_df = with_exprs(offsets_df, offset_exprs)
    if bucket_filter:
        joined_df = with_exprs(
            join_lookup(
                bucketed_df,
                offsets_df.filter(bucket_filter).drop(*measures),
                bucket_keys,
                "inner",
            ),
            local_sum_exprs,
        )
    else:
        # The join reuses the window's partitioning and sort order.
        joined_df = with_exprs(bucketed_df, local_sum_exprs).join(
            offsets_df.drop(*measures), bucket_keys
        )
    return with_exprs(
        joined_df,
        running_total_exprs,
        drop=[*bucket_keys, *(f"{measure}_offset" for measure in measures)],
    )
