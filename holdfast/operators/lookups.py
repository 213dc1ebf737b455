"""Skew-resistant joins to lookup tables with one row per join key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, NumericType, VariantType

from holdfast.functions import sql
from holdfast.operators.columns import with_exprs
from holdfast.runtime import checkpoint, get_shuffle_partitions

BROADCAST_BYTES = 32 << 20
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
SALTS_PER_TASK = 8
# Only the most frequent keys are salted; any key outside the top 1,000 holds under 0.1% of the rows.
HOT_KEYS = 1_000


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. Non-numeric, non-boolean values are sized by string length."""
    var_length_columns = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    length_exprs = [
        f"coalesce(octet_length(string({column})), 0L)"
        for column in sql.names(var_length_columns)
    ]
    row_bytes = " + ".join([str(8 * (len(df.columns) + 1)), *length_exprs])
    [[total_bytes]] = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()
    return total_bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast: bool | None = None,
    nulls_match: bool = False,
    has_duplicates: bool = False,
    keys_from: DataFrame | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Enrich ``rows`` with the non-key columns of ``lookup_df``, which has one row per join key.

    By default the lookup table is materialised to estimate its size. It is broadcast if it is small;
    otherwise the hot keys of ``rows`` are salted across many tasks. Pass ``broadcast`` if the size is
    already known: ``False`` for a table that grows with the data. Set ``has_duplicates`` to deduplicate
    the lookup table by key, reusing the join's shuffle. When chaining lookups, pass the original
    DataFrame as ``keys_from``, since hot keys are cheaper to detect before the joins.
    ``row_id`` names a column that distinguishes rows with the same key; by default all atomic,
    non-variant columns are used.
    """
    if broadcast is None:
        lookup_df = checkpoint(lookup_df)
        broadcast = fits_broadcast(lookup_df)
    if not broadcast and not rows.isStreaming:
        rows, lookup_df = _salt_hot_keys(
            rows, lookup_df, keys, rows if keys_from is None else keys_from, row_id
        )
        keys = [*keys, "_salt"]
    if has_duplicates:
        lookup_df = lookup_df.dropDuplicates(list(keys))

    key_aliases = {key: f"_table_key{i}" for i, key in enumerate(keys)}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{sql.name(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    joined_df = rows.join(
        F.broadcast(lookup_df) if broadcast else lookup_df, F.expr(condition), how
    )
    return joined_df.drop("_salt", *key_aliases.values())


def _salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame,
    row_id: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of each hot key and replicate its lookup row once per salt."""
    num_salts = _salt_count(keys_from, f"xxhash64({', '.join(sql.names(keys))})")
    atomic_columns = [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
    ]
    # The partition id spreads even identical rows across salts, and is stable across task retries.
    hash_inputs = ", ".join(
        ["spark_partition_id()", *sql.names([row_id] if row_id else atomic_columns)]
    )
    salted_df = with_exprs(
        rows,
        {"_salt": f"IF({num_salts} > 1, pmod(hash({hash_inputs}), {num_salts}), 0)"},
    )
    key_casts = {
        key: F.col(sql.name(key)).try_cast(rows.schema[key].dataType) for key in keys
    }
    return salted_df, with_exprs(
        lookup_df.withColumns(key_casts),
        {"_salt": f"explode(sequence(0, {num_salts} - 1))"},
    )


def _salt_count(rows: DataFrame, key_hash: str) -> str:
    """Build a SQL expression for a key's salt count, proportional to its approximate frequency."""
    [[row_count, top_keys]] = rows.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {HOT_KEYS})"
    ).collect()
    rows_per_salt = max(
        row_count / (SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)), 1
    )
    salt_counts = {
        key: math.ceil(count / rows_per_salt)
        for key, count in sorted(top_keys)
        if count > 2 * rows_per_salt
    }
    if not salt_counts:
        return "1"
    map_expr = f"map_from_arrays({sql.array(f'{key}L' for key in salt_counts)}, {sql.literal_array(salt_counts.values())})"
    return f"IF({sql.is_in(key_hash, salt_counts)}, {map_expr}[{key_hash}], 1)"
