"""Data profiling: types, nulls, duplicates, ranges and categorical levels, with one report row per column.

Statistics cover all rows, including duplicates. NaN is treated as null, and strings are compared exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators.columns import (
    aggregate,
    categorical_columns,
    nan_to_null,
    numeric_columns,
    over,
    with_exprs,
)
from holdfast.operators.quantiles import (
    QUARTILES,
    level_counts,
    compute_quantiles,
    value_counts,
)
from holdfast.runtime import checkpoint, create_small_dataframe, get_shuffle_partitions

NUM_EXAMPLES = 3
# A row's duplicates are exploded in blocks of this size so the work can be distributed across tasks.
REPEATS_PER_BLOCK = 100_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, role and null count, plus mean, std, min and max if numeric."""
    numeric_names = numeric_columns(df)

    def build_profile_exprs(
        position: int, column: str, data_type: str
    ) -> dict[str, str]:
        value_expr = f"double({sql.name(column)})"
        numeric_stats = {
            "mean": f"avg({value_expr})",
            "std": numeric.stddev(value_expr, sample=True),
            "min_value": f"min({value_expr})",
            "max_value": f"max({value_expr})",
        }
        return {
            "column_name": sql.literal(column),
            "column_no": str(position),
            "data_type": sql.literal(data_type),
            "column_role": "'numeric'" if column in numeric_names else "'categorical'",
            "row_count": "count(*)",
            "value_count": f"count({sql.name(column)})",
            **(
                numeric_stats
                if column in numeric_names
                else dict.fromkeys(numeric_stats, "double(NULL)")
            ),
        }

    records_expr = sql.array(
        sql.struct(build_profile_exprs(i, *field))
        for i, field in enumerate(df.dtypes, start=1)
    )
    profile_df = (
        nan_to_null(df)
        .selectExpr(f"{records_expr} AS records")
        .selectExpr("inline(records)")
    )
    null_stats = {
        "null_count": "row_count - value_count",
        "null_share": "try_divide(row_count - value_count, row_count)",
        "null_pct": "bround(try_divide(100 * (row_count - value_count), row_count), 2)",
    }
    return with_exprs(profile_df, null_stats)


def missing_summary(profile_df: DataFrame) -> DataFrame:
    """Return the columns with nulls from a ``profile_columns`` result, by descending null count."""
    missing_df = profile_df.filter("null_count > 0").orderBy(
        ["null_count", "column_no"], ascending=[False, True]
    )
    return missing_df.select("column_name", "null_count", "null_pct")


def summarize_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct count, mode and three smallest levels of each categorical column.

    Ties for the mode resolve to the smallest level. Columns with no non-null values are omitted.
    """
    counts = checkpoint(level_counts(df, columns))
    summary_exprs = {
        "distinct_count": "count(*)",
        "top_value": "min(struct(-row_count, value)).value",
        "top_count": "max(row_count)",
    }
    # Spark pushes the row_number limit down to each task before the shuffle.
    ranked_df = with_exprs(
        counts, {"place": f"row_number() {over(['column_name'], ['value'])}"}
    )
    example_exprs = {
        f"example_{rank}": f"max(IF(place = {rank}, value, NULL))"
        for rank in range(1, NUM_EXAMPLES + 1)
    }
    examples_df = aggregate(
        ranked_df.filter(f"place <= {NUM_EXAMPLES}"), ["column_name"], example_exprs
    )
    return aggregate(counts, ["column_name"], summary_exprs).join(
        examples_df, "column_name", "left"
    )


def with_level_summary(profile_df: DataFrame, df: DataFrame) -> DataFrame:
    """Extend the ``profile_columns`` result for ``df`` with ``summarize_levels`` for its categorical columns."""
    joined_df = profile_df.join(
        summarize_levels(df, categorical_columns(df)), "column_name", "left"
    )
    distinct_count_expr = (
        "IF(column_role = 'categorical', coalesce(distinct_count, 0), NULL)"
    )
    return with_exprs(joined_df, {"distinct_count": distinct_count_expr})


def describe(df: DataFrame) -> DataFrame:
    """Return ``profile_columns`` with exact quartiles for numeric columns and level summaries for the rest."""
    quartiles_df = compute_quantiles(
        value_counts(df, numeric_columns(df)), ["column_name"], QUARTILES
    )
    return with_level_summary(profile_columns(df), df).join(
        quartiles_df, "column_name", "left"
    )


def approximate_profile(
    df: DataFrame,
    quantile_columns: Sequence[str],
    probabilities: Mapping[str, float],
    relative_error: float = 0.0005,
    hll_precision: int = 14,
) -> DataFrame:
    """Return exact null and non-null counts, and approximate distinct counts and quantiles, per column.

    Runs in a single pass and shuffles only sketches. A quantile's rank error is at most ``relative_error``
    times the value count; the distinct count has a standard error of about ``2 ** (-hll_precision / 2)``.
    """
    unpivot_expr = sql.rows(
        {
            "position": str(position),
            "key": f"IF({sql.name(column)} IS NULL, NULL, xxhash64({sql.name(column)}))",
            "value": f"double({sql.name(column) if column in quantile_columns else 'NULL'})",
        }
        for position, column in enumerate(df.columns)
    )
    agg_exprs = {
        "value_count": "count(key)",
        "null_count": "count_if(key IS NULL)",
        "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg(key, {hll_precision}))",
        "found": f"percentile_approx(value, {sql.literal_array(probabilities.values())}, {round(1 / relative_error)})",
    }
    stats_df = aggregate(
        nan_to_null(df).selectExpr(unpivot_expr), ["position"], agg_exprs
    )
    columns_df = create_small_dataframe(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    output_exprs = {
        name: f"coalesce({name}, 0)"
        for name in ("value_count", "null_count", "approx_distinct")
    }
    output_exprs |= {name: f"found[{i}]" for i, name in enumerate(probabilities)}
    return columns_df.join(stats_df, "position", "left").selectExpr(
        "column_name", *sql.aliased(output_exprs)
    )


def find_duplicate_groups(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with ``repeats`` counting its occurrences after the first."""
    return aggregate(nan_to_null(df), df.columns, {"repeats": "count(*) - 1"}).filter(
        "repeats > 0"
    )


def explode_duplicate_groups(groups_df: DataFrame) -> DataFrame:
    """Explode each row of a ``find_duplicate_groups`` result into ``repeats`` copies."""
    blocks_df = with_exprs(
        groups_df,
        {"_start": f"explode(sequence(0L, repeats - 1, {REPEATS_PER_BLOCK}L))"},
    )
    blocks_df = blocks_df.repartition(
        get_shuffle_partitions(groups_df.sparkSession), *sql.names(blocks_df.columns)
    )
    explode_expr = (
        f"explode(sequence(1L, least(repeats - _start, {REPEATS_PER_BLOCK})))"
    )
    return with_exprs(blocks_df, {"_copy": explode_expr}).drop(
        "repeats", "_start", "_copy"
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return full-row duplicates, excluding the first occurrence: k copies yield k - 1 rows."""
    return explode_duplicate_groups(find_duplicate_groups(df))
