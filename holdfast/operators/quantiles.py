"""Exact quantiles, ranks and group statistics for tables and groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one aggregation buffer. These functions
count each distinct value instead, and derive order statistics from the cumulative counts.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators.columns import aggregate, with_exprs
from holdfast.operators.lookups import fits_broadcast, join_lookup
from holdfast.operators.ordering import with_running_totals
from holdfast.runtime import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# One-based average rank of tied rows, computed from the output columns of ``ranked``.
AVERAGE_RANK = "(rows_so_far - (row_count - 1) / 2)"

# Maximum group size for which the median is computed in a single aggregation buffer.
BUFFERED_GROUP_ROWS = 20_000

_SORTED_VALUES_EXPR = "sort_array(collect_list(IF(_is_large, NULL, {0})))"
_STATISTICS = {
    "count": "count({0})",
    "sum": "coalesce(sum({0}), 0D)",
    "mean": "avg({0})",
    "std": numeric.stddev("{0}", sample=True),
    "min": "min({0})",
    "max": "max({0})",
    "median": f"(get({_SORTED_VALUES_EXPR}, (size({_SORTED_VALUES_EXPR}) - 1) >> 1) + get({_SORTED_VALUES_EXPR}, size({_SORTED_VALUES_EXPR}) >> 1)) / 2",
}


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by, column_name, value, row_count)`` for the non-null values of numeric columns, in one pass."""
    return _count_column_values(df, columns, numeric.double_array(columns), by)


def level_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the equivalent of ``value_counts`` for categorical columns, comparing values as strings."""
    array_expr = sql.array(f"string({column})" for column in sql.names(columns))
    return _count_column_values(df, columns, f"CAST({array_expr} AS ARRAY<STRING>)", by)


def _count_column_values(
    df: DataFrame, columns: Sequence[str], array_expr: str, by: Sequence[str]
) -> DataFrame:
    values_df = df.selectExpr(
        *sql.names(by), f"posexplode({array_expr}) AS (_column, value)"
    ).filter("value IS NOT NULL")
    counts = aggregate(values_df, [*by, "_column", "value"], {"row_count": "count(*)"})
    column_name_expr = f"string({sql.literal_array(columns)}[_column]) AS column_name"
    return counts.selectExpr(*sql.names(by), column_name_expr, "value", "row_count")


def ranked(
    counts: DataFrame, by: Sequence[str], near: Iterable[float] = ()
) -> DataFrame:
    """Add ``rows_so_far`` (the number of rows at or below each value) and ``rows_total`` to value counts.

    If ``near`` lists quantile probabilities, only the buckets of a large table around them are kept and sorted.
    """
    rank_exprs = (
        f"{sql.literal(float(probability))} * rows_total" for probability in near
    )
    bucket_filter = " OR ".join(
        f"{rank} BETWEEN rows_offset - 2 AND rows_offset + `rows` + 2"
        for rank in rank_exprs
    )
    return with_running_totals(
        counts, ["value"], {"rows": "row_count"}, by, bucket_filter
    )


def value_at_rank(place: str) -> str:
    """Return an aggregate expression over ``ranked`` rows for the value at the one-based rank ``place``."""
    return f"min(IF(rows_so_far >= {place}, value, NULL))"


def compute_quantiles(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute group quantiles from value counts, one column per ``name: p``, interpolated at ``p * (n - 1)``."""

    def build_quantile_expr(probability: float) -> str:
        if not 0 <= probability <= 1:
            raise ValueError(f"A quantile lies between 0 and 1, not at {probability}.")
        position = f"({sql.literal(float(probability))} * (rows_total - 1))"
        lower = value_at_rank(f"floor({position}) + 1")
        upper = value_at_rank(f"ceil({position}) + 1")
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    agg_exprs = {
        name: build_quantile_expr(probability)
        for name, probability in probabilities.items()
    }
    return aggregate(ranked(counts, by, near=probabilities.values()), by, agg_exprs)


def collect_column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Collect each column's exact quantiles to the driver; they are ``None`` if it has no non-null values."""
    if not columns:
        return {}
    quantiles_df = compute_quantiles(
        value_counts(df, columns),
        ["column_name"],
        {f"q{i}": p for i, p in enumerate(probabilities)},
    )
    quantiles_by_column = {column: values for column, *values in quantiles_df.collect()}
    return {
        column: quantiles_by_column.get(column, [None] * len(probabilities))
        for column in columns
    }


def with_percentile_rank(
    df: DataFrame, column: str, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each value's average rank within its group, divided by the group's non-null count."""
    ranked_df = ranked(value_counts(df, [column], by).drop("column_name"), by)
    rank_exprs = {"_value": "value", output_column: f"{AVERAGE_RANK} / rows_total"}
    lookup_df = ranked_df.selectExpr(*sql.names(by), *sql.aliased(rank_exprs))
    keyed_df = with_exprs(df, {"_value": numeric.number(column)})
    return join_lookup(keyed_df, lookup_df, [*by, "_value"], broadcast=False).drop(
        "_value"
    )


def group_statistics(
    df: DataFrame, by: Sequence[str], statistics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per group, with a column for each ``alias: (function, column)``.

    Supported functions are count, sum, mean, std (sample), min, max and median (exact). Nulls are
    ignored; a group with no non-null values has a count and sum of 0.
    """
    unknown_functions = {function for function, _ in statistics.values()} - set(
        _STATISTICS
    )
    if unknown_functions:
        raise ValueError(
            f"Unknown statistics {sorted(unknown_functions)}; choose from {list(_STATISTICS)}."
        )
    agg_exprs = {
        alias: _STATISTICS[function].format(numeric.number(column))
        for alias, (function, column) in statistics.items()
    }
    median_columns = {
        alias: column
        for alias, (function, column) in statistics.items()
        if function == "median"
    }
    if median_columns:
        size_flags_df = aggregate(
            df, by, {"_is_large": f"count(*) > {BUFFERED_GROUP_ROWS}"}
        )
        large_groups_df = checkpoint(size_flags_df.filter("_is_large"))
        if not large_groups_df.isEmpty():
            return _statistics_with_large_groups(
                df, by, agg_exprs, median_columns, large_groups_df
            )
    return aggregate(with_exprs(df, {"_is_large": "false"}), by, agg_exprs)


def _statistics_with_large_groups(
    df: DataFrame,
    by: Sequence[str],
    agg_exprs: Mapping[str, str],
    median_columns: Mapping[str, str],
    large_groups_df: DataFrame,
) -> DataFrame:
    """Aggregate all groups, computing the medians of large groups from running totals."""
    can_broadcast = fits_broadcast(large_groups_df)
    flagged_df = join_lookup(
        df, large_groups_df, by, broadcast=can_broadcast, nulls_match=True
    )
    counts = value_counts(
        flagged_df.filter("_is_large"), sorted(set(median_columns.values())), by
    )
    column_medians_df = compute_quantiles(counts, [*by, "column_name"], {"middle": 0.5})
    pivot_exprs = {
        f"_large_{alias}": f"max(IF(column_name = {sql.literal(c)}, middle, NULL))"
        for alias, c in median_columns.items()
    }
    large_medians_df = aggregate(column_medians_df, by, pivot_exprs)
    joined_df = join_lookup(
        aggregate(flagged_df, by, agg_exprs),
        large_medians_df,
        by,
        broadcast=can_broadcast,
        nulls_match=True,
    )
    median_exprs = {
        alias: f"coalesce({sql.name(alias)}, {sql.name('_large_' + alias)})"
        for alias in median_columns
    }
    return with_exprs(joined_df, median_exprs, drop=pivot_exprs)
