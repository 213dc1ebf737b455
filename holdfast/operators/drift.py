"""Measure feature drift between incoming data and a model's training baseline."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.columns import (
    aggregate,
    unpivot_features,
    numeric_columns,
    with_exprs,
)
from holdfast.operators.lookups import join_lookup
from holdfast.operators.quantiles import ranked, value_at_rank, value_counts
from holdfast.runtime import checkpoint, run_concurrently


def population_stability_index(
    baseline_df: DataFrame,
    incoming_df: DataFrame,
    features: Sequence[str],
    period_column: str,
    bins: int = 10,
    min_proportion: float = 0.0001,
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature for each value of ``period_column``.

    Numeric features are bucketed at the baseline's exact quantiles and categorical features by level.
    Nulls get their own bucket, and proportions are floored at ``min_proportion``. To avoid cross-joining
    periods and buckets, the PSI of an empty period is corrected for the buckets observed in each period.
    """
    cuts = _quantile_cuts(
        baseline_df, [c for c in numeric_columns(baseline_df) if c in features], bins
    )
    bucket_keys = ["position", "bin", "level"]
    floor = sql.literal(min_proportion)

    def build_psi_term(proportion: str) -> str:
        actual = f"greatest({proportion}, {floor})"
        expected = f"greatest(expected, {floor})"
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    proportion_exprs = {"expected": f"count(*) / {max(baseline_df.count(), 1)}"}
    proportions_df = aggregate(
        _assign_buckets(baseline_df, features, cuts, []), bucket_keys, proportion_exprs
    )
    counts_df = aggregate(
        _assign_buckets(incoming_df, features, cuts, [period_column]),
        [period_column, *bucket_keys],
        {"seen": "count(*)"},
    )
    expected_df, actual_df = run_concurrently(
        baseline_df.sparkSession,
        lambda: checkpoint(proportions_df),
        lambda: checkpoint(counts_df),
    )

    empty_period_psi_df = aggregate(
        expected_df, ["position"], {"when_empty": f"sum({build_psi_term('0D')})"}
    )
    period_counts_df = aggregate(
        actual_df.filter("position = 0"), [period_column], {"row_count": "sum(seen)"}
    )
    joined_df = join_lookup(
        actual_df, period_counts_df, [period_column], nulls_match=True
    ).join(expected_df, bucket_keys, "left")
    correction_exprs = {
        "correction": f"sum({build_psi_term('seen / row_count')} - {build_psi_term('0D')})"
    }
    corrections_df = aggregate(
        joined_df, [period_column, "position", "row_count"], correction_exprs
    )
    # The broadcast side has only one row per feature.
    return corrections_df.join(
        F.broadcast(empty_period_psi_df), "position", "left"
    ).selectExpr(
        sql.name(period_column),
        f"{sql.literal_array(features)}[position] AS feature",
        "row_count",
        "greatest(coalesce(when_empty, 0D) + correction, 0D) AS psi",
    )


def _quantile_cuts(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return each column's cut points: the values at rank ceil(k * n / bins) for k from 1 to ``bins - 1``."""
    cuts_expr = sql.array(
        value_at_rank(f"({k} * rows_total + {bins - 1}) div {bins}")
        for k in range(1, bins)
    )
    ranked_df = ranked(
        value_counts(df, columns),
        ["column_name"],
        near=[k / bins for k in range(1, bins)],
    )
    return dict(aggregate(ranked_df, ["column_name"], {"cuts": cuts_expr}).collect())


def _assign_buckets(
    df: DataFrame,
    features: Sequence[str],
    cuts: Mapping[str, list[float]],
    id_columns: Sequence[str],
) -> DataFrame:
    """Assign each value a non-null ``bin`` and ``level``. ``bin`` counts the cut points below it, or is -1 for null."""
    num_cuts = max(map(len, cuts.values()), default=0)
    kth_cuts = zip(
        *(cuts.get(feature, [math.inf] * num_cuts) for feature in features), strict=True
    )
    bin_expr = " + ".join(
        [
            "0",
            *(
                sql.flag(f"value > {sql.literal_array(cut)}[position]")
                for cut in kth_cuts
            ),
        ]
    )
    bucket_exprs = {
        "bin": f"IF(value IS NULL AND level IS NULL, -1, {bin_expr})",
        "level": "coalesce(level, '')",
    }
    return with_exprs(unpivot_features(df, features, id_columns), bucket_exprs)
