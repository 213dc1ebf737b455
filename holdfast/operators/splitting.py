"""Seeded splits, folds, samples and class weights for a table with one row per id.

Rows are assigned by a hash of the id, so results never depend on row order or partitioning. Class
proportions are exact, whereas ``sampleBy`` only matches them in expectation.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.columns import ColumnRoles, aggregate, with_exprs
from holdfast.operators.ordering import random_sort_key, with_shuffled_positions
from holdfast.runtime import collect_bounded

DEFAULT_SEED = 42
MAX_CLASSES = 1_000

_POSITION_COLUMNS = ("_position", "_group_size")


def split_rows(
    df: DataFrame,
    roles: ColumnRoles,
    fractions: Mapping[str, float],
    seed: int = DEFAULT_SEED,
    stratify: bool = True,
) -> DataFrame:
    """Add a ``split`` column. Each split in turn takes its fraction of the remaining rows; the rest is ``train``.

    For example, ``{"test": 0.2, "validation": 0.2}`` gives 20%, 16% and 64% of each class.
    """
    cutoff_expr, cases = "0", []
    for split_name, fraction in fractions.items():
        if not 0 <= fraction <= 1:
            raise ValueError(
                f"The share of {split_name} must lie between 0 and 1, not at {fraction}."
            )
        cutoff_expr = f"({cutoff_expr} + round({sql.literal(float(fraction))} * (_group_size - {cutoff_expr})))"
        cases.append((f"_position < {cutoff_expr}", sql.literal(split_name)))
    shuffled_df = with_shuffled_positions(
        df, roles.id, seed, [roles.label] if stratify else []
    )
    return with_exprs(
        shuffled_df, {"split": sql.case_when(cases, "'train'")}, drop=_POSITION_COLUMNS
    )


def part(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows that ``split_rows`` assigned to the given split."""
    return df.filter(f"split = {sql.literal(split_name)}").drop("split")


def assign_folds(
    df: DataFrame,
    roles: ColumnRoles,
    fold_counts: Mapping[str, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified fold index for each ``column: fold count``. Within a class, fold sizes differ by at most one."""
    if any(num_folds < 2 for num_folds in fold_counts.values()):
        raise ValueError("There must be at least two folds.")
    shuffled_df = with_shuffled_positions(df, roles.id, seed, [roles.label])
    fold_exprs = {
        column: f"int(_position % {num_folds})"
        for column, num_folds in fold_counts.items()
    }
    return with_exprs(shuffled_df, fold_exprs, drop=_POSITION_COLUMNS)


def sample_rows(
    df: DataFrame, id_column: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer."""
    return df.orderBy(
        F.expr(random_sort_key(id_column, seed)), sql.name(id_column)
    ).limit(size)


def count_by_class(df: DataFrame, label_column: str) -> dict:
    """Return the row count of each class, ignoring null labels."""
    counts = aggregate(
        df.filter(f"{sql.name(label_column)} IS NOT NULL"),
        [label_column],
        {"size": "count(*)"},
    )
    return dict(
        sorted(collect_bounded(counts, MAX_CLASSES, f"classes in {label_column}"))
    )


def balanced_weight(label_column: str, class_counts: Mapping[object, int]) -> str:
    """Return the row weight expression ``n / (classes * class size)``, which gives each class the same total weight."""
    weight_per_class = sum(class_counts.values()) / max(len(class_counts), 1)
    cases = [
        (
            f"{sql.name(label_column)} = {sql.literal(label)}",
            sql.literal(weight_per_class / n),
        )
        for label, n in class_counts.items()
    ]
    return sql.case_when(cases, "double(NULL)")


def with_class_weights(df: DataFrame, label_column: str) -> DataFrame:
    """Add the ``balanced_weight`` of each row as ``weight``."""
    return with_exprs(
        df, {"weight": balanced_weight(label_column, count_by_class(df, label_column))}
    )
