"""Stateless row-level cleaning that requires no fitting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions import sql
from holdfast.operators.columns import nan_to_null, with_exprs


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types. Values that cannot be cast become null."""
    return with_exprs(
        df,
        {
            column: f"try_cast({sql.name(column)} AS {dtype})"
            for column, dtype in types.items()
        },
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Replace NaN with null and drop duplicate rows. Each task deduplicates locally before the shuffle."""
    return nan_to_null(df).distinct()


def labelled(df: DataFrame, label_column: str) -> DataFrame:
    """Replace NaN with null and return the distinct rows with a non-null label."""
    return nan_to_null(df).filter(f"{sql.name(label_column)} IS NOT NULL").distinct()


def flag_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0/1 ``<column>_missing`` indicator for each column, and their sum as ``missing_count``."""
    flags = {
        f"{column}_missing": sql.flag(f"{sql.name(column)} IS NULL")
        for column in columns
    }
    return with_exprs(
        nan_to_null(df), {**flags, "missing_count": " + ".join(["0", *flags.values()])}
    )
