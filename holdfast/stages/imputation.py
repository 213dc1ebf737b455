"""Missing value imputation."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from holdfast.functions import sql
from holdfast.operators.columns import aggregate, column_statistics, numeric_columns
from holdfast.operators.quantiles import (
    collect_column_quantiles,
    level_counts,
    value_counts,
)
from holdfast.runtime import run_concurrently
from holdfast.stages.base import EstimatorStage, Projection, count_changed_cells

STRATEGIES = ("median", "mean", "mode")


@dataclass(eq=False)
class FillNulls(Projection):
    """Replace null and NaN with a per-column fill value. A fill value of ``None`` leaves both as null."""

    values: dict[str, object]

    def formulas(self, df: DataFrame) -> dict[str, str]:
        exprs = {}
        for column, input_expr in self._current(df).items():
            fill_expr = sql.literal(self.values[column])
            if isinstance(self.values[column], str):
                fill_expr = (
                    f"CAST({fill_expr} AS {df.schema[column].dataType.simpleString()})"
                )
            exprs[column] = f"coalesce({input_expr}, {fill_expr})"
        return exprs

    def repaired_cells(self, df: DataFrame) -> str:
        return count_changed_cells(self.formulas(df), self._current(df))

    def _current(self, df: DataFrame) -> dict[str, str]:
        float_columns = {
            f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
        }
        return {
            c: f"nanvl({sql.name(c)}, NULL)" if c in float_columns else sql.name(c)
            for c in self.values
        }


@dataclass(eq=False)
class Impute(EstimatorStage):
    """Impute missing values with each column's exact ``median``, ``mean`` or ``mode``, or with a constant.

    Ties for the mode go to the smallest value. An all-null column stays null, except that the mode
    of a numeric column defaults to 0.
    """

    strategies: dict[str, str] = field(default_factory=dict)
    constants: dict[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        super().__post_init__()
        unknown = set(self.strategies.values()) - set(STRATEGIES)
        if unknown:
            raise ValueError(
                f"Unknown strategies {sorted(unknown)}; choose from {STRATEGIES}."
            )

    def _fit(self, dataset: DataFrame) -> FillNulls:
        columns = self.present(dataset, self.strategies)
        median_columns, mean_columns, mode_columns = (
            [c for c in columns if self.strategies[c] == s] for s in STRATEGIES
        )
        numeric_mode_columns = [
            column for column in mode_columns if column in numeric_columns(dataset)
        ]
        categorical_columns = [
            column for column in mode_columns if column not in numeric_mode_columns
        ]
        medians, means, numeric_modes, categorical_modes = run_concurrently(
            dataset.sparkSession,
            lambda: collect_column_quantiles(dataset, median_columns, [0.5]),
            lambda: column_statistics(dataset, mean_columns, ["avg({0})"]),
            lambda: (
                _compute_modes(value_counts(dataset, numeric_mode_columns))
                if numeric_mode_columns
                else {}
            ),
            lambda: (
                _compute_modes(level_counts(dataset, categorical_columns))
                if categorical_columns
                else {}
            ),
        )
        fill_values = {column: value for column, (value,) in (medians | means).items()}
        fill_values |= {
            column: categorical_modes.get(column) for column in categorical_columns
        }
        for column in numeric_mode_columns:
            python_type = (
                int
                if isinstance(dataset.schema[column].dataType, IntegralType)
                else float
            )
            fill_values[column] = python_type(numeric_modes.get(column, 0))
        return FillNulls(
            fill_values
            | {
                column: self.constants[column]
                for column in self.present(dataset, self.constants)
            }
        )


@dataclass(eq=False)
class ZeroFill(EstimatorStage):
    """Fill remaining missing values with 0 in all numeric columns except those in ``exclude``."""

    exclude: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> FillNulls:
        return FillNulls(dict.fromkeys(numeric_columns(dataset, self.exclude), 0))


def _compute_modes(counts_df: DataFrame) -> dict[str, object]:
    return dict(
        aggregate(
            counts_df, ["column_name"], {"mode": "min(struct(-row_count, value)).value"}
        ).collect()
    )
