"""Stages that filter rows and drop unwanted, mostly null, low-variance or highly correlated columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from holdfast.operators.columns import (
    column_statistics,
    nan_to_null,
    numeric_columns,
    with_exprs,
)
from holdfast.operators.correlation import pearson_matrix
from holdfast.operators.profile import profile_columns
from holdfast.stages.base import EstimatorStage, TransformerStage


@dataclass(eq=False)
class FilterRows(TransformerStage):
    """Convert NaN to null, then keep the rows that satisfy a SQL condition."""

    condition: str

    @property
    def drops_rows(self) -> bool:
        return True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return nan_to_null(dataset).filter(self.condition)


@dataclass(eq=False)
class DropColumns(TransformerStage):
    """Drop the listed columns."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_exprs(dataset, {}, drop=self.present(dataset, self.columns))


@dataclass(eq=False)
class ColumnFilterModel(TransformerStage):
    """Drop the columns that a filter rejected. ``scores`` holds each candidate column's score, in schema order."""

    scores: dict[str, float | None]
    dropped: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_exprs(dataset, {}, drop=self.dropped)

    def decisions(self) -> list[tuple[str, float | None, bool]]:
        """Return ``(name, score, is_kept)`` for each candidate column."""
        return [
            (column, score, column not in self.dropped)
            for column, score in self.scores.items()
        ]


@dataclass(eq=False)
class SparseFilter(EstimatorStage):
    """Drop columns whose null fraction exceeds ``max_null_share``."""

    max_null_share: float = 0.8

    def _fit(self, dataset: DataFrame) -> ColumnFilterModel:
        return self.choose(profile_columns(dataset))

    def choose(self, profile_df: DataFrame) -> ColumnFilterModel:
        """Fit the filter from a precomputed ``profile_columns`` result."""
        null_fractions = dict(profile_df.select("column_name", "null_share").collect())
        return ColumnFilterModel(
            null_fractions,
            [
                column
                for column, fraction in null_fractions.items()
                if (fraction or 0) > self.max_null_share
            ],
        )


@dataclass(eq=False)
class VarianceFilter(EstimatorStage):
    """Drop numeric columns whose population variance does not exceed ``threshold``."""

    threshold: float = 0.01
    exclude: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> ColumnFilterModel:
        stats = column_statistics(
            dataset, numeric_columns(dataset, self.exclude), ["var_pop({0})"]
        )
        variances = {column: variance for column, (variance,) in stats.items()}
        return ColumnFilterModel(
            variances,
            [c for c, v in variances.items() if v is None or v <= self.threshold],
        )


@dataclass(eq=False)
class CorrelationFilter(EstimatorStage):
    """Drop numeric columns whose absolute correlation with any preceding column exceeds ``threshold``.

    Preceding columns are compared even if they are dropped themselves. Nulls are treated as 0, and
    correlations with a constant column are ignored.
    """

    threshold: float = 0.95
    exclude: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> ColumnFilterModel:
        columns = numeric_columns(dataset, self.exclude)
        abs_correlations = np.abs(pearson_matrix(dataset, columns))
        max_correlations = {
            column: max(
                (float(r) for r in abs_correlations[i, :i] if not np.isnan(r)),
                default=None,
            )
            for i, column in enumerate(columns)
        }
        return ColumnFilterModel(
            max_correlations,
            [
                c
                for c, r in max_correlations.items()
                if r is not None and r > self.threshold
            ],
        )


@dataclass(eq=False)
class KeepColumns(TransformerStage):
    """Keep only the listed columns and a job's internal columns, which are prefixed with an underscore."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(
            *(
                c
                for c in dataset.columns
                if c not in self.columns and not c.startswith("_")
            )
        )
