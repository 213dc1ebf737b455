"""Stages that centre and scale numeric columns. Nulls are preserved."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators.columns import column_statistics, numeric_columns
from holdfast.operators.quantiles import collect_column_quantiles
from holdfast.stages.base import EstimatorStage, Projection


@dataclass(eq=False)
class Rescale(Projection):
    """Write ``(x - center) / spread`` to ``<column><suffix>``. If the spread is zero or None, every row gets 0."""

    scales: dict[str, tuple[float | None, float | None]]
    suffix: str = ""

    def formulas(self, df: DataFrame) -> dict[str, str]:
        def scale_expr(column: str, center: float | None, spread: float | None) -> str:
            return (
                f"({numeric.number(column)} - {sql.literal(center)}) / {sql.literal(spread)}"
                if spread
                else "0D"
            )

        return {
            column + self.suffix: scale_expr(column, *scale)
            for column, scale in self.scales.items()
        }


@dataclass(eq=False)
class StandardScale(EstimatorStage):
    """Standardise using the mean and population standard deviation. A zero standard deviation is treated as 1.

    ``columns`` defaults to all numeric columns. Columns in ``exclude`` are never scaled.
    """

    columns: Sequence[str] | None = None
    exclude: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> Rescale:
        columns = (
            numeric_columns(dataset)
            if self.columns is None
            else self.present(dataset, self.columns)
        )
        moments = _compute_moments(
            dataset,
            [column for column in columns if column not in self.exclude],
            sample=False,
        )
        return Rescale(
            {
                column: (mean, stddev or 1.0)
                for column, (mean, stddev) in moments.items()
            }
        )


@dataclass(eq=False)
class RobustScale(EstimatorStage):
    """Scale using the exact median and interquartile range (IQR). A zero IQR is treated as 1."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> Rescale:
        quartiles = collect_column_quantiles(
            dataset, self.present(dataset, self.columns), [0.25, 0.5, 0.75]
        )
        return Rescale(
            {
                c: (median, 1.0 if q1 == q3 else q3 - q1)
                for c, (q1, median, q3) in quartiles.items()
            }
        )


@dataclass(eq=False)
class ZScores(EstimatorStage):
    """Add ``<column>_zscore`` using the mean and sample standard deviation, or 0 if the latter is zero or undefined."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> Rescale:
        return Rescale(
            _compute_moments(dataset, self.present(dataset, self.columns), sample=True),
            "_zscore",
        )


def _compute_moments(
    df: DataFrame, columns: Sequence[str], *, sample: bool
) -> dict[str, tuple]:
    """Return each column's mean and standard deviation. The mean of a constant column has no rounding error."""
    mean_template = "IF(min({0}) = max({0}), min({0}), avg({0}))"
    return column_statistics(
        df, columns, [mean_template, numeric.stddev("{0}", sample=sample)]
    )
