"""Features derived from business rules. Conditions and formulas are Spark SQL expressions over the input columns.

NaN is treated as null, and comparisons with null are treated as false.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators.columns import nan_to_null, summarise
from holdfast.stages.base import EstimatorStage, Projection


class _Rules(Projection):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return super()._transform(nan_to_null(dataset))


@dataclass(eq=False)
class Segments(_Rules):
    """For each ``name: {"rules": [(condition, value), ...], "default": value}``, add the first matching rule's value.

    If ``named`` is set and a segment defines ``names``, its 1-based code is replaced by the corresponding name.
    """

    features: dict[str, dict]
    named: bool = False

    def formulas(self, df: DataFrame) -> dict[str, str]:
        def build_expr(
            rules: Sequence[tuple[str, object]],
            default: object = None,
            names: Sequence[str] = (),
        ) -> str:
            code = sql.case_when(
                [(condition, sql.literal(value)) for condition, value in rules],
                sql.literal(default),
            )
            return (
                f"get({sql.literal_array(names)}, {code} - 1)"
                if self.named and names
                else code
            )

        return self.computable(
            df, {name: build_expr(**spec) for name, spec in self.features.items()}
        )


@dataclass(eq=False)
class Flags(_Rules):
    """For each ``name: condition``, add a 0/1 indicator column."""

    features: dict[str, str]

    def formulas(self, df: DataFrame) -> dict[str, str]:
        return self.computable(
            df, {name: sql.flag(condition) for name, condition in self.features.items()}
        )


@dataclass(eq=False)
class Bins(Projection):
    """For each ``name: {"column", "edges", "labels"}``, add the label of the bin that contains the value.

    Bins include their upper edge, and the first bin also includes its lower edge. Out-of-range values map to null.
    """

    features: dict[str, dict]

    def formulas(self, df: DataFrame) -> dict[str, str]:
        def bin_expr(
            column: str, edges: Sequence[float], labels: Sequence[object]
        ) -> str:
            if len(labels) != len(edges) - 1 or any(
                low >= high for low, high in pairwise(edges)
            ):
                raise ValueError(
                    f"The bins of {column} need rising edges and one label per range."
                )
            ranges = (
                f"BETWEEN {sql.literal(low)} AND {sql.literal(high)}"
                for low, high in pairwise(edges)
            )
            return sql.case_when(
                [
                    (f"{numeric.number(column)} {r}", sql.literal(v))
                    for r, v in zip(ranges, labels)
                ]
            )

        return {
            name: bin_expr(**spec)
            for name, spec in self.features.items()
            if self.has_columns(df, [spec["column"]])
        }


@dataclass(eq=False)
class ScoreRanges(_Rules):
    """For each ``name: (formula, low, high)``, min-max scale the formula so that ``low`` is 0 and ``high`` is 100."""

    scores: dict[str, tuple[str, float | None, float | None]]

    def formulas(self, df: DataFrame) -> dict[str, str]:
        def scale_expr(formula: str, low: str, high: str) -> str:
            return (
                f"100 * try_divide(double({formula}) - {low}, double({high}) - {low})"
            )

        return {
            name: scale_expr(expr, *map(sql.literal, bounds))
            for name, (expr, *bounds) in self.scores.items()
        }


@dataclass(eq=False)
class CompositeScores(EstimatorStage):
    """Min-max scale each ``name: formula`` so that its training values range from 0 to 100.

    New rows may fall outside that range. A constant formula produces null.
    """

    features: dict[str, str]

    def _fit(self, dataset: DataFrame) -> ScoreRanges:
        formulas = self.computable(dataset, self.features)
        agg_exprs = {
            name: [f"min(double({formula}))", f"max(double({formula}))"]
            for name, formula in formulas.items()
        }
        bounds = summarise(nan_to_null(dataset), agg_exprs)
        return ScoreRanges(
            {name: (formula, *bounds[name]) for name, formula in formulas.items()}
        )
