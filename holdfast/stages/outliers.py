"""Outlier clipping and removal."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.operators.columns import with_exprs
from holdfast.operators.quantiles import collect_column_quantiles
from holdfast.runtime import create_small_dataframe
from holdfast.stages.base import EstimatorStage, TransformerStage, count_changed_cells

ACTIONS = ("cap", "clip", "remove", "none")


@dataclass(frozen=True)
class OutlierRule:
    """A rule for handling a column's values outside ``lower..upper``. ``cap`` and ``clip`` are aliases.

    An unset bound defaults to the column's exact quantile. For capping, both bounds use quantiles if
    either is unset. For removal, each bound is resolved independently.
    """

    action: str = "cap"
    lower: float | None = None
    upper: float | None = None
    lower_q: float = 0.01
    upper_q: float = 0.99

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(
                f"Unknown outlier action {self.action!r}; choose from {ACTIONS}."
            )

    @property
    def needs_quantiles(self) -> bool:
        return self.lower is None or self.upper is None

    def bounds(
        self, quantiles: dict[float, float | None]
    ) -> tuple[float | None, float | None]:
        quantile_bounds = quantiles.get(self.lower_q), quantiles.get(self.upper_q)
        if self.needs_quantiles and self.action != "remove":
            return quantile_bounds
        lower = quantile_bounds[0] if self.lower is None else float(self.lower)
        return lower, quantile_bounds[1] if self.upper is None else float(self.upper)


@dataclass(eq=False)
class OutlierBounds(TransformerStage):
    """Drop rows where any ``kept`` column is null or out of bounds, and clip the ``clipped`` columns."""

    clipped: dict[str, tuple[float | None, float | None]]
    kept: dict[str, tuple[float | None, float | None]]

    @property
    def drops_rows(self) -> bool:
        return bool(self.kept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_exprs(
            dataset.filter(" AND ".join(["true", *self._filters()])), self._clips()
        )

    def repaired_cells(self, df: DataFrame) -> str:
        return count_changed_cells(
            self._clips(), {column: numeric.number(column) for column in self.clipped}
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return each column's bounds, with row counts before and after each filter is applied in order."""
        filters = self._filters()
        count_exprs = [
            f"count_if({' AND '.join(['true', *filters[:num_applied]])})"
            for num_applied in range(len(filters) + 1)
        ]
        [counts] = df.selectExpr(*count_exprs).collect()
        rows = [
            (c, "remove", *bounds, counts[i], counts[i + 1])
            for i, (c, bounds) in enumerate(self.kept.items())
        ]
        rows += [
            (c, "cap", *bounds, counts[-1], counts[-1])
            for c, bounds in self.clipped.items()
        ]
        schema = "feature string, action string, lower double, upper double, rows_before bigint, rows_after bigint"
        return create_small_dataframe(df.sparkSession, rows, schema)

    def _clips(self) -> dict[str, str]:
        return {
            column: numeric.clip(numeric.number(column), *bounds)
            for column, bounds in self.clipped.items()
        }

    def _filters(self) -> list[str]:
        return [
            f"{numeric.number(column)} BETWEEN {sql.literal(float('-inf') if lower is None else lower)} "
            f"AND {sql.literal(float('inf') if upper is None else upper)}"
            for column, (lower, upper) in self.kept.items()
        ]


@dataclass(eq=False)
class Outliers(EstimatorStage):
    """Fit bounds from ``column: OutlierRule fields`` entries. Quantiles exclude rows removed by earlier rules."""

    rules: dict[str, dict]

    def _fit(self, dataset: DataFrame) -> OutlierBounds:
        model = OutlierBounds({}, {})
        for batch in self._batches(dataset):
            quantile_rules = {
                column: rule for column, rule in batch.items() if rule.needs_quantiles
            }
            probabilities = sorted(
                {
                    p
                    for rule in quantile_rules.values()
                    for p in (rule.lower_q, rule.upper_q)
                }
            )
            quantiles = collect_column_quantiles(
                model.transform(dataset), list(quantile_rules), probabilities
            )
            for column, rule in batch.items():
                bounds_by_column = (
                    model.kept if rule.action == "remove" else model.clipped
                )
                bounds_by_column[column] = rule.bounds(
                    dict(zip(probabilities, quantiles.get(column, [])))
                )
        return model

    def _batches(self, dataset: DataFrame) -> list[dict[str, OutlierRule]]:
        """Batch consecutive rules with the same input rows to share one quantile job. A removal ends a batch."""
        batches: list[dict[str, OutlierRule]] = [{}]
        for column in self.present(dataset, self.rules):
            rule = OutlierRule(**self.rules[column])
            if rule.action != "none":
                batches[-1][column] = rule
            if rule.action == "remove":
                batches.append({})
        return [batch for batch in batches if batch]
