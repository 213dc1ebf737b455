"""Recipes: pipelines of named stages that are fitted and applied in order, and can be built from config."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from holdfast.functions import sql
from holdfast.operators.columns import (
    nan_to_null,
    summarise,
    validate_table,
    with_exprs,
)
from holdfast.runtime import checkpoint, create_small_dataframe
from holdfast.stages.arithmetic import Arithmetic, Interactions, Polynomial, Powers
from holdfast.stages.base import EstimatorStage, Stage, TransformerStage
from holdfast.stages.encoding import TargetEncoder, OneHot
from holdfast.stages.filters import (
    CorrelationFilter,
    DropColumns,
    FilterRows,
    SparseFilter,
    VarianceFilter,
)
from holdfast.stages.groups import GroupStatistics
from holdfast.stages.imputation import Impute, ZeroFill
from holdfast.stages.outliers import Outliers
from holdfast.stages.ranks import PercentileRanks
from holdfast.stages.rules import Bins, CompositeScores, Flags, Segments
from holdfast.stages.scaling import RobustScale, StandardScale, ZScores

STAGE_KINDS: dict[str, type[Stage]] = {
    "drop_columns": DropColumns,
    "drop_sparse": SparseFilter,
    "filter_rows": FilterRows,
    "impute": Impute,
    "outliers": Outliers,
    "arithmetic": Arithmetic,
    "group_statistics": GroupStatistics,
    "interactions": Interactions,
    "segments": Segments,
    "scores": CompositeScores,
    "flags": Flags,
    "bins": Bins,
    "powers": Powers,
    "polynomial": Polynomial,
    "percentile_ranks": PercentileRanks,
    "zscores": ZScores,
    "zero_fill": ZeroFill,
    "encode": OneHot,
    "level_rates": TargetEncoder,
    "scale": StandardScale,
    "robust_scale": RobustScale,
    "variance_filter": VarianceFilter,
    "correlation_filter": CorrelationFilter,
}


@dataclass(eq=False)
class FittedRecipe(TransformerStage):
    """A fitted recipe's transformers, keyed by name and applied in order."""

    steps: dict[str, TransformerStage]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for step in self.steps.values():
            dataset = step.transform(dataset)
        return dataset

    @property
    def drops_rows(self) -> bool:
        return any(step.drops_rows for step in self.steps.values())

    def audit(self, df: DataFrame) -> DataFrame:
        """Count the rows, columns, null cells and repaired cells of ``df`` after validation and after each step.

        Counts are tracked in per-row counter columns, so a single pass covers all steps up to one that drops rows.
        """
        df = nan_to_null(validate_table(df))
        column_counts, totals, pending_aggs, counter_columns = [], {}, {}, []
        for i, step in enumerate([*self.steps.values(), None]):
            fields = [field for field in df.schema if field.name not in counter_columns]
            column_counts.append(len(fields))
            null_count = sql.count_true(
                f"{sql.name(field.name)} IS NULL" for field in fields if field.nullable
            )
            counter_exprs = {
                f"_nulls{i}": null_count,
                f"_repairs{i}": step.repaired_cells(df) if step else "0",
            }
            df, counter_columns = with_exprs(df, counter_exprs), [
                *counter_columns,
                *counter_exprs,
            ]
            pending_aggs[i] = [
                "count(*)",
                *(f"coalesce(sum({counter}), 0)" for counter in counter_exprs),
            ]
            if step is None or step.drops_rows:
                totals = totals | summarise(df, pending_aggs)
                pending_aggs = {}
            df = step.transform(df) if step else df

        rows, repaired_cells = [], 0
        for i, name in enumerate(["validate", *self.steps]):
            row_count, null_cells, next_repaired_cells = totals[i]
            rows.append(
                (i + 1, name, row_count, column_counts[i], null_cells, repaired_cells)
            )
            repaired_cells = next_repaired_cells
        schema = "step_no int, step_name string, row_count bigint, column_count int, null_cells bigint"
        return create_small_dataframe(
            df.sparkSession, rows, f"{schema}, repaired_cells bigint"
        )


@dataclass(eq=False)
class Recipe(EstimatorStage):
    """A pipeline of named stages, each fitted on the output of the preceding stages.

    Recipes can be nested. A nested recipe makes several passes, so its input is checkpointed to avoid recomputation.
    """

    stages: dict[str, Stage]

    @classmethod
    def from_config(
        cls, config: Mapping[str, Mapping], strict: bool = False
    ) -> "Recipe":
        """Build a recipe from an ordered ``name: settings`` mapping. An unknown kind or setting raises an error.

        A stage's ``kind`` setting (see ``STAGE_KINDS``) defaults to its name. Stages with ``enabled: false``
        are skipped.
        """
        stages = {}
        for name, stage_config in config.items():
            settings = {"strict": strict, **stage_config}
            kind = settings.pop("kind", name)
            if kind not in STAGE_KINDS:
                raise ValueError(
                    f"Unknown stage {kind!r}; choose from {list(STAGE_KINDS)}."
                )
            if settings.pop("enabled", True):
                stages[name] = STAGE_KINDS[kind](**settings)
        return cls(stages)

    def _fit(self, dataset: DataFrame) -> FittedRecipe:
        steps: dict[str, TransformerStage] = {}
        for name, stage in self.stages.items():
            if steps:
                dataset = list(steps.values())[-1].transform(dataset)
                dataset = checkpoint(dataset) if isinstance(stage, Recipe) else dataset
            steps[name] = stage.fit(dataset) if isinstance(stage, Estimator) else stage
        return FittedRecipe(steps)
