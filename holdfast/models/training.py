"""Classifier training and scoring.

A labelled table has an id, a label and features, with one row per id. Every model in this package is a
transformer that adds a ``probability`` column to its input.
"""

import itertools
import math
import threading
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.functions import numeric, sql
from holdfast.models import blocks, boosting, forests, mllib_models, newton
from holdfast.models.bins import BinnedTable, Ensemble, with_probabilities
from holdfast.models.families import BoostedTrees, Family
from holdfast.operators.columns import (
    ColumnRoles,
    numeric_columns,
    require_columns,
    with_expensive_expr,
    with_exprs,
)
from holdfast.operators.splitting import balanced_weight, count_by_class
from holdfast.runtime import (
    CONCURRENT_JOBS,
    cached,
    checkpoint,
    map_concurrently,
    get_checkpoint_dir,
    run_concurrently,
)
from holdfast.stages.base import TransformerStage
from holdfast.stages.recipe import FittedRecipe, Recipe

# Training makes hundreds of passes over the data, so partitions should be neither tiny nor too large to cache.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000
# Partitions exceed the minimum size only once there are this many.
TARGET_TASKS = 16

# Each running fit caches its own representation of the data, so nested searches share one concurrency limit.
_FIT_SEMAPHORE = threading.BoundedSemaphore(CONCURRENT_JOBS)
# Above this many values, two concurrent fits saturate the cores, and more would evict each other's cached data.
LARGE_FIT_VALUES = 250_000_000
_LARGE_FIT_SEMAPHORE = threading.BoundedSemaphore(2)
# Training sets are batched to share data passes, up to this many binned values (about one byte each).
BINNED_VALUES_PER_BATCH = 1_000_000_000


@dataclass(eq=False)
class VectorModel(TransformerStage):
    """An MLlib classifier over the numeric columns named in ``inputs``, treating nulls as 0.

    ``iterations`` is the solver's iteration count, if it reports one.
    """

    inputs: list[str]
    model: Transformer
    iterations: int | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score_vectors(with_features(dataset, self.inputs)).drop("features")

    def score_vectors(self, features_df: DataFrame) -> DataFrame:
        """Add ``probability`` to a DataFrame that already has an assembled ``features`` column."""
        scored_df = self.model.transform(as_vectors(features_df)).withColumn(
            "probability", vector_to_array("probability")
        )
        # A tree trained only on class 0 returns a single-element probability vector.
        return with_expensive_expr(
            scored_df, "probability", "coalesce(get(probability, 1), 0D)"
        )

    def as_step(self, spark: SparkSession) -> "VectorModel":
        """Return this model, which unlike a ``BinnedTreeModel`` can be saved without conversion."""
        return self


@dataclass(frozen=True)
class BinnedTreeModel:
    """A tree ensemble trained on binned data. Most are only evaluated, which needs no conversion to an MLlib model."""

    inputs: list[str]
    ensemble: Ensemble
    family: Family

    def score_vectors(self, features_df: DataFrame) -> DataFrame:
        """Add ``probability`` to a DataFrame that already has an assembled ``features`` column."""
        scored_df = with_probabilities(features_df, [self.ensemble])
        return with_expensive_expr(scored_df, "probability", "y_probs[0]").drop(
            "y_probs"
        )

    def as_step(self, spark: SparkSession) -> VectorModel:
        """Convert to a ``VectorModel`` that scores named columns and can be saved."""
        model = mllib_models.tree_model(
            spark, self.ensemble, len(self.inputs), self.family
        )
        return VectorModel(
            self.inputs, model.setRawPredictionCol("").setPredictionCol("")
        )


@dataclass(eq=False)
class Classifier(TransformerStage):
    """A model bundled with its fitted preprocessing. Scores raw rows and preserves the input columns.

    The ``family`` and ``recipe`` used for training are also saved, so that a review can refit the model.
    """

    preparation: FittedRecipe
    scorer: TransformerStage
    family: Family | None = None
    recipe: Recipe | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw_cols = {
            f"_raw{i}": sql.name(column) for i, column in enumerate(dataset.columns)
        }
        scored_df = self.scorer.transform(
            self.preparation.transform(with_exprs(dataset, raw_cols))
        )
        return scored_df.selectExpr(
            *(f"{alias} AS {column}" for alias, column in raw_cols.items()),
            "probability",
        )


@dataclass(frozen=True)
class TrainingSet:
    """A DataFrame of ``label`` and ``features``, with the input column names and the row count of each class."""

    vectors: DataFrame
    inputs: list[str]
    sizes: dict[int, int]
    _binned: dict[tuple, BinnedTable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _binning: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @property
    def is_worth_packing(self) -> bool:
        """Whether the classes are exactly 0 and 1 and there are enough rows to benefit from packing into ``blocks``."""
        return (
            set(self.sizes) == {0, 1}
            and sum(self.sizes.values()) > blocks.SMALL_TABLE_ROWS
        )

    @property
    def _turn(self) -> threading.BoundedSemaphore:
        return (
            _LARGE_FIT_SEMAPHORE
            if sum(self.sizes.values()) * len(self.inputs) > LARGE_FIT_VALUES
            else _FIT_SEMAPHORE
        )

    def class_weights(self, family: Family) -> dict[int, float]:
        """Return the sample weight for each class."""
        mean_class_size = sum(self.sizes.values()) / len(self.sizes)
        return {
            label: mean_class_size / size if family.balanced else 1.0
            for label, size in self.sizes.items()
        }

    def fit(self, family: Family) -> VectorModel:
        """Fit one model."""
        if not self.sizes:
            raise ValueError("There are no labelled rows to train on.")
        if self.can_boost(family):
            [[tree_model]] = fit_tree_variants([self], [family])
            return tree_model.as_step(self.vectors.sparkSession)
        spark = self.vectors.sparkSession
        # MLlib truncates the growing lineage during boosting only if a checkpoint directory is set.
        get_checkpoint_dir(spark)
        weight = balanced_weight("label", self.sizes) if family.balanced else "1D"
        estimator = family.estimator(sum(self.sizes.values()))
        with self._turn:
            model = estimator.fit(
                as_vectors(self.vectors).selectExpr(
                    "label", "features", f"{weight} AS weight"
                )
            )
        iterations = None
        if isinstance(model, HasTrainingSummary):
            iterations = model.summary.totalIterations
            # Clear the summary: it references the session and would be serialised with every scoring task.
            # In Spark 4.1 that serialisation fails once anything in the session has used an ``Observation``.
            model._java_obj.setSummary(spark._jvm.scala.Option.empty())
        return VectorModel(
            self.inputs, model.setRawPredictionCol("").setPredictionCol(""), iterations
        )

    def can_boost(self, family: Family) -> bool:
        """Return whether the family can be trained by boosting on binned data."""
        return (
            type(family) is BoostedTrees
            and self.is_worth_packing
            and boosting.can_bin(family, len(self.inputs))
        )

    def can_grow(self, variants: Sequence[Family]) -> bool:
        """Return whether ``fit_tree_variants`` supports all of these variants."""
        feature_count = len(self.inputs)
        return self.is_worth_packing and all(
            self.can_boost(v) or forests.can_bin(v, feature_count) for v in variants
        )

    def binned(self, family: Family) -> BinnedTable:
        """Return the data with its split points, computed once per combination of class weighting and seed."""
        key = family.balanced, family.seed
        with self._binning:
            if key not in self._binned:
                self._binned[key] = BinnedTable.of(
                    self.vectors, self.sizes, self.class_weights(family), family.seed
                )
        return self._binned[key]

    def shares_passes(self, variants: Sequence[Family]) -> bool:
        """Return whether these are logistic regression variants for which ``fit_all`` reads the data only once."""
        return self.is_worth_packing and newton.can_solve(variants, len(self.inputs))

    def fit_all(self, variants: Sequence[Family]) -> list[VectorModel]:
        """Fit one model per variant, sharing data passes where possible and otherwise fitting concurrently."""
        if self.can_grow(variants):
            return [
                model.as_step(self.vectors.sparkSession)
                for model in fit_tree_variants([self], variants)[0]
            ]
        if self.shares_passes(variants):
            row_count = sum(self.sizes.values())
            with self._turn:
                solutions = newton.solve(
                    self.vectors, row_count, self.class_weights(variants[0]), variants
                )
            models = map(
                mllib_models.logistic_model,
                solutions,
                (v.estimator(row_count) for v in variants),
            )
            return [
                VectorModel(
                    self.inputs,
                    model.setRawPredictionCol("").setPredictionCol(""),
                    solution.iterations,
                )
                for model, solution in zip(models, solutions, strict=True)
            ]
        variant_groups = defaultdict(list)
        models_by_variant = {}
        for variant in variants:
            variant_groups[variant.without_limit()].append(variant)
        groups = list(variant_groups.values())
        for group, models in zip(
            groups,
            map_concurrently(self.vectors.sparkSession, self.fit_limits, groups),
            strict=True,
        ):
            models_by_variant.update(zip(group, models, strict=True))
        return [models_by_variant[variant] for variant in variants]

    def fit_limits(self, variants: Sequence[Family]) -> list[VectorModel]:
        """Fit variants that differ at most in iteration limit, reusing a converged model where the limit allows."""
        models, converged = [], None
        for variant in variants:
            limit = getattr(variant, "iteration_limit", math.inf)
            models.append(
                converged
                if converged and (converged.iterations or 0) < limit
                else self.fit(variant)
            )
            if (models[-1].iterations or 0) < limit:
                converged = models[-1]
        return models


def fit_tree_variants(
    datasets: Sequence[TrainingSet], variants: Sequence[Family]
) -> list[list[BinnedTreeModel]]:
    """Fit every tree variant on each training set. Variants that sample the same rows share passes over the bins."""
    spark = datasets[0].vectors.sparkSession
    variant_groups = defaultdict(list)
    fitted = {}
    for variant in dict.fromkeys(variants):
        variant_groups[
            type(variant),
            variant.balanced,
            variant.seed,
            getattr(variant, "row_share", 1),
        ].append(variant)
    max_value_count = max(
        sum(dataset.sizes.values()) * len(dataset.inputs) for dataset in datasets
    )
    batches = itertools.batched(
        range(len(datasets)), max(BINNED_VALUES_PER_BATCH // max_value_count, 1)
    )
    for indices, group in itertools.product(batches, variant_groups.values()):
        tables = run_concurrently(
            spark, *(partial(datasets[i].binned, group[0]) for i in indices)
        )
        with datasets[indices[0]]._turn:
            ensembles = (boosting if type(group[0]) is BoostedTrees else forests).grow(
                tables, group
            )
        fitted.update(
            zip(
                itertools.product(indices, group),
                itertools.chain(*ensembles),
                strict=True,
            )
        )
    return [
        [BinnedTreeModel(dataset.inputs, fitted[i, v], v) for v in variants]
        for i, dataset in enumerate(datasets)
    ]


def fit_models(
    datasets: Sequence[TrainingSet], family: Family
) -> list[VectorModel | BinnedTreeModel]:
    """Fit one model per training set, sharing data passes where possible and otherwise fitting concurrently."""
    if all(dataset.can_boost(family) for dataset in datasets):
        return [model for [model] in fit_tree_variants(datasets, [family])]
    return map_concurrently(
        datasets[0].vectors.sparkSession, lambda dataset: dataset.fit(family), datasets
    )


def input_array(input_cols: Sequence[str]) -> str:
    """Return the SQL expression for the input columns as an array of doubles, treating nulls as 0."""
    return sql.without_whole_stage_codegen(
        sql.array(f"coalesce({numeric.number(column)}, 0D)" for column in input_cols)
    )


def with_features(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Assemble the input columns into a ``features`` array column."""
    return df.withColumn("features", F.expr(input_array(input_cols)))


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert ``features`` to MLlib vectors if it is an array column."""
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    return df.withColumn("features", array_to_vector("features")) if is_array else df


def materialise_training_rows(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Checkpoint labelled rows partitioned and sorted by id, so seeded fits are reproducible across runs and clusters."""
    with cached(require_columns(df, roles.columns)) as df:
        row_count = df.count()
        if row_count == 0:
            raise ValueError("There are no labelled rows to train on.")
        partition_count = math.ceil(
            max(
                min(row_count / MIN_ROWS_PER_TASK, TARGET_TASKS),
                row_count / MAX_ROWS_PER_TASK,
            )
        )
        return checkpoint(
            df.repartition(partition_count, sql.name(roles.id)).sortWithinPartitions(
                sql.name(roles.id)
            )
        )


def assemble_features(
    df: DataFrame, roles: ColumnRoles, passthrough_cols: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Select ``id``, ``label``, ``passthrough_cols`` and the other numeric columns as ``features``; also return their names."""
    input_cols = numeric_columns(df, [*roles.columns, *passthrough_cols])
    features_df = with_exprs(
        with_features(df, input_cols),
        {"id": sql.name(roles.id), "label": sql.name(roles.label)},
    )
    return features_df.select("id", "label", *passthrough_cols, "features"), input_cols


def build_training_set(prepared_df: DataFrame, roles: ColumnRoles) -> TrainingSet:
    """Build a training set from all rows of a preprocessed DataFrame."""
    features_df, input_cols = assemble_features(prepared_df, roles)
    return TrainingSet(features_df, input_cols, count_by_class(features_df, "label"))


def train(
    df: DataFrame, roles: ColumnRoles, recipe: Recipe, family: Family
) -> Classifier:
    """Fit the preprocessing recipe and then the model on the same labelled rows."""
    df = materialise_training_rows(df, roles)
    fitted_recipe = recipe.fit(df)
    return Classifier(
        fitted_recipe,
        build_training_set(fitted_recipe.transform(df), roles).fit(family),
        family,
        recipe,
    )
