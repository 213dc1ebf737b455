"""Stratified cross-validation and hyperparameter search.

Unlike MLlib's ``CrossValidator``, this fits preprocessing once per fold rather than once per candidate,
runs folds concurrently, and computes exact metrics for many candidates in a single job.
"""

import dataclasses
import itertools
import math
import random
import statistics
import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.functions.classification import CONFUSION_METRICS
from holdfast.models.bins import with_probabilities
from holdfast.models.blocks import as_matrix
from holdfast.models.families import Family
from holdfast.models.leaf_paths import to_list_array
from holdfast.models.roc_areas import roc_aucs
from holdfast.models.training import (
    Classifier,
    BinnedTreeModel,
    TrainingSet,
    VectorModel,
    assemble_features,
    fit_models,
    fit_tree_variants,
    materialise_training_rows,
)
from holdfast.operators import curves, metrics
from holdfast.operators.columns import ColumnRoles, aggregate, with_exprs
from holdfast.operators.splitting import DEFAULT_SEED, MAX_CLASSES, assign_folds
from holdfast.runtime import (
    CONCURRENT_JOBS,
    cached,
    collect_bounded,
    checkpoint,
    map_concurrently,
)
from holdfast.stages.recipe import FittedRecipe, Recipe

DEFAULT_FOLDS = 5
# Candidates are fitted and evaluated in batches of this size, after which their models are released.
CANDIDATES_PER_JOB = 10
METRICS = ("roc_auc", "average_precision", *CONFUSION_METRICS)

Grid = Mapping[str, Sequence]
Preparation = Callable[..., Recipe]


def full_grid(grid: Grid) -> list[dict]:
    """Return every combination of parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(grid, values, strict=True))
        for values in itertools.product(*grid.values())
    ]


def sampled_grid(grid: Grid, trials: int, seed: int = DEFAULT_SEED) -> list[dict]:
    """Sample ``trials`` parameter combinations without replacement, or all of them if there are fewer."""
    candidates = full_grid(grid)
    return random.Random(seed).sample(candidates, min(trials, len(candidates)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def score_table(
    model: VectorModel | BinnedTreeModel, features_df: DataFrame, **tags: object
) -> DataFrame:
    """Score the rows, returning ``id``, ``_fold``, ``y_true``, ``y_prob`` and a literal column for each tag."""
    tag_exprs = sql.aliased({name: sql.literal(value) for name, value in tags.items()})
    scored_df = model.score_vectors(features_df)
    return scored_df.selectExpr(
        *tag_exprs, "id", "_fold", "label AS y_true", "probability AS y_prob"
    )


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold. ``vectors`` holds all rows, preprocessed by a recipe fitted on the other folds."""

    number: int
    preparation: FittedRecipe
    vectors: DataFrame
    inputs: list[str]
    train_sizes: dict[int, int]

    @property
    def held_out(self) -> DataFrame:
        return self.vectors.filter(f"_fold = {self.number}")

    @cached_property
    def train(self) -> TrainingSet:
        return TrainingSet(
            self.vectors.filter(f"_fold != {self.number}"),
            self.inputs,
            self.train_sizes,
        )


@dataclass(frozen=True)
class Trial:
    """A candidate's parameters and metric statistics across folds (``None`` if the metric is undefined in every fold)."""

    settings: dict
    mean: float | None
    std: float | None
    train_mean: float | None


@dataclass(frozen=True)
class Search:
    """Search results: all trials, the best trial (the earliest on ties), and its model refitted on all rows."""

    trials: list[Trial]
    best: Trial
    model: Classifier


class CrossValidation:
    """Stratified folds of a labelled table, reusable across searches.

    ``recipe_factory(rows, roles, **params)`` returns the preprocessing recipe to fit for each fold.
    """

    def __init__(
        self,
        rows: DataFrame,
        roles: ColumnRoles,
        recipe_factory: Preparation,
        fold_count: int = DEFAULT_FOLDS,
        seed: int = DEFAULT_SEED,
    ):
        self.spark = rows.sparkSession
        self.roles = roles
        self.fold_count = fold_count
        self._preparation = recipe_factory
        self._rows = materialise_training_rows(
            assign_folds(rows, roles, {"_fold": fold_count}, seed), roles
        )
        counts_df = aggregate(self._rows, ["_fold", roles.label], {"size": "count(*)"})
        self._sizes = collect_bounded(
            counts_df,
            fold_count * MAX_CLASSES,
            f"classes in the folds of {roles.label}",
        )
        self._folds: dict[tuple, Fold] = {}
        self._locks: dict[tuple, threading.Lock] = {}

    def fold(self, fold_idx: int, **params: object) -> Fold:
        """Return the fold for these preprocessing parameters, cached on first use. Fold ``fold_count`` has no holdout."""
        key = fold_idx, *sorted(params.items())
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._folds:
                self._folds[key] = self._prepare(fold_idx, params)
        return self._folds[key]

    def _prepare(self, fold_idx: int, params: Mapping) -> Fold:
        train_df = self._rows.filter(f"_fold != {fold_idx}").drop("_fold")
        fitted_recipe = self._preparation(train_df, self.roles, **params).fit(train_df)
        sizes = Counter()
        for fold, label, size in self._sizes:
            if fold != fold_idx:
                sizes[label] += size
        return Fold(
            fold_idx,
            fitted_recipe,
            *assemble_features(
                fitted_recipe.transform(self._rows), self.roles, ["_fold"]
            ),
            sizes,
        )

    def fit_folds(
        self, family: Family
    ) -> list[tuple[Fold, VectorModel | BinnedTreeModel]]:
        """Return each fold paired with a model fitted on the other folds."""
        folds = map_concurrently(self.spark, self.fold, range(self.fold_count))
        return list(
            zip(folds, fit_models([fold.train for fold in folds], family), strict=True)
        )

    def search(
        self,
        family: Family,
        candidates: Sequence[dict],
        metric: str = "roc_auc",
        *,
        train_scores: bool = False,
    ) -> Search:
        """Cross-validate every candidate and refit the one with the highest mean ``metric``.

        Candidate parameters override matching fields of the family, and the rest go to the recipe factory.
        A failed fit aborts the search. ``train_scores`` also evaluates each model on its training rows.
        """
        if metric not in METRICS:
            raise ValueError(f"Unknown metric {metric!r}; choose from {METRICS}.")
        trials = []
        for batch in itertools.batched(candidates, CANDIDATES_PER_JOB):
            trials += self._trials(family, batch, metric, train_scores)
        best = max(
            trials, key=lambda trial: -math.inf if trial.mean is None else trial.mean
        )
        variant, recipe_params = _split_settings(family, best.settings)
        refit_fold = self.fold(self.fold_count, **recipe_params)
        recipe = self._preparation(
            self._rows.drop("_fold"), self.roles, **recipe_params
        )
        [model] = refit_fold.train.fit_all([variant])
        return Search(
            trials, best, Classifier(refit_fold.preparation, model, variant, recipe)
        )

    def _trials(
        self,
        family: Family,
        candidates: Sequence[dict],
        metric: str,
        train_scores: bool,
    ) -> list[Trial]:
        """Cross-validate candidates, grouped by their preprocessing parameters."""
        variant_groups: dict[tuple, dict[int, Family]] = defaultdict(dict)
        for i, params in enumerate(candidates):
            variant, recipe_params = _split_settings(family, params)
            variant_groups[tuple(recipe_params.items())][i] = variant

        def run_folds(recipe_key: tuple) -> DataFrame:
            folds = map_concurrently(
                self.spark,
                lambda i: self.fold(i, **dict(recipe_key)),
                range(self.fold_count),
            )
            return union_all(
                _score_folds(
                    folds, list(variant_groups[recipe_key].values()), train_scores
                )
            )

        scored_dfs = map_concurrently(
            self.spark,
            run_folds,
            variant_groups,
            math.ceil(CONCURRENT_JOBS / self.fold_count),
        )
        results = defaultdict(list)
        for indices, scored_df in zip(
            map(list, variant_groups.values()), scored_dfs, strict=True
        ):
            for (group_no, model_idx), value in self._measure(
                scored_df, len(indices), metric, train_scores
            ).items():
                results[indices[model_idx], group_no % 2].append(value)
        return [
            _build_trial(params, results[i, 1], results[i, 0])
            for i, params in enumerate(candidates)
        ]

    def _measure(
        self, scored_df: DataFrame, model_count: int, metric: str, train_scores: bool
    ) -> dict[tuple, float]:
        """Compute the metric per ``group_no`` and index in ``y_probs``, omitting undefined values."""
        if metric == "roc_auc":
            row_count = sum(size for *_, size in self._sizes) * (
                self.fold_count if train_scores else 1
            )
            return roc_aucs(
                scored_df, model_count, row_count, row_count // self.fold_count
            )
        group_cols = ["group_no", "place"]
        exploded_df = scored_df.selectExpr(
            "group_no", "y_true", "posexplode_outer(y_probs) AS (place, y_prob)"
        )
        if metric in CONFUSION_METRICS:
            metrics_df = metrics.threshold_metrics(
                exploded_df, [metrics.DEFAULT_THRESHOLD], group_cols
            )
        else:
            metrics_df = curves.evaluate_scores(exploded_df, group_cols)
        results = (
            metrics_df.filter(f"{metric} IS NOT NULL")
            .select(*group_cols, metric)
            .collect()
        )
        return {(group_no, model_idx): value for group_no, model_idx, value in results}


def _score_folds(
    folds: Sequence[Fold], variants: Sequence[Family], train_scores: bool
) -> list[DataFrame]:
    """Return the variants' ``y_probs`` as one DataFrame per fold. Binned tree models train on all folds together."""
    if not all(fold.train.can_grow(variants) for fold in folds):
        return map_concurrently(
            folds[0].vectors.sparkSession,
            lambda f: _fit_and_score_fold(f, variants, train_scores),
            folds,
        )
    scored_dfs = []
    for fold, models in zip(
        folds, fit_tree_variants([fold.train for fold in folds], variants), strict=True
    ):
        df, output_exprs = _scoring_inputs(fold, train_scores)
        scored_dfs.append(
            with_probabilities(df, [model.ensemble for model in models]).selectExpr(
                *output_exprs
            )
        )
    return scored_dfs


def _scoring_inputs(
    fold: Fold, train_scores: bool
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the rows to score and the output expressions. ``group_no`` is twice the fold number, plus 1 if held out."""
    output_exprs = (
        f"{2 * fold.number} + int(_fold = {fold.number}) AS group_no",
        "id",
        "label AS y_true",
        "y_probs",
    )
    return fold.vectors if train_scores else fold.held_out, output_exprs


def _fit_and_score_fold(
    fold: Fold, variants: Sequence[Family], train_scores: bool
) -> DataFrame:
    """Fit the variants for a single fold and return each row's ``y_probs``."""
    df, output_exprs = _scoring_inputs(fold, train_scores)
    if fold.train.shares_passes(variants):
        return _score_linear_models(df, fold.train.fit_all(variants)).selectExpr(
            *output_exprs
        )
    # Cache the fold's vectors only while its candidates run, and checkpoint just the narrow score table.
    with cached(fold.vectors):
        df = with_exprs(df, {"y_probs": "CAST(array() AS ARRAY<DOUBLE>)"})
        for model in fold.train.fit_all(variants):
            append_exprs = {"y_probs": "concat(y_probs, array(probability))"}
            df = with_exprs(model.score_vectors(df), append_exprs, drop=["probability"])
        return checkpoint(df.selectExpr(*output_exprs))


def _score_linear_models(
    features_df: DataFrame, models: Sequence[VectorModel]
) -> DataFrame:
    """Add the predicted probabilities of several logistic regression models as ``y_probs``."""
    coefficients = np.array([fitted.model.coefficients.toArray() for fitted in models])
    intercepts = np.array([[fitted.model.intercept] for fitted in models])

    def predict_probabilities(features: pa.Array) -> pa.Array:
        # Unlike a matrix product, einsum rounds every row the same way, so identical rows get identical scores.
        margins = np.einsum("mi,ri->mr", coefficients, as_matrix(features)) + intercepts
        return to_list_array(1 / (1 + np.exp(-margins)))

    return features_df.withColumn(
        "y_probs", F.arrow_udf(predict_probabilities, "array<double>")("features")
    )


def _split_settings(family: Family, params: Mapping) -> tuple[Family, dict]:
    """Return a copy of the family with matching parameters applied, and the remaining parameters."""
    overrides = {name: value for name, value in params.items() if name in vars(family)}
    return dataclasses.replace(family, **overrides), {
        name: value for name, value in params.items() if name not in overrides
    }


def _build_trial(
    params: dict, val_metrics: Sequence[float], train_metrics: Sequence[float]
) -> Trial:
    mean, std = (
        (statistics.fmean(val_metrics), statistics.pstdev(val_metrics))
        if val_metrics
        else (None, None)
    )
    return Trial(
        params, mean, std, statistics.fmean(train_metrics) if train_metrics else None
    )
