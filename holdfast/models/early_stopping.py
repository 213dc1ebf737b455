"""Gradient boosting with early stopping on validation ROC-AUC."""

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.models import boosting
from holdfast.models.bins import Branch
from holdfast.models.conversion import open_model
from holdfast.models.families import BoostedTrees
from holdfast.models.roc_areas import roc_aucs
from holdfast.models.training import (
    Classifier,
    TrainingSet,
    VectorModel,
    as_vectors,
    materialise_training_rows,
    build_training_set,
)
from holdfast.models.trees import Node, TreeEnsemble
from holdfast.operators.columns import ColumnRoles, with_exprs
from holdfast.operators.splitting import balanced_weight
from holdfast.runtime import checkpoint, map_concurrently, spread
from holdfast.stages.recipe import Recipe

ROUNDS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The model truncated to ``best_round`` trees, and the round at which training stopped."""

    model: Classifier
    best_round: int
    last_round: int
    validation_auc: float | None


def best_round(aucs: Sequence[float | None], patience: int) -> int:
    """Return the earliest best-scoring round (1-based), stopping after ``patience`` rounds without improvement."""
    best_index = 0
    for index, auc in enumerate(aucs):
        if index > best_index + patience:
            break
        if (auc or 0) > (aucs[best_index] or 0):
            best_index = index
    return best_index + 1


def staged_roc_auc(
    model: TreeEnsemble, df: DataFrame, label: str, skip: int = 0
) -> list[float | None]:
    """Compute the exact ROC-AUC after each tree except the first ``skip``, evaluating all stages together."""
    keyed_rows = with_exprs(df, {"_row": f"xxhash64({model.inputs()})"})
    scored = model.with_staged_margins(keyed_rows, skip).selectExpr(
        "0 AS group_no",
        "_row AS id",
        f"{sql.name(label)} AS y_true",
        f"transform(margins, margin -> {numeric.sigmoid('margin')}) AS y_probs",
    )
    stage_count = len(model.trees) - skip
    row_count = df.count()
    aucs = roc_aucs(scored, stage_count, row_count, row_count)
    return [aucs.get((0, stage)) for stage in range(stage_count)]


def boost_with_early_stopping(
    train: DataFrame,
    validation: DataFrame,
    roles: ColumnRoles,
    recipe: Recipe,
    family: BoostedTrees,
    patience: int = 50,
) -> EarlyStoppingResult:
    """Train for at most ``family.trees`` rounds, stopping after ``patience`` rounds without improvement.

    Trees are fitted sequentially without refitting, and evaluated in batches at the earliest possible stopping round.
    """
    if family.feature_share != 1:
        raise ValueError(
            "Boosting round by round cannot sample features; leave feature_share at 1."
        )
    spark = train.sparkSession
    train = materialise_training_rows(train, roles)
    preprocessor = recipe.fit(train)
    validation = spread(checkpoint(preprocessor.transform(validation)))
    data = build_training_set(preprocessor.transform(train), roles)
    step_size = float(family.learning_rate)
    if (
        family.row_share == 1
        and data.is_worth_packing
        and boosting.can_bin(family, len(data.inputs))
    ):
        weights = data.class_weights(family)
        step_sizes = [step_size] * family.trees
        rounds = boosting.boost(
            data.vectors,
            data.sizes,
            weights,
            family,
            step_sizes,
            boosting.log_odds_residuals,
        )
    else:
        rounds = boosting_rounds(data, family)

    def convert_tree(tree: Branch | VectorModel) -> Node:
        is_binned = isinstance(tree, Branch)
        return (
            _to_named_tree(tree, data.inputs, step_size)
            if is_binned
            else open_model(spark, tree, step_size).trees[0]
        )

    trees, aucs, best = [], [], 1
    with closing(rounds):
        while (rounds_to_fit := min(family.trees, best + patience) - len(trees)) > 0:
            trees += map_concurrently(
                spark, convert_tree, itertools.islice(rounds, rounds_to_fit)
            )
            aucs += staged_roc_auc(
                TreeEnsemble(trees), validation, roles.label, skip=len(aucs)
            )
            best = best_round(aucs, patience)
    return EarlyStoppingResult(
        Classifier(preprocessor, TreeEnsemble(trees[:best])),
        best,
        len(trees),
        aucs[best - 1],
    )


def _to_named_tree(
    node: Branch, feature_names: Sequence[str], step_size: float
) -> Node:
    """Convert a binned tree to use feature names, scaling its leaf values by ``step_size`` to give log-odds."""
    if not node.children:
        return Node(node.weight, step_size * node.mean)
    return Node(
        node.weight,
        feature=feature_names[node.feature],
        threshold=math.nextafter(node.threshold, math.inf),
        missing_left=node.threshold >= 0,
        gain=node.gain * node.weight,
        left=_to_named_tree(node.children[0], feature_names, step_size),
        right=_to_named_tree(node.children[1], feature_names, step_size),
    )


def boosting_rounds(data: TrainingSet, family: BoostedTrees) -> Iterator[VectorModel]:
    """Yield regression trees indefinitely, fitting each to the logistic residuals of the preceding trees."""
    weight = balanced_weight("label", data.sizes) if family.balanced else "1D"
    df = as_vectors(data.vectors).selectExpr(
        "id", "label", "features", f"{weight} AS weight", "0D AS margin"
    )
    tree_params = {
        "maxDepth": family.max_depth,
        "minInstancesPerNode": family.min_leaf_rows,
        "seed": family.seed,
    }
    regressor = DecisionTreeRegressor(
        labelCol="residual", weightCol="weight", **tree_params
    )
    # The second derivative of the logistic loss is at most 1/4, so scaling the residual by 4 never overshoots.
    residual = f"4 * (label - {numeric.sigmoid('margin')}) AS residual"
    for iteration in itertools.count():
        df = df if iteration % ROUNDS_PER_CHECKPOINT else checkpoint(df)
        sampled = df.filter(
            f"pmod(xxhash64({family.seed}, {iteration}, id), 1000000) < {family.row_share} * 1000000"
        )
        tree = regressor.fit(sampled.selectExpr("features", "weight", residual))
        yield VectorModel(data.inputs, tree)
        margin = f"margin + {sql.literal(float(family.learning_rate))} * prediction"
        df = with_exprs(tree.transform(df), {"margin": margin}, drop=["prediction"])
