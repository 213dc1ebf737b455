"""Training, tuning and validation of churn models. The test set is never used for fitting."""

from pyspark.sql import DataFrame, SparkSession
from holdfast.explain.importance import model_importance, rank_features
from holdfast.functions import sql
from holdfast.models import preparations
from holdfast.models.early_stopping import boost_with_early_stopping
from holdfast.models.families import (
    BoostedTrees,
    DecisionTree,
    Family,
    Logistic,
    RandomForest,
)
from holdfast.models.training import train
from holdfast.models.tuning import CrossValidation, Preparation, full_grid, sampled_grid
from holdfast.operators import curves
from holdfast.operators.cleaning import deduplicate, labelled
from holdfast.operators.metrics import apply_thresholds, as_scored
from holdfast.operators.splitting import part, split_rows
from holdfast.presets import SHOP, searches
from holdfast.presets.tables import FEATURE_COLUMNS, ROLES
from holdfast.queries import table
from holdfast.runtime import (
    checkpoint,
    scratch_folder,
    create_small_dataframe,
    run_concurrently,
)
from holdfast.sources.files import read_csv, write_csv

# Convergence tolerance for when coefficients or exact probabilities matter, not just the ranking.
TIGHT_TOLERANCE = 1e-9

_LOGISTIC_GRIDS = searches.EXHAUSTIVE_MODELS["logistic"]["grids"]


def _read_train_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(table(spark, data_dir, "shoppers"), ROLES.label)


def _read_test_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate(table(spark, data_dir, "holdout_shoppers"))


def _read_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "shoppers"), table(
        spark, data_dir, "holdout_shoppers"
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, build_recipe: Preparation, family: Family
) -> DataFrame:
    """Fit a model, save it with its preprocessing recipe and feature importances, and score the test set."""
    train_df = _read_train_customers(spark, data_dir)
    output_dir = scratch_folder(spark, "model")
    model = train(train_df, ROLES, build_recipe(train_df, ROLES), family)
    run_concurrently(
        spark,
        lambda: model.save(f"{output_dir}/model"),
        lambda: write_csv(
            rank_features(model_importance(spark, model.scorer)),
            f"{output_dir}/importance",
        ),
    )
    scored_df = model.transform(_read_test_customers(spark, data_dir)).select(
        *ROLES.columns, "probability"
    )
    return apply_thresholds(scored_df, {"prediction": SHOP.threshold})


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic regression with an L2 penalty and score the test set."""
    family = Logistic(tolerance=TIGHT_TOLERANCE)
    return _train_and_score(spark, data_dir, preparations.standardised, family).drop(
        "prediction"
    )


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced decision tree with max depth 7 and score the test set."""
    return _train_and_score(
        spark,
        data_dir,
        preparations.compact,
        DecisionTree(max_depth=7, min_leaf_rows=20),
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest of 100 trees and score the test set."""
    return _train_and_score(
        spark, data_dir, preparations.compact, RandomForest(trees=100, max_depth=6)
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 gradient-boosted trees (the production model family) and score the test set."""
    family = BoostedTrees(trees=100, max_depth=3, learning_rate=0.1, row_share=0.8)
    return _train_and_score(spark, data_dir, preparations.compact, family)


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with early stopping on validation ROC-AUC and score the test set at the best iteration."""
    labelled_df = _read_train_customers(spark, data_dir)
    split_df = checkpoint(
        split_rows(labelled_df, ROLES, {"validation": SHOP.validation_share})
    )
    family = BoostedTrees(trees=300, max_depth=3, learning_rate=0.3, balanced=False)
    recipe = preparations.compact(labelled_df, ROLES)
    result = boost_with_early_stopping(
        part(split_df, "train"),
        part(split_df, "validation"),
        ROLES,
        recipe,
        family,
        patience=50,
    )
    summary_exprs = {
        "best_round": str(result.best_round),
        "last_round": str(result.last_round),
        "validation_auc": f"double({sql.literal(result.validation_auc)})",
    }
    scored_df = result.model.transform(_read_test_customers(spark, data_dir))
    return scored_df.selectExpr(
        *ROLES.columns, "probability", *sql.aliased(summary_exprs)
    )


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ten logistic regression candidates, then refit, save and test the best model."""
    cv = CrossValidation(
        _read_train_customers(spark, data_dir), ROLES, preparations.standardised
    )
    search = cv.search(
        Logistic(), full_grid(_LOGISTIC_GRIDS["wide"]), train_scores=True
    )
    search.model.save(scratch_folder(spark, "model"))
    scored_df = as_scored(
        search.model.transform(_read_test_customers(spark, data_dir)), ROLES.label
    )
    test_auc = curves.evaluate_scores(scored_df).first().roc_auc
    rows = [
        (
            trial.settings["penalty"],
            trial.settings["c"],
            trial.mean,
            trial.std,
            trial.train_mean,
        )
        + ((True, test_auc) if trial is search.best else (False, None))
        for trial in search.trials
    ]
    trial_schema = "penalty string, c double, mean_auc double, std_auc double, mean_train_auc double"
    return create_small_dataframe(
        spark, rows, f"{trial_schema}, is_best boolean, holdout_auc double"
    )


def sampled_fine_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ten candidates sampled from the fine logistic grid, then refit and save the best model."""
    cv = CrossValidation(
        _read_train_customers(spark, data_dir), ROLES, preparations.standardised
    )
    search = cv.search(Logistic(), sampled_grid(_LOGISTIC_GRIDS["fine"], trials=10))
    search.model.save(scratch_folder(spark, "model"))
    rows = [
        (
            trial_number,
            trial.settings["c"],
            trial.settings["iteration_limit"],
            trial.mean,
            trial is search.best,
        )
        for trial_number, trial in enumerate(search.trials, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "trial_no int, c double, iteration_limit int, mean_auc double, is_best boolean",
    )
