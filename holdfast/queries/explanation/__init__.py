"""Global and per-customer explanations of the saved models."""

from pyspark.sql import DataFrame, SparkSession
from holdfast.explain.importance import (
    rank_features,
    split_gain_importance,
    coefficient_importance,
)
from holdfast.models.trees import TreeEnsemble
from holdfast.operators.cleaning import deduplicate, labelled
from holdfast.plans.scoring import get_flagged_customers
from holdfast.presets import SHOP
from holdfast.presets.tables import FEATURE_COLUMNS, ROLES
from holdfast.queries import table, table_path
from holdfast.runtime import checkpoint, scratch_folder
from holdfast.sources.files import write_csv
from holdfast.sources.saved_models import load_linear, load_trees


def _load_tree_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return load_trees(spark, table_path(data_dir, "tree_nodes"))


def _read_test_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate(table(spark, data_dir, "holdout_shoppers"))


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by split gain for the saved tree model and by absolute coefficient for the linear model."""
    tree_importance_df = rank_features(
        split_gain_importance(table(spark, data_dir, "tree_nodes"), FEATURE_COLUMNS)
    )
    linear_importance_df = rank_features(
        coefficient_importance(table(spark, data_dir, "linear_terms"))
    )
    importance_df = checkpoint(
        tree_importance_df.selectExpr("'trees' AS model", "*").union(
            linear_importance_df.selectExpr("'linear'", "*")
        )
    )
    write_csv(importance_df, scratch_folder(spark, "importance"))
    return importance_df
