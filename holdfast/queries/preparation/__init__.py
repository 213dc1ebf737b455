"""Cleaning, imputation, encoding and scaling queries for the customer tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.preparations import default_recipe
from holdfast.operators import cleaning
from holdfast.presets import SHOP
from holdfast.presets.tables import (
    DOUBLE_COLUMNS,
    FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    ROLES,
    STRING_COLUMNS,
)
from holdfast.queries import table
from holdfast.runtime import scratch_folder
from holdfast.sources.files import write_json
from holdfast.stages.encoding import OneHot, IndexEncoder
from holdfast.stages.imputation import Impute
from holdfast.stages.outliers import Outliers
from holdfast.stages.recipe import FittedRecipe, Recipe

SLOTS = [f"{column}_slot" for column in STRING_COLUMNS]


def _with_index_encoding(recipe: FittedRecipe) -> FittedRecipe:
    """Replace one-hot encoding with index encoding so that the output schema does not depend on the data."""
    return FittedRecipe(
        recipe.steps | {"encode": IndexEncoder(recipe.steps["encode"].vocabularies)}
    )


def deduplicate_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast to the declared schema, deduplicate customers and add a missing-value indicator per feature."""
    typed_df = cleaning.cast_columns(table(spark, data_dir, "shoppers"), SHOP.columns)
    return cleaning.flag_missing(cleaning.deduplicate(typed_df), FEATURE_COLUMNS)


def impute_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the test set with training-set medians, means and modes, or a constant."""
    median_columns = ["tenure", "warehouse_to_home", "day_since_last_order"]
    mean_columns = [
        "hour_spend_on_app",
        "order_amount_hike_from_last_year",
        "order_count",
        "cashback_amount",
    ]
    mode_columns = [
        column for column in FEATURE_COLUMNS if column not in DOUBLE_COLUMNS
    ]
    strategies = (
        dict.fromkeys(median_columns, "median")
        | dict.fromkeys(mean_columns, "mean")
        | dict.fromkeys(mode_columns, "mode")
    )
    imputer = Impute(strategies, constants={"coupon_used": 0}).fit(
        table(spark, data_dir, "shoppers")
    )
    return imputer.transform(table(spark, data_dir, "holdout_shoppers")).select(
        "customer_id", *FEATURE_COLUMNS
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip cashback to [60, 300] and other double columns to their 1st and 99th percentiles, saving the bounds."""
    shoppers_df = table(spark, data_dir, "shoppers")
    rules = {column: {} for column in DOUBLE_COLUMNS} | {
        "cashback_amount": {"lower": 60, "upper": 300}
    }
    bounds = Outliers(rules).fit(shoppers_df)
    bounds.save(scratch_folder(spark, "bounds"))
    with_capped_count_df = shoppers_df.selectExpr(
        "customer_id",
        *DOUBLE_COLUMNS,
        f"{bounds.repaired_cells(shoppers_df)} AS capped_count",
    )
    return bounds.transform(with_capped_count_df)


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tenure, distance and cashback outliers, recording the row count after each filter."""
    shoppers_df = table(spark, data_dir, "shoppers")
    rules = {
        "tenure": {"action": "remove", "lower": 0},
        "warehouse_to_home": {"action": "remove", "upper": 36},
        "cashback_amount": {"action": "remove"},
    }
    bounds = Outliers(rules).fit(shoppers_df)
    write_json(bounds.report(shoppers_df), scratch_folder(spark, "filters"))
    return bounds.transform(shoppers_df).select(*ROLES.columns, *rules)


def one_hot_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set's categorical features with at most ten categories each, grouping rare values."""
    encoder = OneHot(STRING_COLUMNS, drop_first=True, max_categories=10).fit(
        table(spark, data_dir, "shoppers")
    )
    encoded_df = IndexEncoder(encoder.vocabularies).transform(
        table(spark, data_dir, "holdout_shoppers")
    )
    return encoded_df.select("customer_id", *SLOTS)


def reuse_fitted_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted preprocessor, then reload it and transform the feed without refitting."""
    path = scratch_folder(spark, "preprocessor")
    Recipe.from_config(SHOP.preprocessing).fit(table(spark, data_dir, "shoppers")).save(
        path
    )
    preprocessed_df = _with_index_encoding(FittedRecipe.load(path)).transform(
        table(spark, data_dir, "shopper_feed")
    )
    return preprocessed_df.select("feed_id", *NUMERIC_COLUMNS, *SLOTS)


def preprocessing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the table's shape and its missing and repaired value counts after each preprocessing step."""
    unlabelled_df = table(spark, data_dir, "shoppers").drop("churn")
    recipe = Recipe.from_config(
        {"drop_columns": {"columns": ["customer_id"]}, **SHOP.preprocessing}
    )
    audit_df = recipe.fit(unlabelled_df).audit(unlabelled_df)
    write_json(audit_df, scratch_folder(spark, "audit"))
    return audit_df


def prepare_by_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the test set: impute, robust-scale and expand numeric columns to degree 2; encode categoricals."""
    shoppers_df = table(spark, data_dir, "shoppers")
    recipe = default_recipe(shoppers_df, ROLES, degree=2).fit(shoppers_df)
    return (
        _with_index_encoding(recipe)
        .transform(table(spark, data_dir, "holdout_shoppers"))
        .drop("churn")
    )
