"""Data profiling queries for the customer tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import correlation, drift, profile
from holdfast.operators.columns import validate_table
from holdfast.presets import SHOP
from holdfast.presets.tables import FEATURE_COLUMNS, NUMERIC_COLUMNS
from holdfast.queries import table
from holdfast.runtime import scratch_folder
from holdfast.sources.files import read_json, write_json


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise numeric columns (moments, exact quartiles) and strings (distinct count, top value, examples)."""
    numeric_stats = ["mean", "std", "min_value", "q1", "median", "q3", "max_value"]
    categorical_stats = [
        "distinct_count",
        "top_value",
        "top_count",
        "example_1",
        "example_2",
        "example_3",
    ]
    return profile.describe(table(spark, data_dir, "shoppers")).select(
        "column_name", "value_count", *numeric_stats, *categorical_stats
    )


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns with missing values, in descending order of missing count."""
    return profile.missing_summary(
        profile.profile_columns(table(spark, data_dir, "shoppers"))
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed in one pass, using sketches to approximate distinct counts and quantiles."""
    feed_df = table(spark, data_dir, "shopper_feed").select(
        "customer_id", *FEATURE_COLUMNS
    )
    return profile.approximate_profile(
        feed_df,
        NUMERIC_COLUMNS,
        {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99},
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exact duplicate rows, excluding first occurrences, to JSON and return the written rows."""
    shoppers_df = validate_table(table(spark, data_dir, "shoppers"))
    path = scratch_folder(spark, "duplicates")
    write_json(profile.find_duplicate_rows(shoppers_df), path)
    return read_json(spark, path, shoppers_df.schema)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix of all numeric features and churn."""
    return correlation.spearman_matrix(
        table(spark, data_dir, "shoppers"), ["churn", *NUMERIC_COLUMNS]
    )


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's population stability index (PSI) against the training set, per day and feature."""
    feed_df = table(spark, data_dir, "shopper_feed").selectExpr(
        "date(as_of) AS feed_date", *FEATURE_COLUMNS
    )
    return drift.population_stability_index(
        table(spark, data_dir, "shoppers"), feed_df, FEATURE_COLUMNS, "feed_date"
    )
