"""Feature selection queries."""

from itertools import combinations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from holdfast.operators.columns import with_many_exprs
from holdfast.presets import SHOP, rules
from holdfast.presets.tables import NUMERIC_COLUMNS, ROLES, STRING_COLUMNS
from holdfast.queries import table
from holdfast.runtime import (
    scratch_folder,
    create_small_dataframe,
    spread,
    run_concurrently,
)
from holdfast.sources.files import write_parquet
from holdfast.stages.encoding import OneHot
from holdfast.stages.filters import CorrelationFilter, VarianceFilter
from holdfast.stages.imputation import ZeroFill
from holdfast.stages.recipe import Recipe

_FOLD_KEYS = ["run_id", "fold"]


def _write_selected_features(
    selector: Transformer, train: DataFrame, test: DataFrame
) -> None:
    """Apply a selector fitted on the training set to both train and test, and write the results to Parquet."""
    output_dir = scratch_folder(train.sparkSession, "reduced")
    run_concurrently(
        train.sparkSession,
        lambda: write_parquet(selector.transform(train), f"{output_dir}/train"),
        lambda: write_parquet(selector.transform(test), f"{output_dir}/test"),
    )


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-variance features after encoding and drop them from the training and test sets."""
    train = table(spark, data_dir, "shoppers")
    test = table(spark, data_dir, "holdout_shoppers")
    stages = {
        "fill": ZeroFill(ROLES.columns),
        "encode": OneHot(STRING_COLUMNS),
        "filter": VarianceFilter(exclude=ROLES.columns),
    }
    recipe = Recipe(stages).fit(train)
    _write_selected_features(recipe, train, test)
    terms = recipe.steps["encode"].terms()
    decisions = [
        (terms.get(column, column), *rest)
        for column, *rest in recipe.steps["filter"].decisions()
    ]
    return create_small_dataframe(
        spark, decisions, "feature string, variance double, kept boolean"
    )


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sqrt, log and product features, then drop numeric columns highly correlated with an earlier column."""
    feature_exprs = {
        f"sqrt_{column}": f"sqrt(greatest({column}, 0))" for column in NUMERIC_COLUMNS
    }
    feature_exprs |= {
        f"log_{column}": f"log1p(greatest({column}, 0))" for column in NUMERIC_COLUMNS
    }
    feature_exprs |= {
        f"{a}_x_{b}": f"double({a}) * {b}" for a, b in combinations(NUMERIC_COLUMNS, 2)
    }
    train, test = (
        with_many_exprs(
            spread(table(spark, data_dir, table_name).drop(*STRING_COLUMNS)).fillna(
                0, NUMERIC_COLUMNS
            ),
            feature_exprs,
        )
        for table_name in ("shoppers", "holdout_shoppers")
    )
    selector = CorrelationFilter(exclude=ROLES.columns).fit(train)
    _write_selected_features(selector, train, test)
    decisions = [
        (column, position, *rest)
        for position, (column, *rest) in enumerate(selector.decisions(), start=1)
    ]
    return create_small_dataframe(
        spark,
        decisions,
        "feature string, column_no int, max_abs_corr double, kept boolean",
    )
