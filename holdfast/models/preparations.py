"""Built-in preprocessing recipes that turn numeric and categorical columns into classifier inputs."""

from pyspark.sql import DataFrame

from holdfast.operators.columns import ColumnRoles, categorical_columns, numeric_columns
from holdfast.stages.arithmetic import Polynomial
from holdfast.stages.encoding import TargetEncoder, OneHot
from holdfast.stages.imputation import Impute
from holdfast.stages.recipe import Recipe
from holdfast.stages.scaling import RobustScale, StandardScale


def standardised(
    df: DataFrame, roles: ColumnRoles, fill: str = "median", drop_first: bool = False
) -> Recipe:
    """Build a linear model recipe: impute and standardise numerics, and one-hot encode categoricals without scaling."""
    numeric_cols = numeric_columns(df, roles.columns)
    categorical_cols = categorical_columns(df, roles.columns)
    return Recipe(
        {
            "impute": Impute(dict.fromkeys(numeric_cols, fill)),
            "scale": StandardScale(numeric_cols),
            "encode": OneHot(categorical_cols, drop_first),
        }
    )


def compact(df: DataFrame, roles: ColumnRoles) -> Recipe:
    """Build a tree model recipe with one input per feature: mean-impute numerics and target-encode categoricals."""
    numeric_cols = numeric_columns(df, roles.columns)
    categorical_cols = categorical_columns(df, roles.columns)
    return Recipe(
        {
            "impute": Impute(dict.fromkeys(numeric_cols, "mean")),
            "level_rates": TargetEncoder(categorical_cols, roles.label),
        }
    )


def default_recipe(df: DataFrame, roles: ColumnRoles, degree: int = 1) -> Recipe:
    """Mean-impute, robust-scale and expand numerics to ``degree``; mode-impute and one-hot encode categoricals."""
    numeric_cols = numeric_columns(df, roles.columns)
    categorical_cols = categorical_columns(df, roles.columns)
    return Recipe(
        {
            "impute": Impute(
                dict.fromkeys(numeric_cols, "mean")
                | dict.fromkeys(categorical_cols, "mode")
            ),
            "robust_scale": RobustScale(numeric_cols),
            "encode": OneHot(categorical_cols),
            "polynomial": Polynomial(numeric_cols, degree),
        }
    )


def passthrough_recipe(df: DataFrame, roles: ColumnRoles) -> Recipe:
    """Return an empty recipe for data that is already preprocessed."""
    return Recipe({})
