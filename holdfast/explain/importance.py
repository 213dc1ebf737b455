"""Built-in, permutation and SHAP feature importance."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.explain.contributions import summarise_contributions, with_contributions
from holdfast.explain.permutation import permutation_importance
from holdfast.functions import numeric, sql
from holdfast.models.conversion import open_model
from holdfast.models.linear import LinearModel
from holdfast.models.training import VectorModel
from holdfast.models.trees import TreeEnsemble
from holdfast.operators.columns import ColumnRoles, aggregate, over, with_exprs
from holdfast.operators.splitting import DEFAULT_SEED, sample_rows
from holdfast.runtime import map_concurrently, create_small_dataframe, spread
from holdfast.sources.saved_models import node_table, term_table

logger = logging.getLogger(__name__)

METHODS = ("model", "permutation", "shap")


def split_gain_importance(
    nodes_df: DataFrame, features: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's mean split gain from a table of tree nodes, normalised to sum to 1.

    Entries in ``features`` that are not used in any split get an importance of 0.
    """
    placeholder_df = create_small_dataframe(
        nodes_df.sparkSession,
        [(feature, None) for feature in features],
        "feature string, gain double",
    )
    gains_df = (
        nodes_df.filter("kind != 'leaf'")
        .select("feature", "gain")
        .unionByName(placeholder_df)
    )
    mean_gains_df = aggregate(
        gains_df, ["feature"], {"split_count": "int(count(gain))", "gain": "avg(gain)"}
    )
    normalised_gain = numeric.ratio("gain", f"sum(gain) {over([])}")
    return mean_gains_df.selectExpr(
        "feature AS input_name", "split_count", f"{normalised_gain} AS importance"
    )


def coefficient_importance(terms_df: DataFrame) -> DataFrame:
    """Return the absolute weight of each linear term, excluding the intercept."""
    exprs = {
        "input_name": "term",
        "split_count": "int(NULL)",
        "importance": "abs(weight)",
    }
    return terms_df.filter("kind != 'intercept'").selectExpr(*sql.aliased(exprs))


def model_importance(
    spark: SparkSession,
    model: LinearModel | TreeEnsemble | VectorModel,
    features: Sequence[str] = (),
) -> DataFrame:
    """Return a model's built-in feature importances.

    MLlib models use ``featureImportances``, falling back to absolute coefficients and then to zeros.
    """
    if isinstance(model, LinearModel):
        return coefficient_importance(term_table(spark, model))
    if isinstance(model, TreeEnsemble):
        return split_gain_importance(node_table(spark, model), features)
    attr_name = next(
        (
            name
            for name in ("featureImportances", "coefficients")
            if hasattr(model.model, name)
        ),
        None,
    )
    values = (
        getattr(model.model, attr_name).toArray().tolist()
        if attr_name
        else [0.0] * len(model.inputs)
    )
    rows = [
        (name, None, abs(value))
        for name, value in zip(model.inputs, values, strict=True)
    ]
    return create_small_dataframe(
        spark, rows, "input_name string, split_count int, importance double"
    )


def rank_features(importances_df: DataFrame) -> DataFrame:
    """Rank one model's features by importance, adding ``place`` and ``in_top_ten``. Ties sort by ascending name."""
    ranked_df = with_exprs(
        importances_df,
        {"place": f"row_number() {over([], ['importance DESC', 'input_name'])}"},
    )
    return with_exprs(ranked_df, {"in_top_ten": "place <= 10"})


def importances_by_method(
    df: DataFrame,
    model: VectorModel,
    roles: ColumnRoles,
    methods: Sequence[str] = METHODS,
    repeats: int = 10,
    shap_rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, dict[str, str]]:
    """Compute feature importances with each method on preprocessed, labelled data.

    Returns a ``(method_name, feature, importance)`` DataFrame and the error message for each failed method.
    SHAP values are averaged over all rows, or over a sample of ``shap_rows`` rows if set.
    """
    spark = df.sparkSession

    def compute_builtin() -> list:
        return (
            model_importance(spark, model).select("input_name", "importance").collect()
        )

    def compute_permutation() -> list:
        importances_df = permutation_importance(
            df, model, roles, model.inputs, repeats, seed=seed
        )
        return importances_df.select("feature", "importance").collect()

    def compute_shap() -> list:
        input_df = (
            spread(df)
            if shap_rows is None
            else sample_rows(df, roles.id, shap_rows, seed)
        )
        shap_df = with_contributions(input_df, open_model(spark, model), model.inputs)
        return (
            summarise_contributions(shap_df, model.inputs)
            .select("feature", "mean_abs_contribution")
            .collect()
        )

    method_fns = dict(
        zip(METHODS, (compute_builtin, compute_permutation, compute_shap), strict=True)
    )
    if not set(methods) <= set(method_fns):
        raise ValueError(
            f"Unknown importance methods in {list(methods)}; choose from {METHODS}."
        )

    failures = {}

    def try_method(method: str) -> list:
        try:
            return [(method, *row) for row in method_fns[method]()]
        except Exception as error:
            failures[method] = f"{type(error).__name__}: {error}".partition("\n")[0]
            logger.warning(
                "Importance method %r failed and is left out.", method, exc_info=True
            )
            return []

    results = [
        row
        for method_rows in map_concurrently(spark, try_method, methods)
        for row in method_rows
    ]
    if not results:
        raise RuntimeError("Every importance method failed.")
    return (
        create_small_dataframe(
            spark, results, "method_name string, feature string, importance double"
        ),
        failures,
    )
