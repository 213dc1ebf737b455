"""Test model training and tuning against exact optima, serialisation round trips and validation metrics."""

import dataclasses

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Observation
from pyspark.sql import functions as F
from holdfast.models import early_stopping, preparations
from holdfast.models.families import BoostedTrees, DecisionTree, Logistic, RandomForest
from holdfast.models.training import (
    materialise_training_rows,
    train,
    build_training_set,
)
from holdfast.models.tuning import CrossValidation, full_grid, sampled_grid
from holdfast.operators.columns import ColumnRoles
from holdfast.presets.tables import NUMERIC_COLUMNS, STRING_COLUMNS
from holdfast.queries import table_path, training
from holdfast.sources.files import write_parquet
from holdfast.sources.saved_models import load_model, node_table, term_table
from tests.helpers import (
    SYNTHETIC_SCHEMA,
    column,
    pairwise_auc,
    read_pandas_table,
    make_synthetic_rows,
)

ROLES = ColumnRoles("id", "y")
FAMILIES = [
    Logistic(),
    DecisionTree(max_depth=3),
    RandomForest(trees=5),
    BoostedTrees(trees=4, row_share=0.8),
]


@pytest.fixture(scope="module")
def known(frame):
    return frame(SYNTHETIC_SCHEMA, make_synthetic_rows(600, seed=1))


@pytest.fixture(scope="module")
def unseen(frame):
    edge_cases = [(-1, 0, None, None, None, None), (-2, 1, 1e6, -5, 0.0, "never seen")]
    return frame(SYNTHETIC_SCHEMA, [*make_synthetic_rows(300, seed=2), *edge_cases])


def test_scoring_works_in_session_with_observations(known, unseen):
    known.observe(Observation(), F.count("*")).collect()
    model = train(
        known, ROLES, preparations.passthrough_recipe(known, ROLES), Logistic()
    )
    assert len(model.transform(unseen).collect()) == unseen.count()


def test_converged_fit_is_reused_only_when_within_iteration_limit(known):
    training_set = build_training_set(known, ROLES)
    converged_fit, capped_fit, reused_fit = training_set.fit_limits(
        [Logistic(iteration_limit=limit) for limit in (500, 1, 400)]
    )
    assert reused_fit is converged_fit
    assert capped_fit.iterations == 1 < converged_fit.iterations


def test_seeded_fit_is_independent_of_partitioning(known, unseen):
    recipe = preparations.compact(known, ROLES)
    family = RandomForest(trees=3, max_depth=3)
    first, second = (
        train(df, ROLES, recipe, family).transform(unseen)
        for df in (known, known.repartition(5))
    )
    assert column(first, "probability") == column(second, "probability")


@pytest.mark.parametrize(
    "family", [Logistic(), DecisionTree()], ids=["logistic", "tree"]
)
def test_train_accepts_single_class_and_rejects_empty_input(known, unseen, family):
    recipe = preparations.compact(known, ROLES)
    assert set(
        column(
            train(known.where("y = 0"), ROLES, recipe, family).transform(unseen),
            "probability",
        )
    ) == {0}
    with pytest.raises(ValueError, match="no labelled rows"):
        train(known.limit(0), ROLES, recipe, family)


@pytest.mark.parametrize(
    ("name", "as_table"), [("tree_nodes", node_table), ("linear_terms", term_table)]
)
def test_models_round_trip_through_parquet(spark, tiny_dir, tmp_path, name, as_table):
    model = load_model(spark, table_path(tiny_dir, name))
    write_parquet(as_table(spark, model), str(tmp_path / name))
    assert dataclasses.asdict(
        load_model(spark, str(tmp_path / name))
    ) == dataclasses.asdict(model)


def design_matrix(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, drop_first: bool
) -> pd.DataFrame:
    imputed = train_pdf[NUMERIC_COLUMNS].fillna(train_pdf[NUMERIC_COLUMNS].median())
    features = dict(
        (
            pdf[NUMERIC_COLUMNS].fillna(train_pdf[NUMERIC_COLUMNS].median())
            - imputed.mean()
        )
        / imputed.std(ddof=0)
    )
    for col_name in STRING_COLUMNS:
        features |= {
            f"{col_name}_{v}": pdf[col_name] == v
            for v in sorted(train_pdf[col_name].dropna().unique())[drop_first:]
        }
    return pd.DataFrame({"intercept": 1, **features}).astype(float)


def weighted_customers(data_dir: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    customers = (
        read_pandas_table(data_dir, "shoppers")
        .dropna(subset="churn")
        .drop_duplicates("customer_id")
    )
    weights = len(customers) / (2 * customers.groupby("churn").churn.transform("size"))
    return customers, customers.churn.to_numpy(), weights.to_numpy()


def test_logistic_probabilities_match_newton_solver(spark, small_dir):
    customers, y, weights = weighted_customers(small_dir)
    x = design_matrix(customers, customers, drop_first=False).to_numpy()
    penalty = np.diag(np.arange(x.shape[1]) > 0)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weights * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)

    test_pdf = (
        read_pandas_table(small_dir, "holdout_shoppers")
        .drop_duplicates("customer_id")
        .sort_values("customer_id")
    )
    expected = 1 / (
        1
        + np.exp(
            -design_matrix(test_pdf, customers, drop_first=False).to_numpy() @ beta
        )
    )
    result = column(
        training.train_logistic(spark, small_dir), "probability", "customer_id"
    )
    np.testing.assert_allclose(result, expected, rtol=0.002)


def test_training_partition_count_is_independent_of_default_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    assert (
        materialise_training_rows(
            spark.range(100_000).selectExpr("id", "id % 2 AS y"), ROLES
        ).rdd.getNumPartitions()
        == 4
    )


def test_high_cardinality_encoding_preserves_signal(spark):
    df = spark.range(6_000).selectExpr(
        "id", "int(id % 300 % 2) AS y", "string(id % 300) AS level"
    )
    scored = train(
        df, ROLES, preparations.compact(df, ROLES), DecisionTree(max_depth=1)
    ).transform(df)
    assert scored.where("probability != y").isEmpty()


def test_full_and_sampled_parameter_grids():
    grid = {"a": [1, 2, 3], "b": ["x", "y"]}
    assert full_grid(grid)[:3] == [
        {"a": 1, "b": "x"},
        {"a": 1, "b": "y"},
        {"a": 2, "b": "x"},
    ]
    assert sampled_grid(grid, 4) == sampled_grid(grid, 4)
    assert len({tuple(candidate.values()) for candidate in sampled_grid(grid, 99)}) == 6


@pytest.fixture(scope="module")
def folds(known):
    return CrossValidation(known, ROLES, preparations.compact, fold_count=3)


def test_fold_preprocessing_does_not_leak_held_out_rows(folds, known):
    pdf = known.toPandas()
    for fold in map(folds.fold, range(3)):
        train_pdf = pdf[~pdf.id.isin(column(fold.held_out.select("id"), "id"))]
        assert fold.preparation.steps["impute"].values["x"] == pytest.approx(
            train_pdf.x.mean()
        )
        assert fold.train_sizes == dict(train_pdf.y.value_counts())


def test_search_raises_on_unknown_or_invalid_hyperparameter(folds):
    with pytest.raises(TypeError, match="num_leaves"):
        folds.search(BoostedTrees(), [{"num_leaves": 31}])
    with pytest.raises(Exception, match="maxDepth"):
        folds.search(DecisionTree(), [{"max_depth": -1}])


def test_best_round_is_first_maximum_within_patience():
    assert early_stopping.best_round([0.6, 0.7, 0.7, 0.65, 0.9], patience=2) == 2
    assert early_stopping.best_round([0.6, 0.7, 0.7, 0.71, 0.5], patience=2) == 4
    assert early_stopping.best_round([None, None], patience=5) == 1


def test_early_stopping_fits_one_tree_per_round_until_stopped(
    spark, known, unseen, monkeypatch
):
    fitted_trees = []
    original_fit = DecisionTreeRegressor.fit

    def spy_fit(estimator, df):
        fitted_trees.append(original_fit(estimator, df))
        return fitted_trees[-1]

    monkeypatch.setattr(DecisionTreeRegressor, "fit", spy_fit)
    recipe = preparations.passthrough_recipe(known, ROLES)
    family = BoostedTrees(trees=40, max_depth=3, learning_rate=0.5)
    result = early_stopping.boost_with_early_stopping(
        known, unseen, ROLES, recipe, family, patience=2
    )
    assert (
        len(fitted_trees)
        == result.last_round
        == len(result.model.scorer.trees) + 2
        < 40
    )
    scored = result.model.transform(unseen)
    assert result.validation_auc == pytest.approx(
        pairwise_auc(column(scored, "y"), column(scored, "probability"))
    )
