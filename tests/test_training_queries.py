"""Test the training queries with their full configuration, evaluated on the holdout set."""

import numpy as np
import pytest

from holdfast.queries import training
from tests.helpers import pairwise_auc, read_pandas_table


@pytest.fixture
def result(spark, small_dir, caplog):
    """Yield a query runner, then assert on teardown that no model family or feature importance method was skipped."""
    yield lambda query: query(spark, small_dir).toPandas()
    assert not [
        record
        for record in caplog.get_records("call")
        if "left out" in record.getMessage()
    ]


@pytest.fixture(scope="module")
def holdout(small_dir):
    return read_pandas_table(small_dir, "holdout_shoppers").drop_duplicates(
        "customer_id"
    )


def assert_scores(scored_df, customers_df, min_auc, threshold=0.5):
    assert sorted(scored_df.customer_id) == sorted(customers_df.customer_id)
    assert scored_df.probability.between(0, 1).all()
    assert pairwise_auc(scored_df.churn, scored_df.probability) >= min_auc
    if "prediction" in scored_df:
        assert (scored_df.prediction == (scored_df.probability >= threshold)).all()


def test_decision_tree(result, holdout):
    scored_df = result(training.train_decision_tree)
    assert_scores(scored_df, holdout, 0.75)
    assert scored_df.probability.nunique() <= 2**7


def test_random_forest(result, holdout):
    assert_scores(result(training.train_random_forest), holdout, 0.8)


def test_boosted_trees(result, holdout):
    assert_scores(result(training.train_boosted_trees), holdout, 0.8)


def test_early_stopping(result, holdout):
    scored_df = result(training.boosting_early_stopping)
    assert_scores(scored_df, holdout, 0.8)
    assert (scored_df.last_round == np.minimum(300, scored_df.best_round + 50)).all()
    assert scored_df.validation_auc.min() >= 0.8


def test_grid_search(result):
    trials_df = result(training.grid_search_cv)
    assert len(trials_df.drop_duplicates(["penalty", "c"])) == 10
    assert set(trials_df.penalty) == {"l1", "l2"} and set(trials_df.c) == {
        0.1,
        0.5,
        1,
        5,
        10,
    }
    assert (
        list(trials_df.index[trials_df.is_best])
        == list(trials_df.holdout_auc.dropna().index)
        == [trials_df.mean_auc.idxmax()]
    )
    assert (
        trials_df[["mean_auc", "mean_train_auc", "holdout_auc"]].min(axis=None) >= 0.8
    )


def test_sampled_fine_tuning(result):
    trials_df = result(training.sampled_fine_tune)
    assert len(trials_df.drop_duplicates(["c", "iteration_limit"])) == 10
    assert set(trials_df.c) <= {0.8, 1, 1.2, 1.5, 2} and set(
        trials_df.iteration_limit
    ) <= {800, 1000, 1200}
    assert list(trials_df.index[trials_df.is_best]) == [trials_df.mean_auc.idxmax()]
    assert trials_df.mean_auc.min() >= 0.8
