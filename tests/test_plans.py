"""Check physical plans for column pruning, predicate pushdown, shuffle counts and repeated expensive expressions."""

import re

import pytest

from holdfast.models.requests import answer_requests
from holdfast.plans.scoring import get_flagged_customers
from holdfast.presets import SHOP
from holdfast.queries import evaluation, features, preparation, table, table_path
from holdfast.sources.saved_models import load_trees
from tests.helpers import physical_plan


def test_metrics_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = physical_plan(evaluation.threshold_metrics(spark, tiny_dir))
    assert "ReadSchema: struct<model_name:string,y_prob:double,y_true:int>" in plan
    assert "PushedFilters: [IsNotNull(y_true)]" in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.arithmetic_features, 0),
        (features.fitted_ranks_for_new_rows, 0),
        (features.group_stat_features, 0),
        (preparation.reuse_fitted_preprocessor, 0),
        (evaluation.classification_report, 1),
    ],
)
def test_number_of_shuffles(spark, tiny_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange\b", physical_plan(query(spark, tiny_dir))))
        == shuffles
    )


def test_filters_do_not_duplicate_scoring_or_json_parsing(spark, tiny_dir):
    model = load_trees(spark, table_path(tiny_dir, "tree_nodes"))
    shoppers = table(spark, tiny_dir, "shoppers")
    requests = table(spark, tiny_dir, "score_requests")
    flagged = get_flagged_customers(shoppers, model, SHOP)
    assert (
        physical_plan(flagged).count("if (")
        == physical_plan(model.transform(shoppers)).count("if (")
        > 500
    )

    responses = answer_requests(requests, model, SHOP.feature_schema, ["request_id"])
    failed = responses.filter("error IS NOT NULL")
    assert (
        physical_plan(failed).count("from_json")
        == physical_plan(responses).count("from_json")
        == 2
    )
