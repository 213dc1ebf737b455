import pytest

from holdfast.models.requests import answer_requests
from holdfast.models.trees import Node, TreeEnsemble
from holdfast.presets import SHOP
from holdfast.queries import scoring, table_path
from holdfast.sources.saved_models import load_trees
from tests import by_hand
from tests.helpers import read_pandas_table

# Synthetic test payloads, including deliberately malformed ones.
PAYLOADS = [
    *(None, "", " ", "null", "5", '"text"', "[]", '[{"tenure": 1}]', "{}", " \n{ }\t"),
    *(
        "{} {}",
        "{},{}",
        "{} x",
        "{}]",
        "{}]}",
        '{},{"_seal":1}]}',
        '{}],"x":[1',
        "\ufeff{}",
        "{}\x00",
    ),
    *(
        '{"tenure": 1',
        '{"gender": "F',
        '{"x": [1',
        '{"tenure": 1,}',
        "{'tenure': 1}",
        "{tenure: 1}",
        '{"x": 1 /**/}',
    ),
    *(
        f'{{"tenure": {v}}}'
        for v in (
            "NaN",
            "Infinity",
            "-Infinity",
            "01",
            "+1",
            ".5",
            "1.",
            "1e",
            "nul",
            "True",
        )
    ),
    *(
        f'{{"tenure": {v}}}'
        for v in (
            '"1"',
            '""',
            '"NaN"',
            '"Infinity"',
            "true",
            "false",
            "[1]",
            "{}",
            "null",
        )
    ),
    *(
        f'{{"tenure": {v}}}'
        for v in (
            "1",
            "2",
            "-0",
            "1.9999999999999998",
            "2E0",
            "1e400",
            "-1e400",
            "9" * 40,
        )
    ),
    *(
        f'{{"gender": {v}}}'
        for v in (
            "5",
            '"5"',
            '"\\u0035"',
            '"~5"',
            '"5 "',
            "true",
            '{"a": 1, "a": 2}',
            "null",
        )
    ),
    *(
        '{"gender": "\\x"}',
        '{"gender": "a\nb"}',
        '{"x": "a\tb"}',
        '{"x": NaN}',
        '{"x": {"y": NaN}}',
        '{"x": "\\q"}',
    ),
    *(
        '{"tenure": "x", "tenure": 1}',
        '{"tenure": 1, "tenure": "x"}',
        '{"tenure": 1, "tenure": null}',
    ),
    *(
        '{"Tenure": "x"}',
        '{"x": {"tenure": "x"}}',
        '{"t\\u0065nure": 1}',
        '{"city_tier": 1.5}',
    ),
    *('{"_seal": "x", "corrupt": 1}', '{"tenure": [{"a": 1, "a": 2}]}'),
    '{"marital_status": {"b": {"a": 1, "a": 2}}, "gender": "5", "tenure": 1.5}',
    '{"note": "' + '\\"}' * 50_000 + '", "tenure": 1}',
]


def assert_responses(responses, model, payloads):
    for row in responses:
        probability, error = by_hand.score_request(model, payloads[row.request_id])
        prediction = None if error else int(probability >= 0.5)
        expected = (prediction, pytest.approx(probability), error)
        assert (row.prediction, row.probability, row.error) == expected, payloads[
            row.request_id
        ][:80]


def test_payloads_are_parsed_as_strict_json(frame):
    tenure_tree = Node(
        2, feature="tenure", threshold=2.0, left=Node(1, 1.0), right=Node(1, -1.0)
    )
    gender_tree = Node(
        2,
        feature="gender",
        category="5",
        missing_left=True,
        left=Node(1, 0.5),
        right=Node(1, -0.25),
    )
    model = TreeEnsemble([tenure_tree, gender_tree])
    requests = frame("request_id int, payload string", enumerate(PAYLOADS))
    responses = answer_requests(
        requests, model, SHOP.feature_schema, ["request_id"]
    ).collect()
    assert len(responses) == len(PAYLOADS)
    assert_responses(responses, model, PAYLOADS)


@pytest.mark.parametrize(
    "query", [scoring.score_json_requests, scoring.score_request_stream]
)
def test_each_stored_request_returns_expected_response(spark, small_dir, query):
    requests = read_pandas_table(small_dir, "score_requests")
    responses = query(spark, small_dir).collect()
    assert sorted(row.request_id for row in responses) == sorted(requests.request_id)
    model = load_trees(spark, table_path(small_dir, "tree_nodes"))
    assert_responses(responses, model, dict(zip(requests.request_id, requests.payload)))
