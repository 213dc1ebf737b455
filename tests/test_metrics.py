import math

import numpy as np
import pytest

from holdfast.explain.importance import (
    rank_features,
    split_gain_importance,
    coefficient_importance,
)
from holdfast.functions.classification import CONFUSION_METRICS
from holdfast.operators import curves, metrics
from holdfast.operators.campaigns import (
    assign_actions,
    segment_by_rules,
    select_top_fraction,
)
from holdfast.operators.columns import with_exprs
from holdfast.queries import evaluation
from tests.helpers import column, pairwise_auc, read_pandas_table, rows

SCORED_SCHEMA = "y_true int, y_prob double"


def test_roc_auc_and_average_precision(frame, at_any_size):
    result = curves.evaluate_scores(
        frame(
            SCORED_SCHEMA,
            [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (None, 0.9), (1, None)],
        )
    ).first()
    assert (result.case_count, result.roc_auc, result.average_precision) == (
        4,
        0.75,
        pytest.approx(5 / 6),
    )


def test_confusion_metrics_do_not_overflow_on_large_counts(frame):
    data = [
        (scale, 6 * scale, 2 * scale, 3 * scale, 9 * scale) for scale in (1, 10**10)
    ]
    counts = frame("id long, tp long, fp long, fn long, tn long", data)
    expected = {
        "accuracy": 0.75,
        "precision": 0.75,
        "recall": 2 / 3,
        "f1": 12 / 17,
        "mcc": 0.492366,
        "kappa": 24 / 49,
    }
    for name, value in expected.items():
        assert column(with_exprs(counts, CONFUSION_METRICS), name) == pytest.approx(
            [value, value]
        )


def test_undefined_metrics_with_single_class(frame):
    scored = frame(SCORED_SCHEMA, [(0, 0.0), (0, 0.1)])
    result = curves.quality_gate(
        curves.evaluate_scores(scored), 0.75, 0.6, 0.25, 0.7
    ).first()
    assert (
        result.roc_auc,
        result.average_precision,
        result.kappa,
        result.miss_rate,
    ) == (None,) * 4
    assert (result.f1, result.mcc, result.passed, result.alert) == (0, 0, False, False)
    assert column(metrics.classification_report(scored), "f1", "report_row") == [1] * 4
    assert rows(metrics.confusion_matrix(scored)) == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]


def test_log_loss_is_finite_when_true_class_has_zero_probability(frame):
    assert metrics.probability_losses(frame(SCORED_SCHEMA, [(1, 0.0)])).first() == (
        1,
        1,
        pytest.approx(52 * math.log(2)),
    )


def test_roc_corner_points_preserve_curve_shape(frame):
    scored = frame(
        SCORED_SCHEMA, [(y, 1 - i / 10) for i, y in enumerate([1, 1, 1, 0, 0, 1, 0])]
    )
    corners = curves.corner_points(curves.cumulative_class_counts(scored))
    assert rows(corners.select("fp", "tp")) == [(0, 0), (0, 3), (2, 3), (2, 4), (3, 4)]


def test_approximate_auc_bounds_hold_across_score_distributions(frame):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 1500)
    noisy = (rng.random(1500) + 0.4 * labels) / 1.4
    scores = {
        "spread": noisy,
        "packed": 0.6 + noisy * 1e-9,
        "tied": noisy.round(1),
        "flat": noisy * 0,
    }
    data = [
        (name, int(y), float(p))
        for name, values in scores.items()
        for y, p in zip(labels, values)
    ]
    result = curves.approximate_roc_auc(
        frame(f"model string, {SCORED_SCHEMA}", data), ["model"]
    ).collect()
    assert len(result) == 4
    for row in result:
        assert (
            row.auc_low - 1e-12
            <= pairwise_auc(labels, scores[row.model])
            <= row.auc_high + 1e-12
        )
        assert row.auc_low <= row.approx_auc <= row.auc_high <= row.auc_low + 0.004


def test_approximate_auc_matches_exact_auc_on_score_log(spark, tiny_dir):
    score_log = read_pandas_table(tiny_dir, "score_log").dropna(
        subset=["y_prob", "y_true"]
    )
    for row in evaluation.approx_roc_auc(spark, tiny_dir).collect():
        scored = score_log[score_log.model_name == row.model_name]
        has_both_classes = scored.y_true.nunique() > 1
        expected_auc = (
            pytest.approx(pairwise_auc(scored.y_true, scored.y_prob), abs=0.002)
            if has_both_classes
            else None
        )
        assert row[1:4] == (
            scored.y_true.sum(),
            (1 - scored.y_true).sum(),
            expected_auc,
        )


def test_top_fraction_has_exact_size_with_ties_at_cutoff(spark):
    scored = spark.range(30).selectExpr("id", "IF(id = 17, 2D, 1D) AS score")
    assert column(
        select_top_fraction(scored, "score", "id", 0.1), "id", "risk_rank"
    ) == [17, 0, 1]


def test_rule_sets_with_unknown_columns_or_unsafe_expressions_are_skipped(
    frame, caplog
):
    # The rule containing a function call is synthetic test data.
    rule_rows = [
        (1, "ok", 2, "x != 5", "a"),
        (2, "typo", 1, "X > 1", "b"),
        (3, "call", 1, "raise_error('x') > 1", "c"),
    ]
    rules = frame(
        "rule_id long, rule_set string, priority int, rule_text string, segment string",
        rule_rows,
    )
    customers = frame("x double", [[1.0], [None]])
    assert rows(segment_by_rules(customers, rules, ["x"])) == [
        (1, "ok", 1, "a"),
        (None, "ok", None, None),
    ]
    assert caplog.text.count("Skipping rule set") == 2
    assert rows(segment_by_rules(customers, rules, [])) == []


def test_calibration_bins_include_their_upper_edge(frame):
    curve = curves.calibration_curve(
        frame(SCORED_SCHEMA, [(0, 0.0), (1, 0.1), (1, 0.125), (1, 1.0), (None, 0.5)])
    )
    assert sorted(curve.collect()) == [
        (0, 2, 0.05, 0.5),
        (1, 1, 0.125, 1),
        (9, 1, 1, 1),
    ]


def test_recall_threshold_includes_all_tied_scores(frame):
    counts = curves.cumulative_class_counts(
        frame(SCORED_SCHEMA, [(1, 0.9), (1, 0.5), (0, 0.5), (1, 0.5), (1, 0.1)])
    )
    assert curves.threshold_for_recall(counts, 0.5).collect() == [
        (0.5, 4, 0.8, 0.75, 0.75)
    ]


def test_score_bins_use_per_class_range_and_centre_on_single_score(frame):
    scored = frame(
        SCORED_SCHEMA, [(0, 0.0), (0, 0.25), (0, 0.5), (0, 0.5), (1, 0.75), (None, 0.9)]
    )
    assert sorted(curves.score_distribution(scored, bins=2).collect()) == [
        (0, 0, 0.125, 0.25, 1, 1),
        (0, 1, 0.375, 0.25, 3, 3),
        (1, 0, 0.5, 0.5, 0, 0),
        (1, 1, 1, 0.5, 1, 2),
    ]


def test_precision_recall_curve_has_one_point_per_distinct_score(frame):
    counts = curves.cumulative_class_counts(
        frame(SCORED_SCHEMA, [(0, 0.9), (1, 0.5), (0, 0.5), (0, 0.5), (1, 0.1)])
    )
    expected = [(0, None, 1, 0), (1, 0.9, 0, 0), (2, 0.5, 0.25, 0.5), (3, 0.1, 0.4, 1)]
    assert sorted(curves.precision_recall_curve(counts).collect()) == expected


def test_cost_sweep_breaks_ties_by_lowest_threshold(frame):
    scored = frame(SCORED_SCHEMA, [(0, 0.1), (1, 0.3), (0, 0.4), (0, 0.4), (1, 0.8)])
    costs = metrics.cost_sweep(scored, [0.9, 0.5, 0.3, 0.1], miss_cost=2, alarm_cost=1)
    expected = [
        (0.1, 0, 3, 3, False),
        (0.3, 0, 2, 2, True),
        (0.5, 1, 0, 2, False),
        (0.9, 2, 0, 4, False),
    ]
    assert (
        rows(costs.select("threshold", "fn", "fp", "cost", "is_cheapest")) == expected
    )


def test_assign_actions_returns_all_matches_or_fallback(frame):
    customers = frame(
        "id int, complain int, tenure double",
        [(1, 1, 2.0), (2, 0, 3.0), (3, None, None), (4, 1, None)],
    )
    result = assign_actions(
        customers, {"call": "complain = 1", "welcome": "tenure < 3"}, fallback="offer"
    )
    assert rows(result.select("id", "action")) == [
        (1, "call"),
        (1, "welcome"),
        (2, "offer"),
        (3, "offer"),
        (4, "call"),
    ]


def test_importance_uses_mean_gain_or_absolute_weight_and_breaks_ties_by_name(frame):
    nodes = [
        ("numeric", "b", 1.0),
        ("numeric", "b", 3.0),
        ("category", "a", 2.0),
        ("leaf", "", 0.0),
    ]
    importances = split_gain_importance(
        frame("kind string, feature string, gain double", nodes), ["a", "b", "c"]
    )
    assert rows(rank_features(importances).drop("in_top_ten")) == [
        ("a", 1, 0.5, 1),
        ("b", 2, 0.5, 2),
        ("c", 0, 0, 3),
    ]
    terms = frame(
        "term string, kind string, weight double",
        [("base", "intercept", 9.0), ("x", "numeric", -2.0)],
    )
    assert rows(coefficient_importance(terms)) == [("x", None, 2)]
