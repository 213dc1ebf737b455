"""Classification metrics computed from a scored table in a single aggregation, without sorting the scores.

A scored table has the label ``y_true`` (0 or 1) and the probability ``y_prob``. Only rows with both are
evaluated. ``by`` names grouping columns, so models, folds, days or segments share one job. A row is
predicted positive when its probability is at least the threshold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions import sql
from holdfast.functions.classification import TOTAL_COUNT, CONFUSION_METRICS, LOSSES
from holdfast.functions.numeric import ratio
from holdfast.operators.columns import aggregate, over, with_exprs

DEFAULT_THRESHOLD = 0.5


def as_scored(
    df: DataFrame, label_column: str, probability_column: str = "probability"
) -> DataFrame:
    """Rename the label and probability columns to ``y_true`` and ``y_prob``, as the metrics expect."""
    return df.withColumnsRenamed({label_column: "y_true", probability_column: "y_prob"})


def drop_incomplete_scores(scored_df: DataFrame) -> DataFrame:
    """Drop rows with a null label or a null or NaN probability."""
    return scored_df.filter(
        "y_true IS NOT NULL AND y_prob IS NOT NULL AND NOT isnan(y_prob)"
    )


def apply_thresholds(
    df: DataFrame,
    thresholds: Mapping[str, float],
    probability_column: str = "probability",
) -> DataFrame:
    """Add a 0/1 prediction for each ``column: threshold`` entry. Null probabilities yield null."""
    prediction_exprs = {
        c: f"int({sql.name(probability_column)} >= {sql.literal(float(t))})"
        for c, t in thresholds.items()
    }
    return with_exprs(df, prediction_exprs)


def confusion_counts(
    scored_df: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group and ``threshold``, without exploding the input rows."""

    def build_count_exprs(threshold: str) -> dict[str, str]:
        tp, fp = (
            f"count_if(y_true = {label} AND y_prob >= {threshold})" for label in (1, 0)
        )
        fn = f"count_if(y_true = 1) - {tp}"
        tn = f"count_if(y_true = 0) - {fp}"
        return {"threshold": threshold, "tp": tp, "fp": fp, "fn": fn, "tn": tn}

    records = sql.array(
        sql.struct(build_count_exprs(sql.literal(float(threshold))))
        for threshold in thresholds
    )
    return aggregate(
        drop_incomplete_scores(scored_df), by, {"records": records}
    ).selectExpr(*sql.names(by), "inline(records)")


def confusion_matrix(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Return the four confusion matrix cells as ``(y_true, y_pred, case_count)``, including zero counts."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    records = [
        {"y_true": str(y_true), "y_pred": str(y_pred), "case_count": n}
        for n, (y_true, y_pred) in cells.items()
    ]
    return confusion_counts(scored_df, [threshold], by).selectExpr(
        *sql.names(by), sql.rows(records)
    )


def threshold_metrics(
    scored_df: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``confusion_counts`` with accuracy, precision, recall, F1, Matthews correlation and kappa.

    A zero denominator yields 0, except that kappa is null when chance agreement is 1.
    """
    return with_exprs(confusion_counts(scored_df, thresholds, by), CONFUSION_METRICS)


def classification_report(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and macro and weighted averages.

    A class absent from both the labels and predictions of a group is excluded from its rows and averages.
    """

    def build_class_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
        return {
            "precision": ratio(tp, f"{tp} + {fp}"),
            "recall": ratio(tp, f"{tp} + {fn}"),
            "f1": ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
            "support": f"({tp} + {fn})",
            "occurs": sql.flag(f"{tp} + {fp} + {fn} > 0"),
        }

    neg = build_class_exprs("tn", "fn", "fp")
    pos = build_class_exprs("tp", "fp", "fn")
    metrics = ("precision", "recall", "f1")
    overall = {"support": TOTAL_COUNT, "occurs": "1"}

    def build_average_exprs(weight: str) -> dict[str, str]:
        total = f"{neg[weight]} + {pos[weight]}"
        return {
            m: ratio(f"{neg[m]} * {neg[weight]} + {pos[m]} * {pos[weight]}", total)
            for m in metrics
        } | overall

    report = {
        "0": neg,
        "1": pos,
        "accuracy": dict.fromkeys(metrics, CONFUSION_METRICS["accuracy"]) | overall,
        "macro avg": build_average_exprs("occurs"),
        "weighted avg": build_average_exprs("support"),
    }
    rows = sql.rows(
        {"report_row": sql.literal(title), **row} for title, row in report.items()
    )
    return (
        confusion_counts(scored_df, [threshold], by)
        .selectExpr(*sql.names(by), rows)
        .filter("occurs = 1")
        .drop("occurs")
    )


def probability_losses(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Brier score and log loss. The log loss uses clipped probabilities to stay finite."""
    return aggregate(
        drop_incomplete_scores(scored_df), by, {"case_count": "count(*)", **LOSSES}
    )


def cost_sweep(
    scored_df: DataFrame,
    thresholds: Sequence[float],
    miss_cost: float,
    alarm_cost: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add misclassification cost to ``threshold_metrics`` and flag the cheapest threshold (the lowest on ties)."""
    cost_expr = f"{sql.literal(miss_cost)} * fn + {sql.literal(alarm_cost)} * fp"
    costs_df = with_exprs(
        threshold_metrics(scored_df, thresholds, by), {"cost": cost_expr}
    )
    return with_exprs(
        costs_df, {"is_cheapest": f"row_number() {over(by, ['cost', 'threshold'])} = 1"}
    )
