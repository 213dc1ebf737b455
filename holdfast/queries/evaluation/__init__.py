"""Evaluation queries for logged model scores and for the saved model on the test set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from holdfast.operators import curves, metrics
from holdfast.operators.ordering import sort_with_salt
from holdfast.presets import SHOP, rules
from holdfast.presets.tables import FEATURE_COLUMNS, NUMERIC_COLUMNS
from holdfast.queries import table, table_path
from holdfast.runtime import checkpoint, scratch_folder
from holdfast.sources.files import write_csv, write_parquet
from holdfast.sources.saved_models import load_trees
from holdfast.streaming.files import FileStream
from holdfast.streaming.monitoring import SCORE_LOG_SCHEMA, monitor_models

_MODEL_KEYS = ["model_name"]


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "score_log")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and derived metrics per model at the three configured thresholds."""
    thresholds = [SHOP.business_threshold, SHOP.evaluation_threshold, SHOP.threshold]
    return metrics.threshold_metrics(
        _read_score_log(spark, data_dir), thresholds, _MODEL_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at the business threshold."""
    return metrics.confusion_matrix(
        _read_score_log(spark, data_dir), SHOP.business_threshold, _MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class and average precision, recall and F1 at threshold 0.3."""
    return metrics.classification_report(
        _read_score_log(spark, data_dir), SHOP.evaluation_threshold, _MODEL_KEYS
    )


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score and log loss."""
    return metrics.probability_losses(_read_score_log(spark, data_dir), _MODEL_KEYS)


def threshold_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's misclassification cost at five thresholds and flag the lowest-cost one."""
    costs_df = metrics.cost_sweep(
        _read_score_log(spark, data_dir),
        rules.COST_SWEEP_THRESHOLDS,
        by=_MODEL_KEYS,
        **rules.ERROR_COSTS,
    )
    metric_columns = ["fn", "fp", "cost", "accuracy", "precision", "recall", "f1"]
    return costs_df.select(*_MODEL_KEYS, "threshold", *metric_columns, "is_cheapest")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, with one point per distinct score."""
    return curves.roc_curve(
        curves.cumulative_class_counts(_read_score_log(spark, data_dir), _MODEL_KEYS),
        _MODEL_KEYS,
    )


def roc_corner_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corner points of each model's ROC curve, which are enough to plot it exactly."""
    return curves.corner_points(
        curves.cumulative_class_counts(_read_score_log(spark, data_dir), _MODEL_KEYS),
        _MODEL_KEYS,
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision and recall at every distinct score."""
    return curves.precision_recall_curve(
        curves.cumulative_class_counts(_read_score_log(spark, data_dir), _MODEL_KEYS),
        _MODEL_KEYS,
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by exact ROC-AUC and write the leaderboard, including average precision and F1, to CSV."""
    leaderboard_df = curves.leaderboard(_read_score_log(spark, data_dir), "model_name")
    leaderboard_df = checkpoint(
        leaderboard_df.select(
            *_MODEL_KEYS, "case_count", "roc_auc", "average_precision", "f1", "place"
        )
    )
    write_csv(leaderboard_df, scratch_folder(spark, "leaderboard"))
    return leaderboard_df


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of each model's ROC-AUC, with guaranteed lower and upper bounds."""
    return curves.approximate_roc_auc(_read_score_log(spark, data_dir), _MODEL_KEYS)


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's highest threshold with at least 94% recall and summarise its positive predictions."""
    return curves.threshold_for_recall(
        curves.cumulative_class_counts(_read_score_log(spark, data_dir), _MODEL_KEYS),
        rules.RECALL_TARGET,
        _MODEL_KEYS,
    )


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's full score history against the promotion criteria."""
    gate_results_df = curves.quality_gate(
        curves.evaluate_scores(_read_score_log(spark, data_dir), _MODEL_KEYS),
        **rules.QUALITY_GATE,
    )
    return gate_results_df.select(*_MODEL_KEYS, "roc_auc", "f1", "miss_rate", "passed")


def daily_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's daily batch against the promotion criteria and alert when its ROC-AUC degrades."""
    group_keys = [*_MODEL_KEYS, "score_date"]
    metrics_df = curves.evaluate_scores(
        _read_score_log(spark, data_dir).selectExpr(
            "*", "date(scored_at) AS score_date"
        ),
        group_keys,
    )
    gate_results_df = curves.quality_gate(metrics_df, **rules.QUALITY_GATE)
    return gate_results_df.select(
        *group_keys, "case_count", "roc_auc", "f1", "miss_rate", "passed", "alert"
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed churn rate in ten bins."""
    return curves.calibration_curve(_read_score_log(spark, data_dir), _MODEL_KEYS)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's score density in 20 bins, separately for churned and retained customers."""
    return curves.score_distribution(_read_score_log(spark, data_dir), _MODEL_KEYS)


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily volume, precision and recall per model from the score log stream."""
    output_dir = scratch_folder(spark, "monitor")
    score_stream = FileStream(
        table_path(data_dir, "score_log"), SCORE_LOG_SCHEMA, f"{output_dir}/progress"
    )
    return monitor_models(
        spark, score_stream, f"{output_dir}/figures", SHOP.business_threshold
    )
