"""Curves and ranking metrics for a scored table (see ``operators.metrics``), exact at any scale.

``cumulative_class_counts`` performs the only expensive step, sorting the distinct scores. ROC and
precision-recall curves, their areas and threshold searches are all cheap to derive from its result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions import numeric, sql
from holdfast.functions.classification import CONFUSION_METRICS
from holdfast.operators.columns import aggregate, over, with_exprs
from holdfast.operators.lookups import join_lookup
from holdfast.operators.metrics import DEFAULT_THRESHOLD, drop_incomplete_scores
from holdfast.operators.ordering import with_running_totals
from holdfast.runtime import checkpoint

# Number of score bins per unit of log-odds for the approximate ROC-AUC.
BINS_PER_LOG_ODDS = 256

_CLASS_COUNTS = {
    "positives": "count_if(y_true = 1)",
    "negatives": "count_if(y_true = 0)",
}
_PAIRS = "max(double(positives_total) * negatives_total)"
_ROC_AUC = f"try_divide(sum(negatives * (positives_so_far - positives / 2)), {_PAIRS})"
_PRECISION = "positives_so_far / (positives_so_far + negatives_so_far)"
_RECALL = "try_divide(positives_so_far, positives_total)"


def cumulative_class_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct ``y_prob``, with cumulative class counts in descending score order."""
    counts_df = aggregate(
        drop_incomplete_scores(scored_df), [*by, "y_prob"], _CLASS_COUNTS
    )
    return with_running_totals(
        counts_df,
        ["-y_prob"],
        {"positives": "positives", "negatives": "negatives", "points": "1"},
        by,
    )


def _with_start_point(
    counts_df: DataFrame, start_exprs: Mapping[str, str], point_exprs: Mapping[str, str]
) -> DataFrame:
    """Build the curve points, prepending a start point to each group."""
    start_struct = sql.struct(
        {"point_no": "0L", "threshold": "double(NULL)", **start_exprs}
    )
    point_struct = sql.struct(
        {"point_no": "points_so_far", "threshold": "y_prob", **point_exprs}
    )
    return counts_df.selectExpr(
        "*",
        f"inline(IF(points_so_far = 1, array({start_struct}, {point_struct}), array({point_struct})))",
    )


def roc_curve(
    counts_df: DataFrame, by: Sequence[str] = (), where: str = "true"
) -> DataFrame:
    """Return true and false positive rates at the origin and every distinct score, filtered by ``where``."""
    points_df = _with_start_point(
        counts_df,
        {"tp": "0L", "fp": "0L"},
        {"tp": "positives_so_far", "fp": "negatives_so_far"},
    )
    rates = {
        "tpr": "try_divide(tp, positives_total)",
        "fpr": "try_divide(fp, negatives_total)",
    }
    return points_df.filter(where).selectExpr(
        *sql.names(by), "point_no", "threshold", "tp", "fp", *sql.aliased(rates)
    )


def corner_points(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``roc_curve`` points that are not collinear with their neighbours."""
    counts_df = checkpoint(counts_df)
    key_template = (
        f"struct({', '.join([*sql.names(by), 'points_so_far - {} AS point'])}) AS _key"
    )
    next_df = counts_df.selectExpr(
        key_template.format(1), "positives AS _rise", "negatives AS _run"
    )
    joined_df = counts_df.selectExpr("*", key_template.format(0)).join(
        next_df, "_key", "left"
    )
    cross_product = (
        "CAST(positives AS DECIMAL(19)) * _run - CAST(negatives AS DECIMAL(19)) * _rise"
    )
    return roc_curve(joined_df, by, where=f"point_no = 0 OR NOT {cross_product} <=> 0")


def precision_recall_curve(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision and recall at every distinct score, plus the zero-recall endpoint, for groups with positives."""
    start_exprs = {"precision": "1D", "recall": "0D"}
    point_exprs = {"precision": _PRECISION, "recall": _RECALL}
    points_df = _with_start_point(
        counts_df.filter("positives_total > 0"), start_exprs, point_exprs
    )
    return points_df.select(
        *sql.names(by), "point_no", "threshold", "precision", "recall"
    )


def ranking_metrics(
    counts_df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-group ROC-AUC (ties count half), average precision, and confusion metrics at ``threshold``."""
    predicted_positive = f"y_prob >= {sql.literal(float(threshold))}"
    agg_exprs = {
        "case_count": "coalesce(sum(positives + negatives), 0)",
        "roc_auc": _ROC_AUC,
        "average_precision": f"try_divide(sum(positives * ({_PRECISION})), sum(positives))",
        "tp": f"coalesce(sum(positives) FILTER (WHERE {predicted_positive}), 0)",
        "fp": f"coalesce(sum(negatives) FILTER (WHERE {predicted_positive}), 0)",
        "fn": f"coalesce(sum(positives) FILTER (WHERE NOT {predicted_positive}), 0)",
        "tn": f"coalesce(sum(negatives) FILTER (WHERE NOT {predicted_positive}), 0)",
    }
    return with_exprs(aggregate(counts_df, by, agg_exprs), CONFUSION_METRICS)


def evaluate_scores(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute ``ranking_metrics`` directly from a scored table."""
    return ranking_metrics(cumulative_class_counts(scored_df, by), by, threshold)


def leaderboard(
    scored_df: DataFrame, model_column: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row of metrics per model, with its ROC-AUC rank as ``place``. Ties are broken by ascending name."""
    rank_expr = (
        f"row_number() {over([], ['roc_auc DESC NULLS LAST', sql.name(model_column)])}"
    )
    return with_exprs(
        evaluate_scores(scored_df, [model_column], threshold), {"place": rank_expr}
    )


def quality_gate(
    metrics_df: DataFrame,
    min_roc_auc: float,
    min_f1: float,
    max_miss_rate: float,
    alert_roc_auc: float,
) -> DataFrame:
    """Add ``miss_rate``, ``passed`` and ``alert`` to ``ranking_metrics``. A null metric neither passes nor alerts."""
    miss_rate = "try_divide(fn, tp + fn)"
    criteria = (
        f"roc_auc >= {sql.literal(min_roc_auc)} AND f1 >= {sql.literal(min_f1)} "
        f"AND {miss_rate} <= {sql.literal(max_miss_rate)}"
    )
    alert = f"(roc_auc < {sql.literal(alert_roc_auc)}) IS TRUE"
    return with_exprs(
        metrics_df,
        {"miss_rate": miss_rate, "passed": f"({criteria}) IS TRUE", "alert": alert},
    )


def threshold_for_recall(
    counts_df: DataFrame, target_recall: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest threshold that reaches ``target_recall``, and its metrics, for each group with positives."""
    target = sql.literal(float(target_recall))
    prev_below_target = f"(points_so_far = 1 OR try_divide(positives_so_far - positives, positives_total) < {target})"
    metric_exprs = {
        "threshold": "y_prob",
        "flagged_count": "positives_so_far + negatives_so_far",
        "flagged_share": "(positives_so_far + negatives_so_far) / (positives_total + negatives_total)",
        "precision": _PRECISION,
        "recall": _RECALL,
    }
    return counts_df.filter(
        f"{_RECALL} >= {target} AND {prev_below_target}"
    ).selectExpr(*sql.names(by), *sql.aliased(metric_exprs))


def approximate_roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), max_gap: float = 0.004
) -> DataFrame:
    """Estimate ROC-AUC from binned scores, with guaranteed lower and upper bounds at most ``max_gap`` apart.

    Only pairs within a bin of several distinct scores add uncertainty. There are few bins, so the shuffle
    is small. Groups whose scores are too tightly clustered to meet ``max_gap`` are recomputed exactly.
    """
    log_odds = f"ln({numeric.clip('y_prob', 1e-12, None)} / {numeric.clip('1 - y_prob', 1e-12, None)})"
    approx_df = checkpoint(
        _bounded_roc_auc(
            drop_incomplete_scores(scored_df),
            f"floor({log_odds} * {BINS_PER_LOG_ODDS})",
            by,
        )
    )
    exceeds_max_gap = f"(auc_high - auc_low > {sql.literal(max_gap)}) IS TRUE"
    imprecise_df = approx_df.filter(exceeds_max_gap)
    if imprecise_df.isEmpty():
        return approx_df
    recompute_df = (
        join_lookup(
            drop_incomplete_scores(scored_df),
            imprecise_df.select(*sql.names(by)),
            by,
            "inner",
            nulls_match=True,
        )
        if by
        else drop_incomplete_scores(scored_df)
    )
    return approx_df.filter(f"NOT ({exceeds_max_gap})").unionByName(
        _bounded_roc_auc(recompute_df, "y_prob", by)
    )


def _bounded_roc_auc(
    scored_df: DataFrame, bin_expr: str, by: Sequence[str]
) -> DataFrame:
    bin_agg_exprs = {**_CLASS_COUNTS, "is_mixed": "min(y_prob) < max(y_prob)"}
    bins_df = aggregate(
        with_exprs(scored_df, {"_bin": bin_expr}), [*by, "_bin"], bin_agg_exprs
    )
    counts_df = with_running_totals(
        bins_df, ["-_bin"], {"positives": "positives", "negatives": "negatives"}, by
    )
    min_concordant_pairs = "sum(double(negatives) * (positives_so_far - IF(is_mixed, positives, positives / 2)))"
    max_concordant_pairs = (
        "sum(double(negatives) * (positives_so_far - IF(is_mixed, 0, positives / 2)))"
    )
    agg_exprs = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "approx_auc": _ROC_AUC,
        "auc_low": f"try_divide({min_concordant_pairs}, {_PAIRS})",
        "auc_high": f"try_divide({max_concordant_pairs}, {_PAIRS})",
    }
    return aggregate(counts_df, by, agg_exprs)


def calibration_curve(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate in equal-width, right-inclusive bins."""
    branches = [
        (f"y_prob <= {sql.literal((i + 1) / bins)}", str(i)) for i in range(bins - 1)
    ]
    binned_df = with_exprs(
        drop_incomplete_scores(scored_df),
        {"bin_no": sql.case_when(branches, str(bins - 1))},
    )
    agg_exprs = {
        "case_count": "count(*)",
        "mean_probability": "avg(y_prob)",
        "positive_share": "avg(y_true)",
    }
    return aggregate(binned_df, [*by, "bin_no"], agg_exprs)


def score_distribution(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Compute a density histogram for each true class over its own score range, including empty bins.

    A class with a single distinct score gets a range of width 1 centred on it.
    """
    group_keys = [*by, "y_true"]
    valid_df = drop_incomplete_scores(scored_df).select(
        *sql.names(group_keys), "y_prob"
    )
    ranges_df = aggregate(
        valid_df, group_keys, {"low": "min(y_prob)", "high": "max(y_prob)"}
    )
    bin_expr = f"IF(low = high, {bins // 2}, {numeric.equal_width_bin('y_prob', 'low', 'high', bins)})"
    binned_df = with_exprs(
        join_lookup(valid_df, ranges_df, group_keys, nulls_match=True),
        {"_bin": bin_expr},
    )
    agg_exprs = {
        "size": "count(*)",
        "counts": sql.array(f"count_if(_bin = {i})" for i in range(bins)),
    }
    histogram_df = aggregate(
        binned_df, [*group_keys, "low", "high"], agg_exprs
    ).selectExpr(
        "*",
        f"IF(low = high, 1D, high - low) / {bins} AS bin_width",
        "posexplode(counts) AS (bin_no, case_count)",
    )
    return histogram_df.selectExpr(
        *sql.names(group_keys),
        "bin_no",
        "IF(low = high, low - 0.5D, low) + (bin_no + 0.5D) * bin_width AS bin_center",
        "bin_width",
        "case_count",
        "try_divide(case_count, size * bin_width) AS density",
    )
