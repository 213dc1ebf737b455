"""Binary classification metrics computed from the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``.

Counts are multiplied as doubles to avoid overflow on billions of rows.
"""

from holdfast.functions.numeric import clip, ratio

EPSILON = 2.0**-52

TOTAL_COUNT = "(tp + fp + fn + tn)"
_DETERMINANT = "(double(tp) * tn - double(fp) * fn)"

CONFUSION_METRICS = {
    "accuracy": ratio("tp + tn", TOTAL_COUNT),
    "precision": ratio("tp", "tp + fp"),
    "recall": ratio("tp", "tp + fn"),
    "f1": ratio("2 * tp", "2 * tp + fp + fn"),
    "mcc": ratio(
        _DETERMINANT, "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
    ),
    # Cohen's kappa, (observed - expected) / (1 - expected), expanded to avoid catastrophic cancellation near 1.
    "kappa": f"try_divide(2 * {_DETERMINANT}, double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))",
}

# Aggregate expressions over the ``y_true`` and ``y_prob`` columns.
LOSSES = {
    "brier": "avg((y_prob - y_true) * (y_prob - y_true))",
    "log_loss": f"avg(-ln({clip('IF(y_true = 1, y_prob, 1 - y_prob)', EPSILON, 1 - EPSILON)}))",
}
