"""Score document quality with hierarchical empirical Bayes, combining a text classifier with site-level priors.

The classifier gives each text a log-likelihood ratio. Its prior is the fraction of good documents under the same
path, shrunk toward the host rate, which is in turn shrunk toward the corpus rate. The amount of shrinkage is
estimated from the data: the more sites vary, the more weight their own documents get. Texts are read once and
never shuffled, and even a large site only requires sum aggregations.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.kernels import iter_bytes, minimise_adam, sigmoid
from holdfast.llm.tables import balanced_sample
from holdfast.operators.lookups import join_lookup
from holdfast.runtime import checkpoint

# Bounds on the prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6

# ASCII character classes whose frequencies are used as features.
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".?",
    ",;:",
    "!",
    "#$%&*+<=>@\\^_`{|}~",
]
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES],
    dtype=float,
)


def text_statistics(text: bytes) -> np.ndarray:
    """Compute language-independent features for length, character distribution and repetition."""
    words, lines = text.split(), text.splitlines()
    counts = Counter(words)
    n_words = max(len(words), 1)
    n_bytes = max(len(text), 1)
    ratios = [
        *_CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        / n_bytes,
        1 - len(counts) / n_words,
        (max(counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
    ]
    return np.concatenate(
        [
            np.sqrt(ratios),
            np.log([n_words, n_bytes / n_words, n_words / max(len(lines), 1)]),
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over ``text_statistics`` for the log-likelihood ratio of good versus poor quality."""

    weights: np.ndarray
    intercept: float


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> QualityClassifier:
    """Fit a logistic regression on a class-balanced sample of at most ``sample_rows`` labels.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for poor); other rows are ignored. If several texts
    share an id, only one is used. If either class is missing, returns a classifier with all-zero coefficients.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sampled_labels = balanced_sample(
        valid_labels, "quality", "doc_id", sample_rows, max_strata=2
    )

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(map(text_statistics, iter_bytes(texts)), pa.list_(pa.float64()))

    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurized = labelled.select(
        "doc_id", "quality", extract_features("text").alias("statistics")
    )
    rows = sorted(
        featurized.groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
        .collect()
    )
    if len({row.quality for row in rows}) < 2:
        return QualityClassifier(np.zeros_like(text_statistics(b"")), 0.0)

    features = np.array([row.statistics for row in rows])
    is_good = np.array([row.quality for row in rows], dtype=float)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    inputs = np.column_stack([(features - mean) / std, np.ones(len(rows))])
    weights = minimise_adam(
        lambda w: inputs.T @ (sigmoid(inputs @ w) - is_good) + w / 2,
        0 * inputs[0],
        steps=500,
        rate=0.3,
    )
    # Subtract the sample's prior log-odds so that the model outputs only the text's log-likelihood ratio.
    prior_log_odds = math.log(is_good.mean() / (1 - is_good.mean()))
    return QualityClassifier(
        weights[:-1] / std,
        float(weights[-1] - weights[:-1] / std @ mean - prior_log_odds),
    )


def log_likelihood_ratio(text: Column | str, classifier: QualityClassifier) -> Column:
    """Return the classifier's log-likelihood ratio. Null or blank text cannot be good, so it scores ``-inf``."""

    def score_text(text: bytes) -> float:
        return (
            text_statistics(text) @ classifier.weights + classifier.intercept
            if text.strip()
            else -math.inf
        )

    return F.arrow_udf(
        lambda texts: pa.array(map(score_text, iter_bytes(texts)), pa.float64()),
        "double",
    )(text)


def with_site_priors(evidence: DataFrame, passes: int = 3) -> DataFrame:
    """Add ``host_rate``, ``path_rate`` and ``quality`` to rows of ``doc_id``, ``host``, ``path`` and ``evidence``.

    Each expectation-maximisation pass sums the documents' posterior probabilities by path and host, and uses the
    smoothed rates as the next priors. To avoid double counting, a document is excluded from its own ``path_rate``,
    and a path from its own ``host_rate``. A null host or path is treated as an ordinary group.
    """
    docs = checkpoint(
        evidence.selectExpr("doc_id", "struct(host, path) AS place", "evidence")
    )
    posterior = "1 / (1 + exp(-evidence) * (1 - {0}) / {0})".format
    current = docs.withColumn("prior", F.lit(0.5))
    for _ in range(passes):
        sums = current.groupBy("place", "prior").agg(
            F.count("*").alias("n"), F.expr(f"sum({posterior('prior')}) AS good")
        )
        with_rates = join_lookup(
            docs,
            _with_smoothed_rates(checkpoint(sums)),
            ["place"],
            "inner",
            row_id="doc_id",
        )
        current = with_rates.withColumn(
            "prior", F.expr("(good + strength * host_rate) / (n + strength)")
        )
    path_rate = f"(greatest(good - {posterior('prior')}, 0) + strength * host_rate) / (n - 1 + strength) AS path_rate"
    quality = f"{posterior('path_rate')} AS quality"
    return with_rates.selectExpr(
        "doc_id", "place.*", "evidence", "host_rate", path_rate, quality
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row, returning the ``with_site_priors`` columns and a ``keep`` flag for ``quality >= threshold``.

    ``path`` should identify a site section, such as the first URL path segment. Duplicate rows count separately.
    """
    evidence = log_likelihood_ratio("text", classifier).alias("evidence")
    scored = with_site_priors(
        docs.select("doc_id", host.alias("host"), path.alias("path"), evidence)
    )
    return scored.withColumn("keep", F.col("quality") >= threshold)


def _with_smoothed_rates(path_stats: DataFrame) -> DataFrame:
    """Add the leave-one-out ``host_rate`` and its prior ``strength`` to each path's ``n`` and ``good`` totals."""
    path_stats = path_stats.withColumn("site", F.struct("place.host"))
    host_stats = path_stats.groupBy("site").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    path_stats = join_lookup(path_stats, host_stats, ["site"], "inner", row_id="place")
    # Weighting each path by its fraction of the host's documents turns a sum over paths into a sum over hosts.
    terms = {
        "n": "n",
        "good": "good",
        "paths": "1",
        "hosts": "n / host_n",
        "path_squares": "good * good / n",
        "host_squares": "n * pow(host_good / host_n, 2)",
        "path_sizes": "n / host_n * n",
        "host_sizes": "double(n) * host_n",
    }
    [total] = path_stats.selectExpr(
        *(f"coalesce(sum({term}), 0) AS {name}" for name, term in terms.items())
    ).collect()
    rate = (total.good + 1) / (total.n + 2)
    between_hosts = total.host_squares - total.good**2 / max(total.n, 1)
    host_strength = _estimate_prior_strength(
        rate,
        between_hosts,
        total.hosts - 1,
        total.n - total.host_sizes / max(total.n, 1),
    )
    within_hosts = total.path_squares - total.host_squares
    path_strength = _estimate_prior_strength(
        rate, within_hosts, total.paths - total.hosts, total.n - total.path_sizes
    )

    # The uncertainty of a path's prior combines between-path variance and the estimation error of the host rate.
    effective_host_n = f"(host_n - n + {host_strength}D)"
    return path_stats.selectExpr(
        "place",
        "prior",
        "n",
        "good",
        f"(greatest(host_good - good, 0) + {host_strength * rate}D) / {effective_host_n} AS host_rate",
        f"1 / (1 / {path_strength}D + 1 / {effective_host_n}) AS strength",
    )


def _estimate_prior_strength(
    rate: float, sum_of_squares: float, degrees_of_freedom: float, effective_rows: float
) -> float:
    """Estimate beta prior strength by the method of moments, from between-group variance beyond sampling noise."""
    excess = sum_of_squares / (rate * (1 - rate)) - degrees_of_freedom
    if excess <= 0 or degrees_of_freedom < 0.5:
        return MAX_STRENGTH
    return min(max(effective_rows / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
