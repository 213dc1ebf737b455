"""Finding personal data without hand-made labels, by weak supervision (Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span of the corpus. Spark counts the patterns of
votes, expectation-maximisation estimates from the counts how reliable each labeler is, and the resulting soft
labels train a span classifier that also knows the shapes and words of the spans. Texts are never shuffled.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.kernels import iter_texts, minimise_adam, sigmoid
from holdfast.llm.personal_spans import (
    HIGH_CONFIDENCE_PII_KINDS,
    PII_KINDS,
    LABELERS,
    Candidate,
    candidates,
)
from holdfast.llm.tables import balanced_sample
from holdfast.runtime import collect_bounded, checkpoint

MAX_VOTE_PATTERNS = 20_000
# Before any evidence, a labeler counts as having been right in this share of so many votes.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20
EM_STEPS = 200
WEIGHT_PENALTY = 0.1

Labeler = Callable[[Candidate], int]


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, certain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each labeler's accuracy, and each pattern's chance of being personal data (Dawid and Skene, 1979).

    ``votes`` has a row for each pattern, seen ``counts`` times. The ``certain`` patterns are known to be personal
    data, and one without any vote in favour is taken for ordinary text. No labeler counts as worse than chance.
    """
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    ayes = votes > 0
    noes = votes < 0
    # A vote that stands alone says nothing about its labeler.
    informative = counts * (certain | ((ayes | noes).sum(axis=1) > 1))
    for _ in range(EM_STEPS):
        chance = np.where(
            certain, 1.0, sigmoid(votes @ np.log(accuracy / (1 - accuracy)))
        )
        right = (informative * chance) @ ayes + (informative * (1 - chance)) @ noes
        accuracy = (right + PRIOR_VOTES * PRIOR_ACCURACY) / (
            informative @ (ayes | noes) + PRIOR_VOTES
        )
        accuracy = accuracy.clip(0.5, 0.999)
    return accuracy, chance * (certain | ayes.any(axis=1))


def featurise_span(
    span: Candidate, labelers: Sequence[Labeler]
) -> tuple[list[int], list[str]]:
    """The votes on a span, and its features for the classifier."""
    votes = [labeler(span) for labeler in labelers]
    shape = re.sub(r"\d", "9", re.sub(r"[^\W\d_]+", "a", span.value))
    places = {
        "in": span.words,
        "before": span.before,
        "after": span.after,
        "shape": [shape],
        "is": [""],
    }
    features = {
        f"{span.kind} {place} {word}"
        for place, words in places.items()
        for word in words
    }
    return votes, sorted(
        features
        | {f"vote {number} {vote}" for number, vote in enumerate(votes) if vote}
    )


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic ``weights`` by feature, and the estimated ``reliabilities`` of the labelers that taught it."""

    labelers: Sequence[Labeler]
    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self, span: Candidate) -> float:
        """The chance that a candidate is personal data."""
        if span.certain:
            return 1.0
        return float(
            sigmoid(
                sum(
                    self.weights.get(feature, 0.0)
                    for feature in featurise_span(span, self.labelers)[1]
                )
            )
        )

    def spans(self, text: str, threshold: float) -> list[tuple[str, int, int, float]]:
        """The certain spans, and of the others above ``threshold`` the likeliest that do not overlap."""
        scored = sorted(
            ((self.probability(span), span) for span in candidates(text)),
            key=lambda pair: -pair[0],
        )
        chosen, taken = [], bytearray(len(text))
        for probability, (kind, start, end, certain, *_) in scored:
            if certain or (probability > threshold and 1 not in taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                chosen.append((kind, start, end, probability))
        return sorted(chosen, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def fit_span_classifier(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, sample_rows: int = 20_000
) -> SpanClassifier:
    """Estimate the reliabilities from all candidates in ``text``, and train on at most ``sample_rows`` of them.

    The sample is shared evenly among the patterns of votes, so a rare kind of span is not crowded out.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.struct(
            {
                "kind": pa.string(),
                "votes": pa.list_(pa.int8()),
                "features": pa.list_(pa.string()),
            }
        )
        for batch in batches:
            spans = (
                span for text in iter_texts(batch["text"]) for span in candidates(text)
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(
                    [(s.kind, *featurise_span(s, labelers)) for s in spans], fields
                )
            )

    schema = "kind string, votes array<tinyint>, features array<string>"
    voted = checkpoint(docs.select("text").mapInArrow(vote, schema))
    patterns = sorted(
        collect_bounded(
            voted.groupBy("kind", "votes").count(),
            MAX_VOTE_PATTERNS,
            "patterns of votes",
        )
    )
    accuracy, chances = estimate_labeler_accuracies(
        np.array([pattern.votes for pattern in patterns]).reshape(-1, len(labelers)),
        np.array([pattern["count"] for pattern in patterns]),
        np.array(
            [pattern.kind in HIGH_CONFIDENCE_PII_KINDS for pattern in patterns],
            dtype=bool,
        ),
    )
    chance_of = {
        (kind, *votes): chance
        for (kind, votes, _), chance in zip(patterns, chances, strict=True)
    }
    sample = balanced_sample(
        voted, "struct(kind, votes)", "features", sample_rows, MAX_VOTE_PATTERNS
    ).collect()
    weights = _fit_logistic_weights(
        [row.features for row in sample],
        [chance_of[row.kind, *row.votes] for row in sample],
    )
    names = [labeler.__name__ for labeler in labelers]
    return SpanClassifier(
        labelers, dict(zip(names, accuracy.tolist(), strict=True)), weights
    )


def detect_pii_spans(
    text: Column | str, classifier: SpanClassifier, threshold: float = 0.5
) -> Column:
    """An array of ``kind``, ``start``, ``end`` and ``probability``, in the order of ``KINDS`` and then of start.

    Positions are code points, and the end is exclusive. Well-formed e-mail addresses, IP addresses, card numbers
    and international phone numbers are always included, each kind leftmost first; the classifier adds the other
    kinds, the first on ties. A null text has no spans.
    """
    span = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )

    @F.arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
    )
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [classifier.spans(text, threshold) for text in iter_texts(texts)],
            pa.list_(span),
        )

    return find(text)


def _fit_logistic_weights(
    examples: Sequence[Sequence[str]], targets: Sequence[float]
) -> dict[str, float]:
    """Logistic regression on sets of features, with soft labels."""
    if not examples:
        return {}
    numbers: dict[str, int] = {}
    columns = np.array(
        [
            numbers.setdefault(feature, len(numbers))
            for features in examples
            for feature in features
        ]
    )
    rows = np.repeat(np.arange(len(examples)), list(map(len, examples)))
    wanted = np.array(targets)
    # Votes carry over to new texts better than single words do, so their weights are held back less.
    penalty = np.array(
        [
            WEIGHT_PENALTY / (20 if feature.startswith("vote") else 1)
            for feature in numbers
        ]
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = sigmoid(np.bincount(rows, weights[columns])) - wanted
        return np.bincount(columns, errors[rows]) + penalty * weights

    return dict(
        zip(
            numbers,
            minimise_adam(
                gradient, np.zeros(len(numbers)), steps=400, rate=0.2
            ).tolist(),
            strict=True,
        )
    )
