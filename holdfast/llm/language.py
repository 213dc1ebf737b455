"""Hierarchical language identification: predict the family, then the language within it.

Each level uses one-vs-one linear support vector machines (SVMs) over the character n-grams of the full text.
Each SVM within a family is trained on only two languages, so its weights focus on the features that distinguish
closely related languages. Prediction is a single pass with no shuffle.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.kernels import iter_texts
from holdfast.llm.tables import balanced_sample

UNDETERMINED = "und"
DEFAULT_MIN_SCORE = 0.2
MAX_LANGUAGES = 200
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
CHARACTERS_AT_ONCE = 1 << 18
SVM_COST = 10.0
MAX_EPOCHS = 20

# ISO 639-1 codes by language family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms su tl",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}


def hash_ngrams(text: str) -> np.ndarray:
    """Return the distinct character n-gram hashes after lowercasing and replacing ASCII non-letters with spaces."""
    padded = f" {text.lower()} "
    seen = np.zeros(1 << FEATURE_BITS, dtype=bool)
    for start in range(0, len(padded), CHARACTERS_AT_ONCE):
        chunk = padded[start : start + CHARACTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1]
        codepoints = np.frombuffer(chunk.encode("utf-32-le"), dtype=np.uint32).copy()
        codepoints[
            (codepoints < ord("a")) | ((codepoints > ord("z")) & (codepoints < 128))
        ] = ord(" ")
        hashes = np.ones(len(codepoints) + 1, dtype=np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ codepoints[offset:]) * np.uint32(0x9E3779B1)
            seen.put(hashes >> (32 - FEATURE_BITS), True)
    return np.flatnonzero(seen)


def fit_linear_svm(
    positives: Sequence[np.ndarray], negatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit a linear SVM on L2-normalised binary n-gram features and return its weights.

    The squared hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008).
    """
    examples = [
        (row, sign / math.sqrt(len(row)))
        for sign, rows in ((1, positives), (-1, negatives))
        for row in rows
    ]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    diagonal = 0.5 / SVM_COST
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(examples)):
            row, value = examples[index]
            gradient = (
                value * float(weights.take(row).sum()) - 1 + diagonal * duals[index]
            )
            if step := max(-gradient / (1 + diagonal), -duals[index]):
                duals[index] += step
                weights[row] += step * value
                max_step = max(max_step, abs(step))
        if max_step < 0.05:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one linear SVM for each pair of classes in ``names``."""

    names: list[str]
    machines: dict[tuple[str, str], np.ndarray]

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its minimum pairwise margin, which also breaks ties."""
        margins = {name: [math.inf] for name in self.names}
        for (positive_class, negative_class), weights in self.machines.items():
            margin = float(weights.take(features).sum()) / math.sqrt(len(features))
            margins[positive_class].append(margin)
            margins[negative_class].append(-margin)
        best_class = max(
            margins,
            key=lambda name: (
                sum(margin > 0 for margin in margins[name]),
                min(margins[name]),
            ),
        )
        return best_class, min(margins[best_class])


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def identify(self, text: str) -> tuple[str, float, str | None]:
        """Return the predicted language, score and family for a text."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        features = hash_ngrams(text)
        family, family_margin = self.families.winner(features)
        language, language_margin = self.languages[family].winner(features)
        return (
            language,
            max(math.tanh(2 * min(family_margin, language_margin)), 0.0),
            family,
        )


def fit_language_model(
    labelled: DataFrame,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    sample_rows: int = 6_000,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using at most ``sample_rows`` distinct texts balanced across languages.

    Rows with no language label or no letters are ignored. A language missing from ``family_by_language`` is
    treated as its own family. With no usable training data, the model predicts ``und`` for every text.
    """
    valid_df = labelled.select("lang", "text").filter(F.col("text").rlike(r"\p{L}"))
    sample_df = balanced_sample(valid_df, "lang", "text", sample_rows, MAX_LANGUAGES)

    def fit_classifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = defaultdict(lambda: defaultdict(list))
        for batch in batches:
            for language, text in zip(
                batch["lang"].tolist(), iter_texts(batch["text"]), strict=True
            ):
                features = hash_ngrams(text).astype(np.int32)
                family = family_by_language.get(language, language)
                examples[None][family].append(features)
                examples[family][language].append(features)
        for family, by_class in examples.items():
            svms = [
                fit_linear_svm(by_class[a], by_class[b])
                for a, b in itertools.combinations(sorted(by_class), 2)
            ]
            weights = pa.array([svms], pa.list_(pa.list_(pa.float32())))
            yield pa.record_batch(
                {
                    "family": pa.array([family], pa.string()),
                    "names": [sorted(by_class)],
                    "w": weights,
                }
            )

    # Train on the bounded sample in a single task and collect only the weights to the driver.
    # A null family identifies the top-level family classifier.
    weights_df = sample_df.coalesce(1).mapInArrow(
        fit_classifiers, "family string, names array<string>, w array<array<float>>"
    )
    classifiers = {
        family: OneVsOneClassifier(
            names,
            dict(zip(itertools.combinations(names, 2), np.float32(svms), strict=True)),
        )
        for family, names, svms in weights_df.collect()
    }
    return LanguageModel(classifiers.pop(None, OneVsOneClassifier([], {})), classifiers)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Predict the language of ``text`` as a struct of ``lang_pred``, ``score`` and ``family``.

    The score is derived from the smallest margin across both levels: 0 on a decision boundary (e.g. for an unseen
    script) and close to 1 far from all boundaries. Text that is null or has no letters returns ``und`` with a
    score of 0. Exact ties are broken alphabetically.
    """
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "family": pa.string()}
    )

    @F.arrow_udf("lang_pred string, score double, family string")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.identify, iter_texts(texts)), result_type)

    return identify(text)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = DEFAULT_MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows with an identified language scoring at least ``min_score``, optionally limited to ``languages``."""
    is_allowed = F.col("found.lang_pred") != UNDETERMINED
    if languages is not None:
        is_allowed &= F.col("found.lang_pred").isin(*languages)
    predictions_df = docs.select(
        F.struct("*").alias("row"), predict_language("text", model).alias("found")
    )
    return predictions_df.filter(
        is_allowed & (F.col("found.score") >= min_score)
    ).select("row.*")
