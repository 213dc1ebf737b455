import zlib

import numpy as np
import pytest

from holdfast.llm import language, queries

SENTENCES = {
    "en": [
        "the weather is nice and the children are playing",
        "this is the house that they built with their hands",
    ],
    "de": [
        "das wetter ist schön und die kinder spielen",
        "dies ist das haus das sie mit ihren händen gebaut haben",
    ],
    "es": [
        "el tiempo es bueno y los niños están jugando",
        "esta es la casa que construyeron con sus manos",
    ],
    "pt": [
        "o tempo está bom e as crianças estão brincando",
        "esta é a casa que eles construíram com as mãos",
    ],
    "xx": ["zxq zxq qqxz xzzq", "qqxz zqx xzzq zxq"],
}


@pytest.fixture(scope="module")
def model(frame, with_clashes):
    rows = [(text, lang) for lang, texts in SENTENCES.items() for text in texts]
    edge_case_rows = [(None, "fi"), ("123", "fi"), ("no label", None), *[rows[0]] * 50]
    return language.fit_language_model(
        with_clashes(frame("text string, lang string", rows + edge_case_rows))
    )


def test_classifiers_compare_only_families_or_languages_within_a_family(model):
    assert model.families.names == ["germanic", "romance", "xx"]
    pairs = {
        family: list(classifier.machines)
        for family, classifier in model.languages.items()
    }
    assert pairs == {"germanic": [("de", "en")], "romance": [("es", "pt")], "xx": []}


def test_linear_svm_converges_to_unit_margin():
    positives, negatives = (
        [language.hash_ngrams(text) for text in SENTENCES[lang]]
        for lang in ("es", "pt")
    )
    weights = language.fit_linear_svm(positives, negatives)
    margins = [weights[row].sum() / np.sqrt(len(row)) for row in positives + negatives]
    assert margins == pytest.approx([1, 1, -1, -1], abs=0.15)


def test_ngram_hashes_are_independent_of_chunk_size(monkeypatch):
    expected = language.hash_ngrams(SENTENCES["de"][1])
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(language.hash_ngrams(SENTENCES["de"][1]), expected)


def test_tie_resolves_to_first_class():
    classifier = language.OneVsOneClassifier(
        ["a", "b"], {("a", "b"): np.zeros(1 << language.FEATURE_BITS)}
    )
    assert classifier.winner(language.hash_ngrams("text")) == ("a", 0)


def test_handles_edge_case_texts_and_filters_out_unidentified_rows(model, documents):
    padded_text = "12 " * 200_000 + SENTENCES["pt"][0]
    texts = [
        None,
        "",
        "12 !?",
        "日本語",
        padded_text,
        "DIE KINDER SPIELEN",
        "DIE KINDER SPIELEN",
    ]
    docs_df = documents(
        [(None if i == 4 else min(i, 5), text) for i, text in enumerate(texts)]
    )
    predictions = [
        row[0]
        for row in docs_df.select(language.predict_language("text", model)).collect()
    ]
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0)] * 3
    assert (
        predictions[3].lang_pred in SENTENCES
        and predictions[3].score < language.DEFAULT_MIN_SCORE
    )
    assert [row.lang_pred for row in predictions[4:]] == ["pt", "de", "de"]
    assert (
        language.filter_by_language(docs_df, model).collect() == docs_df.collect()[4:]
    )
    assert language.filter_by_language(docs_df, model, languages=["de"]).count() == 2


def test_empty_training_set_predicts_undetermined(frame, documents):
    model = language.fit_language_model(frame("text string, lang string", []))
    assert model.identify("some words") == ("und", 0, None)
    assert language.filter_by_language(documents([]), model).isEmpty()


def test_accuracy_on_held_out_documents(spark, small_dir, stored):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored("documents")}
    rows = queries.language_predictions(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
