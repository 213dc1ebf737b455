import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import personal_data, personal_spans, queries

# All names, numbers and addresses in this file are synthetic test data.
PII_CASES = [
    ("Yesterday {} wrote back.", "person", "Maria Schmidt"),
    ("Signed by Dr. {} today.", "person", "Quorn Vexley"),
    ("You can call {} at night.", "local_phone", "(212) 555-0142"),
    ("The SSN is {}.", "national_id", "219-09-9999"),
    ("🙂 born on {} in town", "birth_date", "1984-03-27"),
    ("Pay to {} soon.", "account", "DE89 3704 0044 0532 0130 00"),
    ("They live at {} now.", "address", "12 Maple Street"),
    ("Just write to {} please.", "spelled_email", "quorn at example dot org"),
]
NON_PII_TEXTS = [
    "This work is under the General Public License.",
    # Format and context votes conflict on the first number. Context wins because it is accurate on the serial number.
    "See invoice 555-201-7788 and order 48213377.",
    "It has the serial 123456789.",
    "It was released 2019-05-02, after the years 1914-1918 were forgotten.",
    "The Apache License and Random Words stay.",
]
TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "1",
    "25",
    "300",
    "0007",
    "4111 1111",
    "11111111",
    "1.2.3",
]


def reference_spans(text):
    """Return the PII spans that match conventional regexes and pass validation."""

    def get_reversed_digits(value):
        return [int(char) for char in value if char.isdigit()][::-1]

    def passes_luhn(digits):
        return (
            sum(digits[::2]) + sum(2 * n - 9 * (n > 4) for n in digits[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 16 <= len(get_reversed_digits(s)) <= 19
            and passes_luhn(get_reversed_digits(s)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 8 <= len(get_reversed_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_high_confidence_spans_are_leftmost_valid_matches(text):
    assert [
        span[:3] for span in personal_spans.candidates(text) if span.certain
    ] == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "a@", "1.", "+1 ", "Ab ", "x dot "])
def test_detects_email_after_long_repeated_prefix(unit):
    text = unit * 200_000 + " ; ann@example.org"
    assert ("email", len(text) - 15, len(text)) in [
        span[:3] for span in personal_spans.candidates(text)
    ]


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < accuracy, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = personal_data.estimate_labeler_accuracies(
        patterns, counts, np.zeros(len(counts), dtype=bool)
    )
    assert estimated == pytest.approx(accuracy, abs=0.03)


def test_classifier_detects_pii_without_false_positives(documents):
    texts = (
        [template.format(value) for template, _, value in PII_CASES]
        + NON_PII_TEXTS * 20
        + [None, ""]
    )
    docs_df = documents([(None, text) for text in texts])
    classifier = personal_data.fit_span_classifier(docs_df)
    rows = docs_df.select(personal_data.detect_pii_spans("text", classifier)).collect()
    actual = [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, (spans,) in zip(texts, rows)
    ]
    assert actual == [[(kind, value)] for _, kind, value in PII_CASES] + [[]] * (
        len(texts) - len(PII_CASES)
    )
    assert set(classifier.reliabilities) == {
        labeler.__name__ for labeler in personal_spans.LABELERS
    }


def test_classifier_fit_on_empty_input_detects_high_confidence_spans(documents):
    classifier = personal_data.fit_span_classifier(documents([]))
    assert classifier.spans("Maria Schmidt, 10.0.0.1", threshold=0.5) == [
        ("ip", 15, 23, 1.0)
    ]


def test_stored_documents_match_reference_spans_and_prose_is_not_flagged(
    spark, small_dir, stored
):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, small_dir).collect()
    }
    for doc in stored("documents"):
        row, spans = rows_by_doc_id[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in personal_spans.HIGH_CONFIDENCE_PII_KINDS
        ]
        assert row.spans.startswith(",".join(serialized_spans))
        assert not row.spans or re.search(r"\d", doc["text"])
