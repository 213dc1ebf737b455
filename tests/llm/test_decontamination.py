from collections import Counter

import pytest

from holdfast.llm import decontamination, phrase_index
from tests.llm import brute_force

BENCHMARK_TEXT = " ".join(f"q{i}" for i in range(20))
THIRTEEN_GRAM = " ".join(BENCHMARK_TEXT.split()[3:16])
BENCHMARK_ITEMS = [
    (10, BENCHMARK_TEXT),
    (9, THIRTEEN_GRAM),
    (9, THIRTEEN_GRAM),
    (2, "Échec, et mat!"),
    (3, "la " * 13),
    (4, "!?"),
    (5, None),
]
BENCHMARK_ITEMS += [(None, "nameless item")]
ROWS = [
    (1, f"Before. {BENCHMARK_TEXT.upper().replace(' ', ', ')} after"),
    (2, " ".join(BENCHMARK_TEXT.split()[:12])),
    (3, "filler " * 247 + THIRTEEN_GRAM),
    (4, "filler " * 248 + THIRTEEN_GRAM),
    (5, "échec et mat, ÉCHEC_ET-MAT"),
    (5, "échec et mat, ÉCHEC_ET-MAT"),
    (5, "the same id with a clean text"),
    (None, "a nameless item"),
    (6, None),
    (7, ""),
    (8, "la " * 20_000 + "filler " * 50_000 + BENCHMARK_TEXT),
    (9, THIRTEEN_GRAM.replace("q9", "q8")),
]


@pytest.fixture(scope="module")
def benchmark_items(frame, with_clashes):
    return with_clashes(frame("item_id bigint, text string", BENCHMARK_ITEMS))


def test_contamination_matches_brute_force_on_edge_cases(
    documents, benchmark_items, as_if_huge
):
    result_df = decontamination.measure_contamination(documents(ROWS), benchmark_items)
    expected = [
        (doc_id, *brute_force.measure_overlap(text, BENCHMARK_ITEMS))
        for doc_id, text in ROWS
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
    assert [row[-1] for row in expected[:5]] == [True, False, True, False, True]


def test_only_contaminated_rows_are_dropped(documents, benchmark_items):
    clean_rows = [
        row
        for row in ROWS
        if not brute_force.measure_overlap(row[1], BENCHMARK_ITEMS)[-1]
    ]
    result_df = decontamination.drop_contaminated(documents(ROWS), benchmark_items)
    assert Counter(result_df.collect()) == Counter(documents(clean_rows).collect())


def test_empty_benchmark_produces_no_matches(documents, benchmark_items):
    result_df = decontamination.measure_contamination(
        documents(ROWS[:1]), benchmark_items.limit(0)
    )
    assert result_df.collect() == [(1, 22, 0, [], False)]


def test_saved_index_returns_exact_and_proximity_matches(
    spark, frame, documents, tmp_path
):
    texts = [
        "x quick brown fox",
        "quick and brown fox",
        "brown quick fox",
        "quick a b c brown fox",
        "quick brown",
    ]
    docs_df = documents(list(enumerate(texts)))
    phrase_index.build_index(docs_df, f"{tmp_path}/index")
    postings_df = spark.read.parquet(f"{tmp_path}/index")
    assert postings_df.count() == sum(len(text.split()) for text in texts)

    phrases_df = frame(
        "phrase array<string>", [[["quick", "brown", "fox"]], [["quick", "zebra"]]]
    )
    result_df = phrase_index.find_phrases(docs_df, postings_df, phrases_df, slop=1)
    matches = result_df.select("key.doc_id", "start", "end", "displacement").collect()
    assert sorted(matches) == [(0, 1, 4, 0), (1, 0, 4, 1), (2, 0, 3, 1)]
