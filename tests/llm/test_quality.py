import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import quality, queries

EVIDENCE_SCHEMA = "doc_id bigint, host string, path string, evidence double"


def make_section_rows(host, path, num_high_quality, num_low_quality):
    """Build rows with strong positive or negative evidence, plus one neutral row with doc_id 0."""
    return [
        (0, host, path, 0.0),
        *[(1, host, path, 8.0)] * num_high_quality,
        *[(2, host, path, -8.0)] * num_low_quality,
    ]


def test_site_priors_score_neutral_documents_with_shrinkage_for_sparse_sites(frame):
    rows = (
        make_section_rows("good", "a", 190, 10)
        + make_section_rows("poor", "a", 10, 190)
        + make_section_rows("poor", "new", 0, 0)
    )
    rows += make_section_rows("mixed", "articles", 90, 10) + make_section_rows(
        "mixed", "forum", 10, 90
    )
    rows += make_section_rows("sparse", "a", 0, 2) + make_section_rows(None, None, 0, 0)
    scored_rows = quality.with_site_priors(frame(EVIDENCE_SCHEMA, rows)).collect()
    neutral_doc_scores = {
        (row.host, row.path): row.quality for row in scored_rows if row.doc_id == 0
    }
    assert len(scored_rows) == len(rows)
    assert neutral_doc_scores["good", "a"] == pytest.approx(0.95, abs=0.02)
    assert (
        neutral_doc_scores["mixed", "articles"] > 0.85
        and neutral_doc_scores["mixed", "forum"] < 0.15
    )
    assert (
        neutral_doc_scores["poor", "new"]
        < 0.1
        < neutral_doc_scores["sparse", "a"]
        < 0.45
    )
    assert neutral_doc_scores[None, None] == pytest.approx(0.5, abs=0.02)
    assert all(
        (row.quality > 0.5) == (row.evidence > 0) for row in scored_rows if row.doc_id
    )


def test_site_priors_shrink_to_corpus_mean_when_differences_are_noise(frame):
    rng = np.random.default_rng(0)
    rows = [
        (n, f"host{n % 100}", str(n % 3), 8.0 if rng.random() < 0.7 else -8.0)
        for n in range(2_000)
    ]
    rates = [
        row.path_rate
        for row in quality.with_site_priors(
            frame(EVIDENCE_SCHEMA, rows), passes=1
        ).collect()
    ]
    assert 0.6 < min(rates) and max(rates) < 0.8


def test_predicts_holdout_labels_and_scores_edge_case_rows(
    spark, small_dir, frame, with_clashes
):
    docs_df, labels_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    classifier = quality.fit_quality_classifier(
        docs_df, labels_df.filter("doc_id % 3 != 0")
    )
    edge_cases = [(-1, None), (-1, None), (-2, " "), (None, "spam " * 200_000)]
    input_df = with_clashes(
        docs_df.unionByName(
            frame("doc_id bigint, text string", edge_cases), allowMissingColumns=True
        )
    )
    scored_rows = quality.score_quality(
        input_df, classifier, F.col("source"), F.col("lang")
    ).collect()
    predictions = {row.doc_id: row.keep for row in scored_rows}
    assert len(scored_rows) == docs_df.count() + 4 and all(
        0 <= row.quality <= 1 for row in scored_rows
    )
    assert [predictions[doc_id] for doc_id in (-1, -2, None)] == [False] * 3
    assert (
        np.mean(
            [
                predictions[row.doc_id] == row.quality
                for row in labels_df.filter("doc_id % 3 = 0").collect()
            ]
        )
        > 0.96
    )


def test_single_class_labels_yield_zero_log_likelihood_ratio(frame, documents):
    labels_df = frame(
        "doc_id bigint, quality int", [(1, 1), (1, 1), (2, None), (None, 0)]
    )
    docs_df = documents([(1, "Some text."), (1, "The same id."), (2, None)])
    evidence = quality.log_likelihood_ratio(
        "text", quality.fit_quality_classifier(docs_df, labels_df)
    )
    assert [row[0] for row in docs_df.select(evidence).collect()] == [0, 0, -math.inf]


def test_empty_input_returns_no_scores(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert queries.document_quality(spark, str(tmp_path)).isEmpty()
