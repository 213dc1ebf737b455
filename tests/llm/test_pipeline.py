from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm.tokens import Vocabulary
from tests.llm import brute_force

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, frame, with_clashes, stored, tmp_path
):
    unique_docs = {
        doc["text"][400:440]: doc
        for doc in stored("documents")[:120]
        if 600 < len(doc["text"]) < 3_000
    }
    prose_docs = [
        (doc["text"], doc["lang"])
        for doc in unique_docs.values()
        if "=" not in doc["text"]
    ]
    fingerprints = [brute_force.fingerprint(text) for text, _ in prose_docs]
    clean_docs = [
        row
        for i, row in enumerate(prose_docs)
        if all((fingerprints[i] ^ other).bit_count() > 4 for other in fingerprints[:i])
    ]
    (contaminated_text, _), (base_text, _), *clean_docs = clean_docs
    # The token is a dummy value, not a real credential.
    secret = 'token = "9f3b07c41de85a62f0b7d93c58e1a4260cd7fb35"'
    rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in enumerate(clean_docs)
    ]
    dirty_texts = [
        None,
        "",
        "12 34",
        clean_docs[0][0],
        clean_docs[1][0].replace(" ", "  "),
        contaminated_text,
        f"{base_text} {secret}",
    ]
    rows += [
        rows[2],
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(dirty_texts, start=1_000)
        ),
    ]
    with_clashes(frame(SCHEMA, rows)).write.parquet(f"{tmp_path}/documents.parquet")
    frame(
        "item_id bigint, text string", [(1, contaminated_text[200:600])]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    token_ids_by_doc_id = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids_by_doc_id[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_str(Vocabulary.read().definition)
    expected = {doc_id: text for doc_id, (text, _) in enumerate(clean_docs)} | {
        1_006: f'{base_text} token = "[SECRET]"'
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc_id.items()
    } == expected


def test_stages_accept_empty_input_and_preserve_schema(
    spark, frame, with_clashes, small_dir
):
    docs_df = with_clashes(frame(SCHEMA, []))
    results = [stage(spark, docs_df, small_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
