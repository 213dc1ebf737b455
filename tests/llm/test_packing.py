import itertools
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import packing, queries, tokens

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "word",
    "'s",
    "é",
    "日本",
    "あ",
    "🙂",
    ".",
    "12",
    "<",
    "<|endoftext|>",
]
ROWS = [
    (None, "A text without an id."),
    (1, None),
    (2, ""),
    (3, "One sentence. Another one! A third?\nA new line."),
    (3, "One sentence. Another one! A third?\nA new line."),
    (4, "no end in sight " * 3_000),
    (5, "x" * 20_000),
    *((i, f"Sentence number {i} is here. " * (i % 9)) for i in range(6, 300)),
]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.Vocabulary.read())


def reference_token_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_sequences_are_gapless(pieces, window):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoder, texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert [ids.tolist() for ids in encoder.encode(sliced)] == [
        reference_token_ids(encoder, text) for text in texts
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.Vocabulary.read(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_find_optimal_cuts_minimizes_cost(steps):
    positions = [0, *itertools.accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else 1e9
            for a, b in itertools.pairwise(cuts)
        )

    candidates = (
        inner
        for count in range(len(steps))
        for inner in itertools.combinations(positions[1:-1], count)
    )
    optimal_cuts = packing.find_optimal_cuts(
        positions, list(penalties.values()), window=10
    )
    assert (optimal_cuts[0], optimal_cuts[-1]) == (0, positions[-1])
    assert compute_cost(optimal_cuts) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_packs_edge_case_rows_in_order_regardless_of_partitioning(
    encoder, documents, monkeypatch
):
    monkeypatch.setattr(packing, "RUN_TOKENS", 500)
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 1_000)
    rule = packing.PackingRule(window=64, shard_bytes=4_000)
    packed_df = packing.pack_documents(
        documents(ROWS[::-1]).repartition(3), encoder.vocabulary, rule
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    expected = [[*reference_token_ids(encoder, text), 0] for _, text in ROWS]
    assert np.frombuffer(
        b"".join(piece.ids for piece in pieces), "<u4"
    ).tolist() == list(itertools.chain(*expected))
    doc_token_counts = [
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ]
    assert doc_token_counts == [
        (doc_id, len(ids)) for (doc_id, _), ids in zip(ROWS, expected)
    ]
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3
    sequence_lengths = assert_sequences_are_gapless(pieces, 64)

    repacked_df = packing.pack_documents(documents(ROWS), encoder.vocabulary, rule)
    assert repacked_df.orderBy("sequence_id", "offset").collect() == pieces
    for sequence in packing.assemble_sequences(packed_df, 64, padding_id=7).collect():
        content = b"".join(
            piece.ids for piece in pieces if piece.sequence_id == sequence.sequence_id
        )
        assert sequence.ids == content + b"\7\0\0\0" * (
            64 - sequence_lengths[sequence.sequence_id]
        )


@pytest.mark.parametrize(
    "repeated", [(7, "The same row again. And again."), (None, None)]
)
def test_distributes_duplicate_rows_across_shards_regardless_of_partitioning(
    encoder, documents, repeated
):
    rows = [repeated] * 6_000 + [(i, f"Text number {i}.") for i in range(8, 40)]
    rule = packing.PackingRule(
        window=64, shard_bytes=500 * (len(repeated[1] or "") + 1)
    )
    pieces, repartitioned_pieces = (
        packing.pack_documents(docs_df, encoder.vocabulary, rule)
        .orderBy("sequence_id", "offset")
        .collect()
        for docs_df in (documents(rows), documents(rows[::-1]).repartition(5))
    )
    expected = [
        token_id
        for _, text in rows
        for token_id in (*reference_token_ids(encoder, text), 0)
    ]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == expected
    )
    assert [piece.doc_id for piece in pieces if piece.start == 0] == [
        doc_id for doc_id, _ in rows
    ]
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in pieces).values())
        < len(pieces) / 8
    )
    assert_sequences_are_gapless(pieces, 64)
    assert repartitioned_pieces == pieces


def test_splits_at_sentence_boundaries_when_no_extra_sequence_is_needed(
    encoder, documents
):
    docs_df = documents(
        [(1, "This sentence has exactly seven words. " * 9 + "The end.")]
    )
    pieces = packing.pack_documents(
        docs_df, encoder.vocabulary, packing.PackingRule(window=30)
    ).collect()
    texts = [
        encoder.tokenizer.decode(np.frombuffer(piece.ids, "<u4")) for piece in pieces
    ]
    assert len(texts) == 3 and all(text.endswith("words.") for text in texts[:-1])


def test_empty_input_returns_no_pieces(encoder, documents):
    assert packing.pack_documents(documents([]), encoder.vocabulary).isEmpty()


def test_packs_stored_documents_losslessly_with_little_padding(
    spark, small_dir, stored, encoder
):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    pieces_by_doc_id = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc_id[piece.doc_id].append(piece)
    for doc in stored("documents"):
        ids = np.array([*reference_token_ids(encoder, doc["text"]), 0], "<u4")
        position = 0
        for piece in pieces_by_doc_id[doc["doc_id"]]:
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            position += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : position])
        assert position == len(ids)
    sequence_lengths = assert_sequences_are_gapless(pieces, 1024)
    assert sequence_lengths.total() / (1024 * len(sequence_lengths)) > 0.97
