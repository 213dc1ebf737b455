import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import queries, simhash
from holdfast.llm.components import connected_components
from tests.llm import brute_force

UINT64_MASK = (1 << 64) - 1
PROSE = " ".join(f"word{i}" for i in range(2_000))
ROWS = [
    (7, PROSE),
    (3, PROSE.upper() + " tail"),
    (None, PROSE),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (8, "Two words"),
    (8, "Two words"),
    (8, "the same id with another text"),
    (None, "no id at all"),
    (9, "É is\u00a0not folded"),
    (10, "long " * 70_000 + "and then another chorus " * 30_000),
]


def expected_groups(rows):
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    components = brute_force.components(
        range(len(rows)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    component_ids = [
        min({rows[j][0] for j in components[i]} - {None}, default=None)
        for i in range(len(rows))
    ]
    return Counter(zip((doc_id for doc_id, _ in rows), fingerprints, component_ids))


@given(st.text(alphabet="abAÉé \t\n\x0b\x1c\u00a0", max_size=40))
def test_simhash_matches_brute_force(text):
    assert simhash.simhash(text.encode(), 4) & UINT64_MASK == brute_force.fingerprint(
        text
    )


@pytest.mark.parametrize("radius", range(5))
def test_covering_masks_guarantee_match_within_hamming_radius(radius):
    bits = [1 << bit for bit in range(64)]
    differences = np.array(
        [sum(flipped) for flipped in itertools.combinations(bits, radius)],
        dtype=np.uint64,
    )
    masks = [mask & UINT64_MASK for mask in simhash.covering_masks(radius)]
    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert min(mask.bit_count() for mask in masks) >= 32


def test_splitting_skewed_buckets_preserves_components(frame, monkeypatch):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_PART", 3)
    rng = random.Random(1)
    fingerprints = list(
        {sum(1 << bit for bit in rng.sample(range(30), 6)) for _ in range(300)}
    )
    edges_df = simhash.link_fingerprints(
        frame("fingerprint bigint", [[fingerprint] for fingerprint in fingerprints])
    )
    edges = {(row.a, row.b) for row in edges_df.collect()}
    expected = brute_force.components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert 1 < len({min(group) for group in expected.values()}) < 200
    assert (
        brute_force.components(fingerprints, lambda a, b: (a, b) in edges) == expected
    )


def test_connected_components_on_chain_and_star_graphs(frame):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 400)]
        + [(500, 501), (501, 500)]
    )
    labels = dict(connected_components(frame("a bigint, b bigint", edges)).collect())
    assert sorted(Counter(labels.values()).values()) == [2, 41, 300]
    assert all(labels[a] == labels[b] for a, b in edges)


def test_edge_case_groups_match_brute_force(documents):
    rows = simhash.near_duplicate_groups(documents(ROWS)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in rows
    ) == expected_groups(ROWS)


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    deduplicated_rows = simhash.drop_near_duplicates(documents(ROWS)).collect()
    assert Counter(deduplicated_rows) == Counter(
        documents([ROWS[i] for i in (1, 3, 6, 8, 9, 10, 11)]).collect()
    )


def test_empty_input_returns_no_groups(documents):
    assert simhash.near_duplicate_groups(documents([])).isEmpty()


def test_stored_document_groups_match_brute_force(spark, small_dir, stored):
    rows = queries.near_duplicate_groups(spark, small_dir).collect()
    expected = expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in stored("documents")]
    )
    assert sorted(rows) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
