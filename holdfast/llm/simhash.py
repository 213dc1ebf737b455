"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (LSH).

Covering masks (Pagh, 2016) guarantee no false negatives: two fingerprints within the Hamming radius agree on all
bits of at least one mask. Fingerprints are deduplicated before comparison, skewed buckets are split into tiles
of bounded size, and each tile emits a spanning forest instead of every matching pair.
"""

import itertools
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.llm.components import connected_components
from holdfast.llm.kernels import iter_bytes
from holdfast.llm.tables import DOCUMENT_KEY, wrap_rows
from holdfast.operators.lookups import join_lookup
from holdfast.runtime import checkpoint

SHINGLE_WORDS = 4
RADIUS = 4
MAX_RADIUS = 7
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16
# Larger buckets are split into parts of roughly this size. Each pair of parts forms one comparison tile.
FINGERPRINTS_PER_PART = 1_024


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash fingerprint of a UTF-8 text."""
    words = text.lower().split()
    shifted = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted)),
        itertools.repeat(HASH_SEED),
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    shingle_count = 0
    while len(
        batch := np.fromiter(
            itertools.islice(hashes, SHINGLES_PER_BATCH), dtype=np.uint64
        )
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count).view(np.int64).item()


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a SimHash column: the bits set in over half of the XXH64 shingle hashes, counting duplicates.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_bytes(texts)], pa.int64()
        )

    return fingerprints(text)


def covering_masks(radius: int) -> list[int]:
    """Build signed bitmasks such that any set of ``radius`` bits is excluded by at least one mask.

    Each bit is assigned a vector over GF(2) with ``radius + 1`` dimensions. The mask for a vector ``v`` contains the
    bits whose vectors are not orthogonal to ``v``. Any ``radius`` vectors are all orthogonal to some ``v``.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The radius must be from 0 to {MAX_RADIUS}; the tables double with each bit."
        )
    vectors = range(1, 2 << radius)
    bit_vectors = list(
        itertools.islice(
            itertools.cycle(random.Random(0).sample(vectors, len(vectors))), 64
        )
    )
    return [
        np.packbits([(u & v).bit_count() % 2 for u in bit_vectors])
        .view(np.int64)
        .item()
        for v in vectors
    ]


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within ``radius``."""
    buckets = sql.array(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in covering_masks(radius)
    )
    distinct = checkpoint(fingerprints.select("fingerprint").distinct())
    bucketed = distinct.selectExpr("fingerprint", f"explode({buckets}) AS bucket")
    part_counts = bucketed.groupBy("bucket").agg(
        F.expr(f"int(ceil(count(*) / {FINGERPRINTS_PER_PART})) AS parts")
    )
    salted = join_lookup(
        bucketed, part_counts.filter("parts > 1"), ["bucket"]
    ).selectExpr(
        "fingerprint",
        "bucket",
        "coalesce(pmod(hash(fingerprint), parts), 0) AS part",
        "explode(coalesce(sequence(0, parts - 1), array(1))) AS partner",
    )
    tiles = salted.filter("part != partner").groupBy(
        "bucket", F.least("part", "partner"), F.greatest("part", "partner")
    )
    members = (
        tiles.agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
        .filter("size(members) > 1")
    )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_forest(batch["members"], radius) for batch in batches)

    return members.mapInArrow(build_spanning_forests, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, so all null and blank texts
    form one group. ``component_id`` is the smallest ID in the connected component, or null if all its IDs are null.
    """
    members = checkpoint(_assign_components(docs, shingle_words, radius))
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    doc_components = members.select("key.doc_id", "fingerprint", "component")
    return join_lookup(
        doc_components, component_ids, ["component"], broadcast=False
    ).drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ID with nulls last.

    Ties are broken by text hash. If both the ID and the hash match, an arbitrary row is kept.
    """
    min_key = F.min(F.expr("struct(key.doc_id IS NULL AS is_anonymous, key)")).alias(
        "first"
    )
    keep_keys = (
        _assign_components(docs, shingle_words, radius)
        .groupBy("component")
        .agg(min_key)
        .select("first.key")
    )
    return (
        wrap_rows(docs)
        .dropDuplicates(["key"])
        .join(keep_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component``, identified by a representative fingerprint."""
    fingerprint = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = checkpoint(
        docs.select(F.expr(DOCUMENT_KEY).alias("key"), fingerprint)
    )
    components = connected_components(link_fingerprints(fingerprints, radius)).toDF(
        "fingerprint", "component"
    )
    joined = join_lookup(
        fingerprints, components, ["fingerprint"], broadcast=False, row_id="key"
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _spanning_forest(tiles: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Build a spanning forest by comparing each tile's members at increasing lags, vectorised across tiles."""
    values = tiles.flatten().to_numpy()
    sizes = tiles.value_lengths().to_numpy()
    nodes, node_indices = np.unique(values, return_inverse=True)
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    bits = values.view(np.uint64)
    roots = np.arange(len(nodes))
    active = np.arange(len(values))
    for lag in range(1, sizes.max(initial=0)):
        active = active[active + lag < tile_end[active]]
        matches = active[np.bitwise_count(bits[active] ^ bits[active + lag]) <= radius]
        _union_trees(roots, node_indices[matches], node_indices[matches + lag])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find trees of each pair in ``a`` and ``b`` in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
