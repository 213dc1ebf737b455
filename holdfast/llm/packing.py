"""Order-preserving packing of documents into training sequences with minimum-cost cuts.

Documents are range-partitioned into shards of similar size, which are packed independently after one shuffle. A
task streams through its shards, so its memory is bounded by ``RUN_TOKENS`` and the longest document. To avoid
skew, heavily duplicated rows are shuffled as counts and spread over as many shards as they fill.
"""

import itertools
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.llm.tables import deterministic_uniform
from holdfast.llm.tokens import Encoder, Vocabulary
from holdfast.operators.lookups import join_lookup
from holdfast.runtime import checkpoint

MAX_SHARDS = 32_768
SAMPLES_PER_SHARD = 8
# Cuts are optimised jointly over whole documents totalling about this many tokens, or up to the end of the shard.
RUN_TOKENS = 1 << 21
ORDER = ("doc_id", "text_hash", "first_copy")
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingRule:
    """Packing settings: sequences hold at most ``window`` tokens, and ``separator_id`` follows each document.

    Cuts at document boundaries have no penalty. Other penalties are measured in padding tokens: one for sentence
    boundaries and a higher one for mid-sentence cuts. Sentences longer than 1/32 of the window get candidate cuts
    at that interval.
    """

    window: int = 1024
    separator_id: int = 0
    sentence_penalty: int = 8
    mid_sentence_penalty: int = 40
    shard_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("The window must hold at least one id.")

    def offered_cuts(
        self, doc_bounds: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cut positions in ascending order, and the lowest applicable penalty for each."""
        bounds = np.sort(np.concatenate([doc_bounds, sentence_ends]))
        step = max(self.window // 32, 1)
        grid = np.arange(step, doc_bounds[-1], step)
        next_idx = np.searchsorted(bounds, grid)
        cuts_by_type = [
            doc_bounds,
            sentence_ends,
            grid[bounds[next_idx] - bounds[next_idx - 1] > step],
        ]
        penalties = np.repeat(
            [0, self.sentence_penalty, self.mid_sentence_penalty],
            list(map(len, cuts_by_type)),
        )
        positions, first_idx = np.unique(
            np.concatenate(cuts_by_type), return_index=True
        )
        return positions, penalties[first_idx]


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cuts from first position to last, at most ``window`` apart, that minimise padding plus penalties.

    Padding is the total window capacity minus the fixed token count, so a cut costs ``window`` plus its penalty.
    Its best predecessor is then the cheapest one within the window, which a monotonic queue gives in constant time.
    Ties are broken by the later predecessor, so earlier sequences are filled first.
    """
    # A path is a linked list of (cost, last cut position, previous path).
    path = (0, positions[0], None)
    reachable = deque([path])
    for position, penalty in zip(positions[1:], penalties[1:], strict=True):
        while reachable[0][1] < position - window:
            reachable.popleft()
        cost = reachable[0][0] + window + penalty
        path = (cost, position, reachable[0])
        while reachable[-1][0] >= cost:
            reachable.pop()
        reachable.append(path)
    cuts = []
    while path:
        _, position, path = path
        cuts.append(position)
    return cuts[::-1]


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, rule: PackingRule = PackingRule()
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens from ``start``, and is placed at ``offset`` in
    its sequence. ``ids`` holds the token ids as little-endian uint32. Sequence ids increase with document order
    but are not consecutive. The result does not depend on the input's partitioning or row order.

    Documents are sorted by id (nulls first), then by text hash. Every row is packed, including duplicates. A
    null or empty text produces only the separator.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    keyed_df = _batch_duplicates(
        texts, rule.shard_bytes // SAMPLES_PER_SHARD
    ).withColumn("text_hash", F.xxhash64("text"))
    sharded_df = keyed_df.withColumn(
        "shard", F.expr(_shard_id_expr(keyed_df, rule.shard_bytes))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, documents in itertools.groupby(
            _encode_documents(batches, vocabulary), key=lambda document: document[0]
        ):
            next_sequence_id = shard << 32
            for doc_ids, ids in _group_documents(documents, rule.separator_id):
                pieces = _pack_group(doc_ids, ids, next_sequence_id, vocabulary, rule)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", *ORDER)
    return sorted_df.mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = PackingRule.window, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``window`` and its ``piece_lengths``."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, length, ids))) AS p")
    )
    padding = f"X'{padding_id.to_bytes(4, 'little').hex()}'"
    ids_expr = f"rpad(aggregate(p.ids, X'', (joined, piece) -> concat(joined, piece)), {4 * window}, {padding})"
    return grouped_df.selectExpr(
        "sequence_id", f"{ids_expr} AS ids", "p.length AS piece_lengths"
    )


def _batch_duplicates(texts: DataFrame, batch_bytes: int) -> DataFrame:
    """Collapse duplicates into batches, each representing ``copies`` identical rows starting at ``first_copy``.

    Duplicates whose total size exceeds ``batch_bytes`` are counted and split into batches of that size. Every other
    row becomes a batch of one, and its text is not shuffled for the count.
    """
    size_expr = "(octet_length(text) + 1L)"
    hashed_df = texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    flagged_df = hashed_df.groupBy("row_hash").agg(
        F.expr(f"count(*) > 1 AND sum({size_expr}) > {batch_bytes} AS is_crowded")
    )
    hot_keys = checkpoint(flagged_df.filter("is_crowded").select("row_hash"))
    singleton_exprs = ["doc_id", "text", "0L AS first_copy", "1L AS copies"]
    if hot_keys.isEmpty():
        return texts.selectExpr(*singleton_exprs)

    counts_df = (
        join_lookup(hashed_df, hot_keys, ["row_hash"], "left_semi", row_id="row_hash")
        .groupBy("doc_id", "text")
        .count()
    )
    sized_df = counts_df.selectExpr(
        "*", f"greatest({batch_bytes} DIV {size_expr}, 1) AS lot_size"
    )
    exploded_df = sized_df.selectExpr(
        "*", "explode(sequence(0L, count - 1, lot_size)) AS first_copy"
    )
    batches_df = exploded_df.selectExpr(
        "doc_id", "text", "first_copy", "least(lot_size, count - first_copy) AS copies"
    )
    return (
        join_lookup(hashed_df, hot_keys, ["row_hash"], "left_anti", row_id="row_hash")
        .selectExpr(*singleton_exprs)
        .unionByName(batches_df)
    )


def _shard_id_expr(keyed_df: DataFrame, shard_bytes: int) -> str:
    """Build SQL that range-partitions rows by ``ORDER``, with bounds from a capped sample weighted by text bytes.

    A corpus larger than ``MAX_SHARDS`` times ``shard_bytes`` gets larger shards.
    """
    priority_expr = f"{deterministic_uniform(*ORDER)} / (copies * (octet_length(text) + 1L)) AS priority"
    candidates_df = keyed_df.selectExpr(priority_expr, *ORDER).filter(
        f"priority * {shard_bytes} < {SAMPLES_PER_SHARD}"
    )
    sample_df = (
        candidates_df.distinct()
        .orderBy("priority")
        .limit(MAX_SHARDS * SAMPLES_PER_SHARD)
        .drop("priority")
    )
    shard_bounds = sample_df.orderBy(*ORDER).collect()[
        SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
    ]
    if not shard_bounds:
        return "0"

    def sort_key(values: Iterable[str]) -> str:
        return sql.struct(
            {
                column: f"bigint({value})"
                for column, value in zip(ORDER, values, strict=True)
            }
        )

    bounds_expr = sql.array(sort_key(map(sql.literal, bound)) for bound in shard_bounds)
    return sql.search_sorted(sort_key(ORDER), bounds_expr, len(shard_bounds))


def _encode_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple]:
    """Yield the shard, document id and token ids for each copy of each document."""
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        documents = zip(
            batch["shard"].tolist(),
            batch["doc_id"].tolist(),
            encoder.encode(batch["text"]),
            strict=True,
        )
        for document, copies in zip(documents, batch["copies"].tolist(), strict=True):
            yield from itertools.repeat(document, copies)


def _group_documents(
    documents: Iterable[tuple], separator_id: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Append the separator to each of a shard's documents and yield them in groups to be optimised jointly."""
    doc_ids, ids, num_tokens = [], [], 0
    for _, doc_id, token_ids in documents:
        if num_tokens >= RUN_TOKENS:
            yield doc_ids, ids
            doc_ids, ids, num_tokens = [], [], 0
        doc_ids.append(doc_id)
        ids.append(np.append(token_ids, np.uint32(separator_id)))
        num_tokens += len(ids[-1])
    yield doc_ids, ids


def _pack_group(
    doc_ids: list,
    ids: list[np.ndarray],
    first_sequence_id: int,
    vocabulary: Vocabulary,
    rule: PackingRule,
) -> pa.RecordBatch:
    tokens = np.concatenate(ids, dtype="<u4")
    doc_bounds = np.cumsum([0, *map(len, ids)])
    positions, penalties = rule.offered_cuts(
        doc_bounds, vocabulary.sentence_ends(tokens)
    )
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), rule.window)
    )
    piece_bounds = np.union1d(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (doc_bounds, cuts)
    )
    buffers = [
        None,
        pa.py_buffer((4 * piece_bounds).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
