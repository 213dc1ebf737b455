"""Detect evaluation benchmark passages in training documents using a positional index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.phrase_index import build_index, find_phrases, word_count, words
from holdfast.llm.tables import DOCUMENT_KEY, wrap_rows
from holdfast.operators.lookups import join_lookup


@dataclass(frozen=True)
class OverlapRule:
    """Flags a document as contaminated if benchmark n-grams cover at least ``1 / one_word_in`` of its words.

    An n-gram is ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter.
    ``slop`` allows each word to be offset by up to that many positions, which also matches lightly edited copies.
    """

    window_words: int = 13
    one_word_in: int = 20
    slop: int = 0

    def is_met(self, n_hit: str, n_words: str) -> str:
        """Return the rule as a SQL predicate."""
        return f"({n_hit} > 0 AND {self.one_word_in} * {n_hit} >= {n_words})"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return the ``find_phrases`` matches for all benchmark n-grams, with the ``item_ids`` containing each n-gram.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items without words produce no n-grams; items with a null
    ID still match but are omitted from ``item_ids``. ``postings`` is a prebuilt index of ``docs``; if omitted,
    one is built.
    """
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{words('text')} AS words"
    ).filter("size(words) > 0")
    starts = f"sequence(1, greatest(size(words) - {rule.window_words - 1}, 1))"
    ngram_expr = f"explode(transform({starts}, start -> slice(words, start, {rule.window_words}))) AS phrase"
    ngrams_df = (
        items_df.selectExpr("item_id", ngram_expr)
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    matches_df = find_phrases(
        docs, build_index(docs) if postings is None else postings, ngrams_df, rule.slop
    )
    return join_lookup(matches_df, ngrams_df, ["phrase"], "inner", row_id="key")


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per row, including duplicates.

    ``n_hit`` is the number of words covered by a match, counting overlaps once. ``item_ids`` is deduplicated and
    sorted as strings. Null text has zero words and is not contaminated.
    """
    word_counts_df = docs.selectExpr(
        "doc_id", f"{DOCUMENT_KEY} AS key", f"{word_count('text')} AS n_words"
    )
    return join_lookup(
        word_counts_df,
        _aggregate_matches(find_benchmark_matches(docs, benchmark, rule, postings)),
        ["key"],
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"{rule.is_met('coalesce(n_hit, 0L)', 'n_words')} AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Drop the documents that ``rule`` flags as contaminated."""
    hits_df = _aggregate_matches(
        find_benchmark_matches(docs, benchmark, rule, postings)
    ).select("key", "n_hit")
    is_clean = f"n_hit IS NULL OR NOT {rule.is_met('n_hit', word_count('row.text'))}"
    return (
        join_lookup(wrap_rows(docs), hits_df, ["key"]).filter(is_clean).select("row.*")
    )


def _aggregate_matches(matches_df: DataFrame) -> DataFrame:
    """Aggregate matches into ``n_hit`` and ``item_ids`` per document ``key``."""
    item_spans_df = matches_df.selectExpr(
        "key", "struct(start, end) AS span", "explode_outer(item_ids) AS item_id"
    )
    spans, item_ids = (
        F.sort_array(F.collect_set(column)) for column in ("span", "item_id")
    )
    covered_word_count = """aggregate(
        spans,
        named_struct('words', 0L, 'end', 0),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(span.end - greatest(span.start, seen.end), 0),
            'end', greatest(span.end, seen.end)
        )
    ).words"""
    doc_spans_df = item_spans_df.groupBy("key").agg(
        spans.alias("spans"), item_ids.alias("item_ids")
    )
    return doc_spans_df.selectExpr("key", f"{covered_word_count} AS n_hit", "item_ids")
