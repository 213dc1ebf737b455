"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is a Parquet table of postings ``(term, doc, position)``. Each task writes the postings of its own
documents, so indexing needs no shuffle and frequent terms cause no skew. A search uses a join to fetch the posting
lists of each phrase's rarest terms, and shuffles only those. Everything here runs in the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tables import DOCUMENT_KEY, ascii_lower
from holdfast.operators.lookups import join_lookup
from holdfast.runtime import checkpoint, scratch_folder

# A word is a run of ASCII letters, digits and non-ASCII characters. Delimiters are listed individually so that
# Java's regex engine uses a lookup table, which is several times faster than range checks.
WORD = (
    "r'[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+'"
)
# Candidates are verified against passages of this many words, to avoid copying a long text for each candidate.
PASSAGE_WORDS = 64


def words(text: str) -> str:
    """Return SQL that tokenizes a text into words and lowercases ASCII letters. Null yields an empty array."""
    return f"regexp_extract_all({ascii_lower(f"coalesce({text}, '')")}, {WORD}, 0)"


def word_count(text: str) -> str:
    """Return SQL that counts the tokens produced by ``words``."""
    return f"bigint(regexp_count(coalesce({text}, ''), {WORD}))"


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write one posting per token to a new ``path``, by default in the shared scratch folder, and return the index.

    Terms and documents are stored as hashes. A collision can only add a false positive, which the search
    filters out. The index is reusable across searches and can be reloaded with ``spark.read.parquet``.
    """
    path = path or scratch_folder(docs.sparkSession, "postings")
    # A single-struct generator makes Spark hash each text once instead of once per word.
    hashed = docs.selectExpr(
        f"inline(array(struct(xxhash64(doc_id, text) AS doc, {words('text')} AS words)))"
    )
    tokens = hashed.selectExpr("doc", "posexplode(words) AS (position, word)")
    postings = tokens.selectExpr("hash(word) AS term", "doc", "position")
    postings.write.parquet(path)
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def find_phrases(
    docs: DataFrame,
    postings: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    num_probe_terms: int = 2,
) -> DataFrame:
    """Find every occurrence in ``docs`` of each ``phrase``, a non-empty array of words.

    The posting lists of a phrase's ``num_probe_terms`` rarest terms are aligned by offset and intersected, and the
    candidates are verified word by word against the text. Each word may be up to ``slop`` positions from its
    expected position relative to the rarest word; repeated words in a phrase may then match the same position.

    Returns the document's ``key``, the ``phrase``, the word positions ``start`` and ``end`` (exclusive), and
    ``displacement``, the largest shift of any word (0 for an exact match). Duplicate rows in ``docs``
    produce duplicate matches.
    """
    probe_plan = checkpoint(
        _plan_probes(phrases.select("phrase").distinct(), postings, num_probe_terms)
    )
    [[max_phrase_length]] = probe_plan.selectExpr(
        "coalesce(max(size(phrase)), 0)"
    ).collect()
    candidates = _with_passages(
        docs,
        _intersect_postings(postings, probe_plan, slop),
        reach=max_phrase_length + slop,
    )
    by_probe = probe_plan.groupBy("probe").agg(
        F.expr("collect_list(struct(phrase, anchor)) AS phrases")
    )
    joined = join_lookup(
        candidates, by_probe, ["probe"], "inner", row_id="key"
    ).selectExpr("*", "inline(phrases)")

    # Sort by absolute value so that the first matching shift is the smallest.
    shifts = ", ".join(map(str, sorted(range(-slop, slop + 1), key=abs)))
    matching_shifts = f"filter(array({shifts}), shift -> get(passage, position - anchor + i + shift - first) = word)"
    aligned = joined.selectExpr(
        "*", f"transform(phrase, (word, i) -> get({matching_shifts}, 0)) AS shifts"
    )
    positions = "transform(shifts, (shift, i) -> position - anchor + i + shift)"
    return aligned.filter("forall(shifts, shift -> shift IS NOT NULL)").selectExpr(
        "key",
        "phrase",
        f"array_min({positions}) AS start",
        f"array_max({positions}) + 1 AS end",
        "greatest(array_max(shifts), -array_min(shifts)) AS displacement",
    )


def _plan_probes(
    phrases: DataFrame, postings: DataFrame, num_probe_terms: int
) -> DataFrame:
    """Return each phrase with the offset of its rarest word (``anchor``) and the posting ``lists`` to intersect.

    Overlapping phrases often have the same lists, in which case they share a ``probe``. Phrases containing a word
    absent from the corpus cannot match and are dropped.
    """
    terms = phrases.selectExpr(
        "phrase", "posexplode(transform(phrase, word -> hash(word))) AS (offset, term)"
    )
    terms = checkpoint(terms)
    frequencies = (
        join_lookup(postings, terms.select("term").distinct(), ["term"], "left_semi")
        .groupBy("term")
        .count()
    )
    by_phrase = join_lookup(
        terms, frequencies, ["term"], "inner", row_id="phrase"
    ).groupBy("phrase")
    ranked = by_phrase.agg(
        F.expr("sort_array(collect_list(struct(count, offset, term))) AS ranked")
    )
    lists = f"transform(slice(ranked, 1, {num_probe_terms}), t -> struct(t.term, t.offset - ranked[0].offset AS gap))"
    matchable = ranked.filter("size(ranked) = size(phrase)")
    return matchable.selectExpr(
        "phrase",
        "ranked[0].offset AS anchor",
        f"{lists} AS lists",
        "xxhash64(lists) AS probe",
    )


def _intersect_postings(
    postings: DataFrame, probe_plan: DataFrame, slop: int
) -> DataFrame:
    """Return the ``doc``, ``probe`` and anchor ``position`` wherever all of a probe's posting lists match."""
    probes = probe_plan.select("probe", "lists").distinct()
    entries = probes.selectExpr(
        "probe", "size(lists) AS needed", "posexplode(lists) AS (slot, list)"
    )
    by_term = entries.groupBy("list.term").agg(
        F.expr("collect_list(struct(probe, needed, slot, list.gap)) AS uses")
    )
    term_matches = join_lookup(postings, by_term, ["term"], "inner").selectExpr(
        "doc", "position", "inline(uses)"
    )
    tolerance = f"IF(slot = 0, 0, {slop})"
    anchor_position = F.explode(
        F.expr(f"sequence(position - gap - {tolerance}, position - gap + {tolerance})")
    )
    by_position = term_matches.withColumn("position", anchor_position).groupBy(
        "doc", "probe", "position", "needed"
    )
    return by_position.agg(
        F.expr("bit_count(bit_or(shiftleft(1L, slot))) AS found")
    ).filter("found = needed")


def _with_passages(docs: DataFrame, candidates: DataFrame, reach: int) -> DataFrame:
    """Join each candidate to its document ``key`` and surrounding ``passage``, which starts at word ``first``."""
    passage_start = F.expr(
        f"greatest(position - position % {PASSAGE_WORDS} - {reach}, 0) AS first"
    )
    by_passage = candidates.groupBy("doc", passage_start).agg(
        F.expr("collect_list(struct(probe, position)) AS spots")
    )
    by_doc = by_passage.groupBy("doc").agg(
        F.expr("collect_list(struct(first, spots)) AS wanted")
    )
    texts = docs.selectExpr("doc_id", "text", "xxhash64(doc_id, text) AS doc")
    matched_docs = join_lookup(texts, by_doc, ["doc"], "inner", row_id="doc")
    tokenized = matched_docs.selectExpr(
        f"{DOCUMENT_KEY} AS key", f"{words('text')} AS words", "wanted"
    )
    passage = f"slice(words, w.first + 1, {PASSAGE_WORDS + 2 * reach}) AS passage"
    passages = tokenized.selectExpr(
        "key",
        f"inline_outer(transform(wanted, w -> struct(w.first, w.spots, {passage})))",
    )
    return passages.selectExpr("key", "first", "passage", "inline(spots)")
