"""Main text extraction from web pages by removing each site's template.

Each page is reduced to the hashes of its element subtrees. Spark counts the pages containing each hash per host,
and a second pass removes the recurring subtrees. Frequency cannot detect boilerplate that varies by page, such as
reader comments, or any boilerplate on hosts with only one or two pages, so markup heuristics are applied as well.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.kernels import iter_bytes, iter_texts
from holdfast.llm.page_outline import Subtree, parse_outline
from holdfast.llm.urls import extract_host
from holdfast.operators.lookups import fits_broadcast, join_lookup
from holdfast.runtime import checkpoint


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a host's template.

    A subtree must appear on at least ``min_pages`` distinct pages and at least ``min_share`` of the host's pages.
    Reaching ``many_pages`` waives the share threshold, which catches section banners on very large hosts.
    Articles quote and repeat each other, so within an article a single block must appear on ``article_share`` of
    the pages, and a multi-block subtree on half that share.
    """

    min_pages: int = 3
    min_share: float = 0.02
    article_share: float = 0.8
    many_pages: int = 100


def find_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return one row per template subtree: ``host``, ``digest`` and the ``share`` of the host's pages containing it.

    Pages that differ only in boilerplate count once, so duplicate articles are not mistaken for the template.
    """
    return _find_recurring_subtrees(checkpoint(_hash_pages(pages)), rule)


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    templates: DataFrame | None = None,
) -> DataFrame:
    """Extract the main text of every row, including duplicates.

    Returns ``page_id``, ``url``, ``text`` and the number of ``template_blocks`` removed. Blocks are joined in
    document order with two newlines. Null or textless HTML yields empty text, and a page without a host has no
    template. ``templates`` may come from an earlier crawl; by default they are computed from ``pages``.
    Small template tables are broadcast to avoid shuffling the HTML. Otherwise each page is joined to only the
    template subtrees it contains, so a host's template can be arbitrarily large.
    """
    host_pages = pages.selectExpr(
        "page_id", "url", "html", f"{extract_host('url')} AS host"
    )
    page_hashes, broadcast_shares = _hash_pages(pages), None
    if templates is None:
        page_hashes = checkpoint(page_hashes)
        templates = _find_recurring_subtrees(page_hashes, rule)
    templates = checkpoint(templates)
    if fits_broadcast(templates):
        broadcast_shares = pages.sparkSession.sparkContext.broadcast(
            _shares_by_host(templates.toArrow())
        )
    else:
        host_pages = _with_template(host_pages, page_hashes, templates)

    def iter_page_shares(batch: pa.RecordBatch) -> Iterator[Mapping[int, float]]:
        if broadcast_shares is not None:
            return (
                broadcast_shares.value.get(host, {})
                for host in iter_bytes(batch["host"])
            )
        return (
            {entry["digest"]: entry["share"] for entry in template.as_py() or ()}
            for template in batch["template"]
        )

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(iter_texts(batch["html"]), iter_page_shares(batch))
            texts, removed_counts = zip(
                *(
                    extract_page_text(parse_outline(html), shares, rule)
                    for html, shares in pairs
                )
            )
            columns = [
                batch["page_id"],
                batch["url"],
                pa.array(texts, pa.string()),
                pa.array(removed_counts, pa.int64()),
            ]
            yield pa.record_batch(
                columns, names=["page_id", "url", "text", "template_blocks"]
            )

    return host_pages.mapInArrow(
        extract_text,
        host_pages.selectExpr(
            "page_id", "url", "'' AS text", "0L AS template_blocks"
        ).schema,
    )


def extract_page_text(
    subtrees: Sequence[Subtree], shares: Mapping[int, float], rule: TemplateRule
) -> tuple[str, int]:
    """Return a page's main text and the number of template blocks removed, given its host's template ``shares``."""
    content = _content_blocks(subtrees)
    roots, is_delimited = _find_article_elements(subtrees, content, shares)
    article = _descendants(subtrees, roots)

    def get_min_share(subtree: Subtree) -> float:
        return rule.article_share / min(subtree.blocks, 2) if subtree in article else 0

    ancestors = {ancestor for root in roots for ancestor in _ancestors(root)}
    recurring = {
        s
        for s in subtrees
        if s.digest in shares
        and s not in ancestors
        and shares[s.digest] >= get_min_share(s)
    }
    template = _descendants(subtrees, recurring)
    # If most of the article recurs, treat it as a near-duplicate of other pages on the host rather than as template.
    if (
        sum(
            block.size if block in template else -block.size
            for block in content
            if block in article
        )
        > 0
    ):
        template -= article

    def is_main_content(block: Subtree) -> bool:
        return (
            block in article
            or block.has_title
            or (not is_delimited and 2 * block.link_size < block.size)
        )

    block_texts = [
        block.text
        for block in content
        if block not in template and is_main_content(block)
    ]
    return "\n\n".join(block_texts), sum(1 for subtree in template if subtree.text)


def _hash_pages(pages: DataFrame) -> DataFrame:
    """Compute the ``page`` hash, ``content`` hash and subtree ``digests`` of each page that has a ``host``."""

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_hashes, digests = zip(
                *(
                    _page_digests(parse_outline(html))
                    for html in iter_texts(batch["html"])
                )
            )
            hashes = [
                pa.array(content_hashes, pa.int64()),
                pa.array(digests, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(
                [batch["host"], batch["page"], *hashes],
                names=["host", "page", "content", "digests"],
            )

    host_pages = pages.selectExpr(f"{extract_host('url')} AS host", "html").filter(
        "host != '' AND html != ''"
    )
    keyed_pages = host_pages.withColumn("page", F.xxhash64("html"))
    return keyed_pages.mapInArrow(
        hash_subtrees, "host string, page bigint, content bigint, digests array<bigint>"
    )


def _find_recurring_subtrees(page_hashes: DataFrame, rule: TemplateRule) -> DataFrame:
    deduped = page_hashes.groupBy("host", "content").agg(
        F.min("digests").alias("digests")
    )
    digest_counts = (
        deduped.select("host", F.explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .count()
    )
    host_totals = (
        deduped.groupBy("host")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= rule.min_pages)
    )
    recurring = join_lookup(
        digest_counts.filter(F.col("count") >= rule.min_pages),
        host_totals,
        ["host"],
        "inner",
    )
    share = F.col("count") / F.col("pages")
    is_template = (share >= rule.min_share) | (F.col("count") >= rule.many_pages)
    return recurring.filter(is_template).select("host", "digest", share.alias("share"))


def _shares_by_host(templates: pa.Table) -> dict[bytes, dict[int, float]]:
    host_shares = {}
    hosts = iter_bytes(templates["host"])
    for host, digest, share in zip(
        hosts, templates["digest"].to_pylist(), templates["share"].to_pylist()
    ):
        host_shares.setdefault(host, {})[digest] = share
    return host_shares


def _with_template(
    host_pages: DataFrame, page_hashes: DataFrame, templates: DataFrame
) -> DataFrame:
    """Add a ``template`` column with the ``digest`` and ``share`` of each page's subtrees found in ``templates``."""
    subtrees = page_hashes.select("host", "page", F.explode("digests").alias("digest"))
    matches = join_lookup(
        subtrees, templates, ["host", "digest"], "inner", broadcast=False, row_id="page"
    )
    page_templates = matches.groupBy("host", "page").agg(
        F.expr("collect_set(struct(digest, share)) AS template")
    )
    keyed_pages = host_pages.withColumn("page", F.xxhash64("html"))
    return join_lookup(
        keyed_pages, page_templates, ["host", "page"], broadcast=False, row_id="page_id"
    )


def _page_digests(subtrees: Sequence[Subtree]) -> tuple[int, list[int]]:
    """Return a hash of the page excluding boilerplate, and the distinct hashes of all its subtrees."""
    content_hash = (
        xxhash.xxh3_64_intdigest(
            str([block.digest for block in _content_blocks(subtrees)])
        )
        >> 1
    )
    return content_hash, sorted({subtree.digest for subtree in subtrees[1:]})


def _content_blocks(subtrees: Sequence[Subtree]) -> list[Subtree]:
    """Return text blocks outside boilerplate. An element with the title and most of the page is kept as a wrapper."""
    boilerplate = {
        s
        for s in subtrees
        if s.is_furniture and not (s.has_title and 2 * s.size > subtrees[0].size)
    }
    excluded = _descendants(subtrees, boilerplate)
    return [subtree for subtree in subtrees if subtree.text and subtree not in excluded]


def _find_article_elements(
    subtrees: Sequence[Subtree], content: Sequence[Subtree], shares: Mapping[int, float]
) -> tuple[set[Subtree], bool]:
    """Return the article's root elements and whether they reliably delimit it.

    Text is down-weighted by the share of pages containing it, and link text has zero weight. Elements marked up as
    an article or main content are preferred. The fallback is the parent of the highest-weighted paragraphs,
    expanded to include the title.
    """
    block_weights = {
        block: (block.size - block.link_size) * (1 - shares.get(block.digest, 0)) ** 2
        for block in content
    }
    weight = Counter(block_weights)
    for subtree in reversed(subtrees[1:]):
        weight[subtree.parent] += weight[subtree]
    if not weight[subtrees[0]]:
        return set(), False

    candidates = [
        s
        for s in subtrees
        if s.is_main
        and weight[s]
        and (s.has_title or 4 * weight[s] >= weight[subtrees[0]])
    ]
    candidates = [
        subtree for subtree in candidates if subtree.tag == "article"
    ] or candidates
    if candidates:
        return {subtree for subtree in candidates if subtree.has_title} or set(
            candidates
        ), True

    container_weights = Counter()
    for block, block_weight in block_weights.items():
        container_weights[
            next((s for s in _ancestors(block) if s.blocks > 1), subtrees[0])
        ] += block_weight
    [(container, _)] = container_weights.most_common(1)
    titles = [
        block for block in content if block.has_title and block.digest not in shares
    ]
    title_ancestors = set(_ancestors(titles[0])) if titles else {container}
    container = next(
        subtree for subtree in _ancestors(container) if subtree in title_ancestors
    )
    siblings = container.parent.children if container.parent and titles else [container]
    return {
        s for s in siblings if (s.tag, s.label) == (container.tag, container.label)
    }, bool(titles)


def _ancestors(subtree: Subtree) -> Iterator[Subtree]:
    """Yield the subtree and all its ancestors."""
    while subtree:
        yield subtree
        subtree = subtree.parent


def _descendants(subtrees: Sequence[Subtree], roots: set[Subtree]) -> set[Subtree]:
    """Return the roots and all their descendants."""
    descendants = set(roots)
    for subtree in subtrees:
        if subtree.parent in descendants:
            descendants.add(subtree)
    return descendants
