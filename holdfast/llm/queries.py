"""Queries that run each corpus operator on its full input table. Each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.llm import (
    decontamination,
    language,
    neighbours,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    site_templates,
    urls,
)
from holdfast.llm.personal_spans import HIGH_CONFIDENCE_PII_KINDS
from holdfast.llm.secret_examples import generate_synthetic_findings
from holdfast.llm.tokens import Vocabulary
from holdfast.queries import table
from holdfast.runtime import create_small_dataframe

# Each rule is (verdict, host, path).
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    prediction = language.predict_language(
        "text", language.fit_language_model(docs.filter(~held_out))
    )
    classified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return classified.select("doc_id", "held_out", "found.*")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count, secret count and secret spans, using ``source`` as the file path."""
    forest = secret_scan.fit_secret_forest(generate_synthetic_findings(spark))
    scanned = secret_scan.scan_for_secrets(
        table(spark, data_dir, "documents"), forest, "source"
    )
    return scanned.withColumn(
        "secrets", F.expr("filter(findings, f -> f.probability >= 0.5)")
    ).selectExpr(
        "doc_id",
        "bigint(size(findings)) AS n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "size(secrets) > 0 AS has_secret",
        "coalesce(array_max(findings.probability), 0D) AS max_probability",
        "array_join(transform(secrets, f -> concat_ws(':', f.start, f.end)), ',') AS spans",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""
    docs = table(spark, data_dir, "documents")
    pii_spans = personal_data.detect_pii_spans(
        "text", personal_data.fit_span_classifier(docs)
    )
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    high_confidence_spans = (
        f"filter(found, s -> {sql.is_in('s.kind', HIGH_CONFIDENCE_PII_KINDS)})"
    )
    return docs.select("doc_id", pii_spans.alias("found")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in HIGH_CONFIDENCE_PII_KINDS
        ),
        f"sha2({format_spans(high_confidence_spans)}, 256) AS base_sha256",
        f"{format_spans('found')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matched items."""
    overlap = decontamination.measure_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return overlap.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "contaminated")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token ids."""
    chunks = packing.pack_documents(
        table(spark, data_dir, "documents"), Vocabulary.read()
    )
    checksum = "crc32(ids) AS ids_crc32"
    return chunks.selectExpr(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    extracted = site_templates.extract_main_text(table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_blocks"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to a default ``pattern``."""
    site_rules = urls.compile_site_rules(
        create_small_dataframe(
            spark, SITE_RULES, "verdict string, host string, path string"
        )
    )
    classified = urls.classify_urls(
        table(spark, data_dir, "pages"),
        site_rules.unionByName(urls.default_pattern_rules(spark)),
    )
    rule = "IF(is_site_rule, rule, NULL) AS rule"
    pattern = "IF(is_site_rule, NULL, rule) AS pattern"
    return classified.selectExpr("page_id", "host", "path", rule, "verdict", pattern)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good, using ``source`` as the host and ``lang`` as the path."""
    docs = table(spark, data_dir, "documents")
    classifier = quality.fit_quality_classifier(docs, table(spark, data_dir, "labels"))
    return quality.score_quality(
        docs, classifier, host=F.col("source"), path=F.col("lang")
    )
