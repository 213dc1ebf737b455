"""Corpus pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet tables. Every
stage except the last preserves the columns of ``docs``, and all stages must handle empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.language import fit_language_model, filter_by_language
from holdfast.llm.packing import pack_documents
from holdfast.llm.secret_examples import generate_synthetic_findings
from holdfast.llm.secret_scan import REDACTION_MARKER, fit_secret_forest, redact_secrets
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tokens import Vocabulary
from holdfast.queries import table
from holdfast.runtime import scratch_folder
from holdfast.sources.files import write_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on rows with a ``lang`` label, and drop documents it cannot identify."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the redacted documents."""
    redacted_df = redact_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark)), "source"
    )
    n_chars = F.when(
        F.col("text").contains(REDACTION_MARKER), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments packed into 1,024-token sequences."""
    return pack_documents(docs, Vocabulary.read()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory for the next stage."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
