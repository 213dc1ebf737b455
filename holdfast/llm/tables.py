"""Row keys, text expressions and bounded sampling shared by the corpus operators."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.runtime import collect_bounded

# Composite key that distinguishes documents with null or duplicate IDs. Structs with null fields still match in joins.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"


def wrap_rows(df: DataFrame, key: str = DOCUMENT_KEY) -> DataFrame:
    """Add a ``key`` and nest all columns in a ``row`` struct to avoid name collisions. Unpack with ``row.*``."""
    return df.selectExpr(f"{key} AS key", "struct(*) AS row")


def ascii_lower(text: str) -> str:
    """Build a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def deterministic_uniform(*values: str) -> str:
    """Build a SQL expression that hashes the values to a deterministic uniform number in [0, 1)."""
    return (
        f"(shiftrightunsigned(xxhash64({', '.join(values)}), 11) / {float(1 << 53)}D)"
    )


def balanced_sample(
    df: DataFrame, stratum: str, content: str, size: int, max_strata: int
) -> DataFrame:
    """Sample at most ``size`` rows with distinct ``content``, allocated evenly across the values of ``stratum``.

    Both are SQL expressions. Strata smaller than their quota are included in full, and null strata are excluded.
    Sampling is based on a content hash, so it is independent of partitioning and row order.
    """
    stratum_key = f"string({stratum})"
    uniform = deterministic_uniform(stratum, content)
    counts = (
        df.groupBy(F.expr(stratum_key))
        .agg(F.expr(f"approx_count_distinct(xxhash64({content}))"))
        .dropna()
    )
    stratum_sizes = dict(collect_bounded(counts, max_strata, f"values of {stratum}"))
    if not stratum_sizes:
        return df.limit(0)
    sampling_rates = sql.literal_array(
        size / len(stratum_sizes) / count for count in stratum_sizes.values()
    )
    priority = f"{uniform} / map_from_arrays({sql.literal_array(stratum_sizes)}, {sampling_rates})[{stratum_key}]"
    sampled = wrap_rows(df, priority).filter("key < 1").dropDuplicates(["key"])
    return sampled.orderBy("key").limit(size).select("row.*")
