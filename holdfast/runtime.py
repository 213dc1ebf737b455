"""Spark runtime helpers for shared storage, caching, parallelism and bounded collects."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_JOBS = 8

_FOLDER_LOCK = threading.Lock()
_CHECKPOINTS: WeakSet[DataFrame] = WeakSet()


class SizeLimitExceededError(ValueError):
    """Raised when data that must fit in a single process, such as a vocabulary, exceeds its size limit."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    with _FOLDER_LOCK:
        current_dir = sc.getCheckpointDir()
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it survives executor loss, unless already checkpointed."""
    if df not in _CHECKPOINTS:
        get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _CHECKPOINTS.add(df)
    return df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a ``with`` block. An already cached DataFrame is left as is."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores before expensive per-row work.

    Skips the shuffle for streams and for tables that already have enough partitions, as large ones do.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising an error rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitExceededError(f"More than {limit:,} {description}.")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def map_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Map ``func`` over ``items`` in threads so independent Spark jobs run concurrently. Preserves input order."""
    with ThreadPoolExecutor(min(max_workers, CONCURRENT_JOBS)) as pool:
        # Each item needs its own wrapper, since a wrapper holds one mutable copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run ``jobs`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
