"""Read and write CSV, JSON and Parquet on any file system that Spark supports.

Readers fail on missing or malformed input. Writers overwrite previous Spark output, and raise an
error if the path contains anything else.
"""

import json

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from holdfast.operators.columns import nan_to_null
from holdfast.runtime import create_small_dataframe

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _glob(spark: SparkSession, pattern: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    )


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of the files and directories that match a path or glob pattern."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory or glob pattern."""
    return any(
        status.isFile() and path.endswith(status.getPath().getName())
        for status in _glob(spark, path)
    )


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if nothing matches it."""
    if not list_matching_paths(spark, path):
        raise FileNotFoundError(f"Nothing found at {path}")
    return path


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer if ``path`` is new, empty or holds a completed or interrupted Spark write."""
    spark = df.sparkSession
    if not _glob(spark, f"{path}/{{_SUCCESS,_temporary}}") and (
        is_file(spark, path) or _glob(spark, f"{path}/*")
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output.")
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, converting NaN to null."""
    return nan_to_null(spark.read.parquet(require_path(spark, path)))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a header row. If no schema is given, it is inferred in an extra pass.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    options = {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    # A non-empty nullValue makes Spark read a quoted empty field as an empty string instead of null.
    df = spark.read.csv(
        require_path(spark, path),
        schema,
        inferSchema=schema is None,
        nullValue="\0",
        **options,
    )
    if not df.columns:
        raise ValueError(f"The CSV input at {path} is empty.")
    return nan_to_null(df)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines with the given schema, converting NaN to null."""
    return nan_to_null(
        spark.read.json(require_path(spark, path), schema, mode="FAILFAST")
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
    _safe_overwrite_writer(df, path).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row. Nulls become empty fields, and empty strings are quoted."""
    _safe_overwrite_writer(df, path).csv(path, **_CSV_DIALECT)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, including null fields."""
    _safe_overwrite_writer(df, path).json(path, ignoreNullFields=False)


def write_document(spark: SparkSession, document: object, path: str) -> None:
    """Write a small Python object, such as a list of feature names, as one line of JSON."""
    _safe_overwrite_writer(
        create_small_dataframe(spark, [[json.dumps(document)]], "value string"), path
    ).text(path)


def read_document(spark: SparkSession, path: str) -> object:
    """Read a JSON document written by ``write_document``."""
    return json.loads(spark.read.text(require_path(spark, path)).first().value)
