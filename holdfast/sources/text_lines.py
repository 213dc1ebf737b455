"""Read text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.columns import aggregate, over
from holdfast.operators.lookups import join_lookup
from holdfast.runtime import checkpoint
from holdfast.sources.files import require_path


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``(file_name, line_no, line_text)`` rows, numbered from 1 per file.

    Spark splits large files into blocks. Lines are numbered within each block and then offset by the
    line counts of the preceding blocks, which avoids sorting a file or moving it to a single partition.
    """
    block_keys = ["file_name", "block_start"]
    lines_df = spark.read.text(require_path(spark, path)).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS counter",
        "value AS line_text",
    )
    # The generated IDs depend on the scan's partitioning, so checkpoint them before they are used twice.
    lines_df = checkpoint(lines_df)
    blocks_df = aggregate(
        lines_df, block_keys, {"first_counter": "min(counter)", "length": "count(*)"}
    )
    preceding_lines_expr = (
        f"sum(length) {over(['file_name'], ['block_start'])} - length"
    )
    offsets_df = blocks_df.selectExpr(
        *block_keys, f"{preceding_lines_expr} - first_counter + 1 AS shift"
    )
    return join_lookup(lines_df, offsets_df, block_keys).selectExpr(
        "file_name", "counter + shift AS line_no", "line_text"
    )
