"""Read a directory of Parquet files as a stream and run streaming queries on it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.operators.columns import nan_to_null
from holdfast.sources.files import is_file, require_path


@dataclass(frozen=True)
class FileStream:
    """A stream of Parquet files from ``source``. ``progress`` is the checkpoint location that tracks processed files.

    By default, a run processes all new files and stops, which suits scheduled jobs. With a trigger ``interval`` such
    as ``"10 seconds"``, it keeps polling for new files. ``files_per_batch`` limits the size of each micro-batch.
    """

    source: str
    schema: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the source as a streaming DataFrame, with NaN converted to null."""
        path = require_path(spark, self.source)
        if is_file(spark, path):
            # Spark requires a directory or glob, so convert a single file's path to a glob that matches only that file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return nan_to_null(reader.parquet(path))

    def run(self, writer: DataStreamWriter) -> None:
        """Run the query from its last checkpoint and wait for termination. Failures propagate to the caller."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(self, df: DataFrame, output_path: str) -> DataFrame:
        """Append each row exactly once to a Parquet sink, and return the sink's full contents."""
        self.run(df.writeStream.format("parquet").option("path", output_path))
        return df.sparkSession.read.schema(df.schema).parquet(output_path)
