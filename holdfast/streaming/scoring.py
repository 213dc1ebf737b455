"""Streaming jobs that score requests, compute features and upsert each customer's latest score."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import sql
from holdfast.models.requests import answer_requests
from holdfast.operators.metrics import apply_thresholds
from holdfast.settings import Settings
from holdfast.sources.saved_models import load_model
from holdfast.sources.snapshots import SnapshotTable, latest_per_key
from holdfast.stages.recipe import FittedRecipe
from holdfast.streaming.files import FileStream

VERSION_COLUMNS = ("as_of", "feed_id")


def _build_schema_ddl(settings: Settings, columns: list[str]) -> str:
    return ", ".join(
        f"{sql.name(column)} {settings.columns[column]}" for column in columns
    )


def request_schema(settings: Settings) -> str:
    """Return the scoring request schema: request ID, arrival time, customer ID and a JSON ``payload`` of features."""
    return f"request_id bigint, received_at timestamp_ntz, {_build_schema_ddl(settings, [settings.id_column])}, payload string"


def feed_schema(settings: Settings) -> str:
    """Return the feed schema: an ID that increases in arrival order, and a customer's features at time ``as_of``."""
    return f"feed_id bigint, as_of timestamp_ntz, {_build_schema_ddl(settings, [settings.id_column, *settings.feature_names])}"


def answer_stream(
    spark: SparkSession,
    stream: FileStream,
    model_path: str,
    output_path: str,
    settings: Settings,
) -> DataFrame:
    """Append a response for every incoming request. The query is stateless, so results match batch scoring."""
    model = load_model(spark, model_path)
    requests_df = stream.read(spark)
    passthrough_columns = [
        column for column in requests_df.columns if column != "payload"
    ]
    return stream.append(
        answer_requests(
            requests_df,
            model,
            settings.feature_schema,
            passthrough_columns,
            settings.threshold,
        ),
        output_path,
    )


def transform_feature_stream(
    spark: SparkSession, stream: FileStream, recipe_path: str, output_path: str
) -> DataFrame:
    """Transform incoming rows with a saved recipe and append them to the output. The recipe is never refitted."""
    return stream.append(
        FittedRecipe.load(recipe_path).transform(stream.read(spark)), output_path
    )


def current_scores(path: str, settings: Settings) -> SnapshotTable:
    """Return the snapshot table of each customer's latest score."""
    key_ddl = _build_schema_ddl(settings, [settings.id_column])
    schema = f"{key_ddl}, feed_id bigint, as_of timestamp_ntz, probability double, flagged int"
    return SnapshotTable(path, schema, [settings.id_column], VERSION_COLUMNS)


def upsert_scores(
    spark: SparkSession,
    stream: FileStream,
    model_path: str,
    output_path: str,
    settings: Settings,
) -> DataFrame:
    """Score new feed rows, upsert them into ``current_scores``, and return the updated table.

    Keeps the latest record per customer, ordered by ``as_of`` and then ``feed_id``. Each micro-batch is
    deduplicated before scoring. The result is independent of arrival order, and replays are idempotent.
    """
    model = load_model(spark, model_path)
    table = current_scores(output_path, settings)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        scored_df = model.transform(
            latest_per_key(batch_df, table.keys, VERSION_COLUMNS)
        )
        table.merge(
            apply_thresholds(scored_df, {"flagged": settings.business_threshold})
        )

    stream.run(stream.read(spark).writeStream.foreachBatch(upsert_batch))
    return table.read(spark)
