"""Daily volume, precision and recall per model, updated incrementally from a stream of logged scores."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import sql
from holdfast.functions.classification import CONFUSION_METRICS
from holdfast.operators.columns import aggregate, with_exprs
from holdfast.sources.snapshots import SnapshotTable
from holdfast.streaming.files import FileStream

SCORE_LOG_SCHEMA = (
    "model_name string, scored_at timestamp_ntz, y_prob double, y_true int"
)

_DAILY_METRICS_SCHEMA = (
    "model_name string, score_date date, row_count bigint, unscored bigint, flagged bigint, mean_prob double, "
    "tp bigint, fp bigint, fn bigint, tn bigint, precision double, recall double"
)


def daily_metrics_table(path: str) -> SnapshotTable:
    """Return the daily metrics table. A day's ``row_count`` only increases, so it serves as the version column."""
    return SnapshotTable(
        path,
        _DAILY_METRICS_SCHEMA,
        keys=["model_name", "score_date"],
        newest_by=["row_count"],
    )


def monitor_models(
    spark: SparkSession, stream: FileStream, output_path: str, threshold: float
) -> DataFrame:
    """Aggregate new score log rows into ``daily_metrics_table``, and return the updated table.

    There is no watermark, because late data must always count towards its event date. The state is one row per
    model and day. Each micro-batch upserts cumulative totals, so replays are idempotent.
    """
    table = daily_metrics_table(output_path)
    is_flagged = f"y_prob >= {sql.literal(float(threshold))}"
    aggregations = {
        "row_count": "count(*)",
        "unscored": "count_if(y_prob IS NULL)",
        "flagged": f"count_if({is_flagged})",
        "mean_prob": "avg(y_prob)",
        "tp": f"count_if(y_true = 1 AND {is_flagged})",
        "fp": f"count_if(y_true = 0 AND {is_flagged})",
        "fn": f"count_if(y_true = 1 AND NOT {is_flagged})",
        "tn": f"count_if(y_true = 0 AND NOT {is_flagged})",
    }
    daily_df = aggregate(
        with_exprs(stream.read(spark), {"score_date": "date(scored_at)"}),
        table.keys,
        aggregations,
    )
    metrics_df = with_exprs(
        daily_df, {name: CONFUSION_METRICS[name] for name in ("precision", "recall")}
    )
    stream.run(
        metrics_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _batch_id: table.merge(df)
        )
    )
    return table.read(spark)
