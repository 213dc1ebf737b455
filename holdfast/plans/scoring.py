"""Batch scoring jobs: customers, JSON requests and campaign lists."""

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from holdfast.functions import sql
from holdfast.models.requests import answer_requests
from holdfast.operators.campaigns import assign_actions
from holdfast.operators.cleaning import deduplicate
from holdfast.operators.columns import with_exprs
from holdfast.operators.metrics import apply_thresholds
from holdfast.runtime import spread
from holdfast.settings import Settings
from holdfast.sources.files import write_parquet
from holdfast.stages.rules import Segments


def score_customers(
    customers_df: DataFrame,
    models: Mapping[str, Transformer],
    output_dir: str,
    settings: Settings,
) -> DataFrame:
    """Write and return ``scores``: one row per customer and model, with the default and business thresholds applied.

    All models score in a single pass. Customers are deduplicated after scoring, when rows are narrow.
    ``margin`` is null for models that only output probabilities.
    """
    df, score_columns = customers_df, []
    for name, model in models.items():
        scored_df = model.transform(df)
        margin_expr = "margin" if "margin" in scored_df.columns else "double(NULL)"
        score_columns.append(f"_answer{len(score_columns)}")
        score_expr = sql.struct(
            {
                "model": sql.literal(name),
                "margin": margin_expr,
                "probability": "probability",
            }
        )
        df = with_exprs(
            scored_df, {score_columns[-1]: score_expr}, drop=["margin", "probability"]
        )
    scores_df = df.select(sql.name(settings.id_column), *score_columns).distinct()
    scores_df = scores_df.selectExpr(
        sql.name(settings.id_column), f"inline({sql.array(score_columns)})"
    )
    thresholds = {
        "prediction": settings.threshold,
        "flagged": settings.business_threshold,
    }
    return write_parquet(
        apply_thresholds(scores_df, thresholds), f"{output_dir}/scores"
    )


def score_requests(
    requests_df: DataFrame, model: Transformer, output_dir: str, settings: Settings
) -> DataFrame:
    """Write and return ``answers``: each request's non-payload columns with its prediction or error."""
    passthrough_columns = [
        column for column in requests_df.columns if column != "payload"
    ]
    responses_df = answer_requests(
        spread(requests_df),
        model,
        settings.feature_schema,
        passthrough_columns,
        settings.threshold,
    )
    return write_parquet(responses_df, f"{output_dir}/answers")


def get_flagged_customers(
    customers_df: DataFrame, model: Transformer, settings: Settings
) -> DataFrame:
    """Return the deduplicated customers whose probability is at or above the business threshold."""
    return deduplicate(
        model.transform(customers_df).filter(
            f"probability >= {sql.literal(settings.business_threshold)}"
        )
    )


def write_contact_lists(
    flagged_df: DataFrame,
    actions: Mapping[str, str],
    fallback_action: str,
    segments: Segments,
    output_dir: str,
    settings: Settings,
) -> DataFrame:
    """Write and return ``contacts``: flagged customers and their segments, partitioned by action."""
    contacts_df = assign_actions(
        segments.transform(flagged_df), actions, fallback_action
    )
    columns = [settings.id_column, "action", "probability", *segments.features]
    return write_parquet(
        contacts_df.select(*sql.names(columns)), f"{output_dir}/contacts", "action"
    ).select(*sql.names(columns))
