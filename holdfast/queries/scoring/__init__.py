"""Batch and streaming inference with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.campaigns import select_top_fraction
from holdfast.operators.cleaning import deduplicate
from holdfast.plans import scoring
from holdfast.presets import SHOP, rules
from holdfast.queries import table, table_path
from holdfast.runtime import scratch_folder
from holdfast.sources.saved_models import load_linear, load_trees
from holdfast.stages.rules import Segments
from holdfast.streaming.files import FileStream
from holdfast.streaming.scoring import (
    answer_stream,
    feed_schema,
    request_schema,
    upsert_scores,
)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with both saved models at the default and business thresholds."""
    models = {
        "trees": load_trees(spark, table_path(data_dir, "tree_nodes")),
        "linear": load_linear(spark, table_path(data_dir, "linear_terms")),
    }
    return scoring.score_customers(
        table(spark, data_dir, "shoppers"),
        models,
        scratch_folder(spark, "scoring"),
        SHOP,
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of customers, ranked by churn risk, for campaign targeting."""
    model = load_trees(spark, table_path(data_dir, "tree_nodes"))
    scored_df = model.transform(table(spark, data_dir, "shoppers")).select(
        "customer_id", "margin", "probability"
    )
    # Duplicate customer rows get identical scores, so deduplicate after projecting to fewer columns.
    top_risk_df = select_top_fraction(
        deduplicate(scored_df), "margin", "customer_id", rules.CAMPAIGN_SHARE
    )
    return top_risk_df.select("customer_id", "risk_rank", "probability")


def retention_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route flagged customers to matching retention actions and write a contact list per action."""
    model = load_trees(spark, table_path(data_dir, "tree_nodes"))
    flagged_df = scoring.get_flagged_customers(
        table(spark, data_dir, "shoppers"), model, SHOP
    )
    value_tiers = Segments({"value_tier": rules.SEGMENTS["value_tier"]})
    output_dir = scratch_folder(spark, "campaigns")
    return scoring.write_contact_lists(
        flagged_df, rules.ACTIONS, rules.FALLBACK_ACTION, value_tiers, output_dir, SHOP
    )


def score_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored JSON request, returning either a prediction and probability or an error."""
    model = load_trees(spark, table_path(data_dir, "tree_nodes"))
    requests_df = table(spark, data_dir, "score_requests").select(
        "request_id", "payload"
    )
    return scoring.score_requests(
        requests_df, model, scratch_folder(spark, "requests"), SHOP
    )


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with exactly-once output across restarts."""
    output_dir = scratch_folder(spark, "request-stream")
    request_stream = FileStream(
        table_path(data_dir, "score_requests"),
        request_schema(SHOP),
        f"{output_dir}/progress",
    )
    responses_df = answer_stream(
        spark,
        request_stream,
        table_path(data_dir, "tree_nodes"),
        f"{output_dir}/answers",
        SHOP,
    )
    return responses_df.drop("received_at")


def daily_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed incrementally and upsert each customer's latest churn risk into the scores table."""
    output_dir = scratch_folder(spark, "current-scores")
    feed_stream = FileStream(
        table_path(data_dir, "shopper_feed"),
        feed_schema(SHOP),
        f"{output_dir}/progress",
    )
    latest_scores_df = upsert_scores(
        spark,
        feed_stream,
        table_path(data_dir, "tree_nodes"),
        f"{output_dir}/scores",
        SHOP,
    )
    return latest_scores_df.selectExpr(
        "customer_id", "feed_id", "date(as_of) AS as_of_date", "probability", "flagged"
    )
