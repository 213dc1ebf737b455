"""Feature engineering and customer segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.campaigns import segment_by_rules
from holdfast.operators.cleaning import deduplicate
from holdfast.operators.columns import aggregate
from holdfast.operators.quantiles import with_percentile_rank
from holdfast.presets import SHOP, recipes, rules
from holdfast.presets.tables import NUMERIC_COLUMNS
from holdfast.queries import table, table_path
from holdfast.runtime import checkpoint, scratch_folder, run_concurrently
from holdfast.stages.arithmetic import Arithmetic
from holdfast.stages.groups import GroupStatistics
from holdfast.stages.imputation import FillNulls, Impute
from holdfast.stages.ranks import PercentileRanks
from holdfast.stages.recipe import Recipe
from holdfast.stages.rules import Bins, CompositeScores, Flags, Segments
from holdfast.stages.scaling import ZScores
from holdfast.streaming.files import FileStream
from holdfast.streaming.scoring import transform_feature_stream, feed_schema

_RISK_SCORE = {"churn_risk_score": rules.SCORES["churn_risk_score"]}


def lifecycle_churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts, churn rate and mean risk score by lifecycle stage."""
    impute_columns = [
        "tenure",
        "order_count",
        "day_since_last_order",
        "warehouse_to_home",
    ]
    required_columns = [
        "customer_id",
        "churn",
        "complain",
        "satisfaction_score",
        *impute_columns,
    ]
    customers_df = checkpoint(
        deduplicate(table(spark, data_dir, "shoppers").select(*required_columns))
    )
    recipe = Recipe(
        {
            "impute": Impute(dict.fromkeys(impute_columns, "median")),
            "stage": Segments({"lifecycle_stage": rules.SEGMENTS["lifecycle_stage"]}),
            "risk": CompositeScores(_RISK_SCORE),
        }
    )
    aggregations = {
        "customers": "count(*)",
        "labelled": "count(churn)",
        "churners": "count_if(churn = 1)",
        "churn_rate": "avg(churn)",
        "mean_risk": "avg(churn_risk_score)",
    }
    return aggregate(
        recipe.fit(customers_df).transform(customers_df),
        ["lifecycle_stage"],
        aggregations,
    )


def arithmetic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one feature for each of the seven arithmetic operations; the last uses an earlier derived feature."""
    contact_columns = ["number_of_device_registered", "number_of_address"]
    feature_specs = [
        {
            "name": "order_value",
            "operation": "product",
            "operands": ["order_count", "cashback_amount"],
        },
        {
            "name": "full_price_orders",
            "operation": "difference",
            "operands": ["order_count", "coupon_used"],
        },
        {"name": "contact_points", "operation": "sum", "operands": contact_columns},
        {
            "name": "growth_power",
            "operation": "power",
            "operands": ["order_amount_hike_from_last_year"],
            "power": 1.5,
        },
        {"name": "cashback_root", "operation": "sqrt", "operands": ["cashback_amount"]},
        {
            "name": "log_idle_days",
            "operation": "log",
            "operands": ["day_since_last_order"],
        },
        {
            "name": "full_price_share",
            "operation": "ratio",
            "operands": ["full_price_orders", "order_count"],
        },
    ]
    features_df = Arithmetic(feature_specs).transform(
        table(spark, data_dir, "shoppers")
    )
    return features_df.select("customer_id", *(spec["name"] for spec in feature_specs))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shop preset's 15 interaction terms, which skip null factors, and four squared terms."""
    shoppers_df = table(spark, data_dir, "shoppers").select(
        "customer_id", *NUMERIC_COLUMNS
    )
    recipe = Recipe.from_config(
        {
            stage_name: SHOP.features[stage_name]
            for stage_name in ("interactions", "powers")
        }
    )
    return recipe.fit(shoppers_df).transform(shoppers_df).drop(*NUMERIC_COLUMNS)


def group_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add seven cashback statistics, grouped by payment mode, to each customer row."""
    shoppers_df = table(spark, data_dir, "shoppers").select(
        "customer_id", "preferred_payment_mode", "cashback_amount"
    )
    feature_specs = [
        {
            "name": f"group_{agg_func}",
            "group_by": "preferred_payment_mode",
            "column": "cashback_amount",
            "function": agg_func,
        }
        for agg_func in ("count", "sum", "mean", "std", "min", "max", "median")
    ]
    return (
        GroupStatistics(feature_specs)
        .fit(shoppers_df)
        .transform(shoppers_df)
        .drop("cashback_amount")
    )


def score_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged score with per-customer score statistics and its percentile rank within its model."""
    score_log_df = table(spark, data_dir, "score_log").select(
        "score_id", "customer_id", "model_name", "y_prob"
    )
    feature_specs = [
        {
            "name": f"customer_{agg_func}",
            "group_by": "customer_id",
            "column": "y_prob",
            "function": agg_func,
        }
        for agg_func in ("count", "mean", "max", "median")
    ]
    ranked_df, customer_stats = run_concurrently(
        spark,
        lambda: checkpoint(
            with_percentile_rank(
                score_log_df, "y_prob", "model_percentile_rank", ["model_name"]
            )
        ),
        lambda: GroupStatistics(feature_specs).fit(score_log_df),
    )
    enriched_df = customer_stats.transform(ranked_df)
    return enriched_df.select(
        "score_id",
        "customer_id",
        *(spec["name"] for spec in feature_specs),
        "model_percentile_rank",
    )


def lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a lifecycle stage, a value tier and five behaviour flags."""
    segmented_df = Segments(rules.SEGMENTS).transform(
        table(spark, data_dir, "shoppers")
    )
    return (
        Flags(rules.FLAGS)
        .transform(segmented_df)
        .select("customer_id", *rules.SEGMENTS, *rules.FLAGS)
    )


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer's engagement, churn risk and loyalty from 0 to 100."""
    shoppers_df = table(spark, data_dir, "shoppers")
    return (
        CompositeScores(rules.SCORES)
        .fit(shoppers_df)
        .transform(shoppers_df)
        .select("customer_id", *rules.SCORES)
    )


def bin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin seven numeric features into labelled ranges."""
    return (
        Bins(rules.TIERS)
        .transform(table(spark, data_dir, "shoppers"))
        .select("customer_id", *rules.TIERS)
    )


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to segments using an analyst-maintained table of ordered rules."""
    customers_df = deduplicate(
        table(spark, data_dir, "shoppers").select("customer_id", *NUMERIC_COLUMNS)
    )
    return segment_by_rules(
        customers_df, table(spark, data_dir, "segment_rules"), NUMERIC_COLUMNS
    ).drop(*NUMERIC_COLUMNS)


def fitted_ranks_for_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks and z-scores for feed rows against the training distribution."""
    recipe = Recipe(
        {"ranks": PercentileRanks(recipes.RANKED), "zscores": ZScores(recipes.Z_SCORED)}
    )
    feed_df = table(spark, data_dir, "shopper_feed").select("feed_id", *NUMERIC_COLUMNS)
    return (
        recipe.fit(table(spark, data_dir, "shoppers"))
        .transform(feed_df)
        .drop(*NUMERIC_COLUMNS)
    )


def stream_feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a feature recipe once, then apply it to the streaming feed."""
    avg_cashback_spec = {
        "name": "avg_cashback_by_payment_mode",
        "group_by": "preferred_payment_mode",
        "column": "cashback_amount",
    }
    derived_columns = ["order_count_zscore", avg_cashback_spec["name"], *_RISK_SCORE]
    recipe = Recipe(
        {
            "impute": Impute({"tenure": "median"}),
            "zscores": ZScores(["order_count"]),
            "risk": CompositeScores(_RISK_SCORE),
            "group_statistics": GroupStatistics([avg_cashback_spec]),
            "zero_fill": FillNulls(dict.fromkeys(["tenure", *derived_columns], 0)),
        }
    )
    output_dir = scratch_folder(spark, "feed-features")
    recipe.fit(table(spark, data_dir, "shoppers")).save(f"{output_dir}/recipe")
    feed_stream = FileStream(
        table_path(data_dir, "shopper_feed"),
        feed_schema(SHOP),
        f"{output_dir}/progress",
    )
    features_df = transform_feature_stream(
        spark, feed_stream, f"{output_dir}/recipe", f"{output_dir}/features"
    )
    return features_df.selectExpr(
        "feed_id", "customer_id", "tenure AS tenure_filled", *derived_columns
    )
