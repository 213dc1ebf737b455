"""Test data and helpers for comparing the large-table and small-table fitting code paths."""

import pytest
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from holdfast.operators.columns import ColumnRoles
from holdfast.runtime import checkpoint

ROLES = ColumnRoles("id", "y")


def make_large_dataset(spark: SparkSession) -> DataFrame:
    """Build a two-partition dataset that is larger than the sample used to choose split points."""
    feature_exprs = (
        "randn(1) AS x",
        "floor(rand(4) * 5) - 1 AS level",
        "IF(rand(7) < 0.2, NULL, exp(randn(10))) AS amount",
    )
    features_df = spark.range(0, 12_000, 1, 2).selectExpr("id", *feature_exprs)
    return checkpoint(
        features_df.selectExpr(
            "*", "int(x + level / 2 + nvl(amount, 0) / 4 + randn(13) > 2) AS y"
        )
    )


def record_block_jobs(monkeypatch: pytest.MonkeyPatch) -> list[RDD]:
    """Patch ``RDD.collect`` and return a list that records the RDD of each subsequent job over blocks."""
    collected_rdds, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected_rdds.append(rdd) or original_collect(rdd)
    )
    return collected_rdds
