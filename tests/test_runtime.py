from types import SimpleNamespace

import pytest

from holdfast import runtime
from holdfast.functions import sql


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = runtime.scratch_folder(spark, "report")
    second = runtime.scratch_folder(spark, "report")
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir") in first


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(runtime.SizeLimitExceededError):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    persisted_df = spark.range(5).persist()
    temp_df = spark.range(6)
    with runtime.cached(persisted_df), runtime.cached(temp_df):
        assert temp_df.storageLevel.useMemory
    assert persisted_df.storageLevel.useMemory
    assert not temp_df.storageLevel.useMemory
    persisted_df.unpersist()


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert runtime.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_literals_round_trip_through_sql(spark):
    # The injection strings are synthetic test data.
    values = [
        "it's",
        "a\\b",
        "${env:HOME}",
        "') OR true --",
        "玩具\n",
        "",
        1e-300,
        -0.1,
        2**62,
        -3,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values
