import pandas as pd
import pytest

from holdfast.operators.columns import ColumnRoles
from holdfast.operators.splitting import sample_rows, split_rows, with_class_weights
from holdfast.queries import splitting
from tests.helpers import column, physical_plan, rows


def test_three_way_split_preserves_class_proportions(spark, tiny_dir):
    split_df = splitting.stratified_three_way_split(spark, tiny_dir)
    assert "SinglePartition" not in physical_plan(split_df)
    for _, class_rows in split_df.toPandas().groupby("churn"):
        sizes = class_rows.split.value_counts()
        assert abs(sizes["test"] - 0.2 * len(class_rows)) <= 0.5
        assert abs(sizes["validation"] - 0.2 * (len(class_rows) - sizes["test"])) <= 0.5


def test_folds_are_balanced_within_each_class(spark, tiny_dir):
    for _, class_rows in (
        splitting.stratified_folds(spark, tiny_dir).toPandas().groupby("churn")
    ):
        for fold_col, fold_count in (("tuning_fold", 5), ("calibration_fold", 10)):
            sizes = class_rows[fold_col].value_counts()
            assert sorted(sizes.index) == list(range(fold_count))
            assert sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize("stratify", [True, False])
def test_split_assignment_is_independent_of_partitioning_and_id_order(spark, stratify):
    df = spark.range(2000).selectExpr("id", "int(id % 5 = 0) AS y")
    split_df = split_rows(df, ColumnRoles("id", "y"), {"test": 0.3}, stratify=stratify)
    assert rows(
        split_rows(
            df.repartition(5), ColumnRoles("id", "y"), {"test": 0.3}, stratify=stratify
        )
    ) == rows(split_df)
    test_ids = column(split_df.where("split = 'test'"), "id")
    assert len(test_ids) == 600
    assert sum(test_ids) / 600 == pytest.approx(1000, abs=80)


def test_samples_have_exact_size_and_are_deterministic(spark, small_dir):
    sampled_ids = column(
        splitting.sample_rows(spark, small_dir), "customer_id", "customer_id"
    )
    assert len(set(sampled_ids)) == 1000
    assert rows(sample_rows(spark.range(99), "id", 10)) == rows(
        sample_rows(spark.range(99).repartition(3), "id", 10)
    )
    assert sample_rows(spark.range(7), "id", 10).count() == 7


def test_single_class_has_unit_weights(frame):
    assert column(
        with_class_weights(frame("id int, y int", [(0, 1), (1, 1)]), "y"), "weight"
    ) == [1, 1]
