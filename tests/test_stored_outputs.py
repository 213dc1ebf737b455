"""Test that the files written by queries match the results they return."""

from pathlib import Path

import pandas as pd
import pytest

from holdfast.presets.tables import ROLES
from holdfast.queries import evaluation, preparation, profiling, selection
from tests.helpers import read_pandas_table


@pytest.fixture
def output(tmp_path, monkeypatch):
    """Redirect query output to a temporary directory and return its path."""
    output_dir = tmp_path / "output"
    for module in (evaluation, preparation, profiling, selection):
        monkeypatch.setattr(module, "scratch_folder", lambda *_: str(output_dir))
    return output_dir


def read_csv_output(output_dir: Path) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(output_dir.glob("part-*"))), ignore_index=True
    )


def read_parquet_output(output_dir: Path) -> pd.DataFrame:
    return pd.read_parquet(
        [str(part_file) for part_file in sorted(output_dir.glob("part-*"))]
    )


@pytest.mark.parametrize(
    "query", [selection.variance_filter, selection.correlation_filter]
)
def test_train_and_test_outputs_use_features_selected_on_train(
    spark, tiny_dir, output, query
):
    selection_df = query(spark, tiny_dir).toPandas()
    train_df = read_parquet_output(output / "train")
    test_df = read_parquet_output(output / "test")
    assert list(train_df.columns) == list(test_df.columns)
    assert len(train_df) == len(read_pandas_table(tiny_dir, "shoppers"))
    assert len(test_df) == len(read_pandas_table(tiny_dir, "holdout_shoppers"))

    retained_df = selection_df[selection_df.kept]
    features_df = train_df.drop(columns=list(ROLES.columns))
    assert 0 < len(retained_df) < len(selection_df)
    if query is selection.variance_filter:
        assert sorted(features_df.var(ddof=0)) == pytest.approx(
            sorted(retained_df.variance)
        )
    else:
        assert set(features_df.columns) == set(retained_df.feature)


def test_leaderboard_csv_matches_query_result(spark, tiny_dir, output):
    leaderboard_df = (
        evaluation.model_leaderboard(spark, tiny_dir).orderBy("place").toPandas()
    )
    pd.testing.assert_frame_equal(
        read_csv_output(output), leaderboard_df, check_dtype=False
    )
