import numpy as np
import pandas as pd
import pytest

from holdfast.operators import correlation, profile
from holdfast.operators.columns import validate_table
from holdfast.operators.drift import population_stability_index
from holdfast.presets.tables import NUMERIC_COLUMNS
from holdfast.queries import profiling
from tests.helpers import NAN, column, read_pandas_table, rows


@pytest.fixture
def awkward(frame):
    data = [
        (1.0, 0.1, None, "b", None),
        (2.0, 0.1, NAN, "", None),
        (9.0, 0.1, None, "b", None),
    ]
    return frame(
        "`a b.c` double, constant double, empty double, text string, no_text string",
        data,
    )


def test_validation_rejects_empty_tables_and_missing_columns(frame):
    assert validate_table(frame("a int", [[1]]), ["a"]).columns == ["a"]
    with pytest.raises(ValueError, match="empty"):
        validate_table(frame("a int", []))
    with pytest.raises(ValueError, match="Missing required columns: b"):
        validate_table(frame("a int", [[1]]), ["a", "b"])


def test_describe_handles_constant_and_empty_columns(awkward):
    stats = {row.column_name: row for row in profile.describe(awkward).collect()}
    assert (stats["a b.c"].median, stats["constant"].std) == (2, 0)
    assert (stats["empty"].value_count, stats["empty"].mean, stats["empty"].q1) == (
        0,
        None,
        None,
    )
    assert (
        stats["text"].top_value,
        stats["text"].example_1,
        stats["text"].example_3,
    ) == ("b", "", None)
    assert (stats["no_text"].distinct_count, stats["no_text"].top_count) == (0, None)


@pytest.mark.parametrize("only", ["constant", "text"])
def test_describe_handles_numeric_only_and_string_only_tables(awkward, only):
    assert rows(
        profile.describe(awkward.select(only)).select("column_name", "value_count")
    ) == [(only, 3)]


def test_null_percentages_round_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "IF(id < 1, NULL, id) AS a", "IF(id < 3, NULL, id) AS b", "id"
    )
    assert profile.missing_summary(profile.profile_columns(df)).collect() == [
        ("b", 3, 0.38),
        ("a", 1, 0.12),
    ]


def test_all_duplicates_are_returned_when_group_exceeds_block_size(frame, monkeypatch):
    monkeypatch.setattr(profile, "REPEATS_PER_BLOCK", 4)
    df = frame("a int, b double", [(1, None)] * 9 + [(1, NAN), (2, 1.0)])
    assert rows(profile.find_duplicate_rows(df)) == [(1, None)] * 9


def test_spearman_uses_pairwise_complete_rows(frame):
    data = [(a, b, 1, None) for a, b in zip([1, 2, 3, 4, 5], [2, None, 1, 5, 4])]
    df = frame("a int, b int, constant int, empty int", data)
    result = {
        (row[0], row[1]): row[2:]
        for row in correlation.spearman_matrix(df, df.columns).collect()
    }
    assert result["a", "b"] == result["b", "a"] == (4, pytest.approx(0.6))
    assert (result["b", "b"], result["a", "constant"], result["a", "empty"]) == (
        (4, 1),
        (5, None),
        (0, None),
    )


def test_batched_spearman_matches_pandas_on_wide_table(frame):
    num_cols, rng = 100, np.random.default_rng(0)
    values = rng.integers(
        0, 12, size=(3 * correlation.RANKS_PER_BATCH // num_cols**2, num_cols)
    ).astype(float)
    values[rng.random(values.shape) < 0.1] = NAN
    df = frame(", ".join(f"c{i} double" for i in range(num_cols)), values.tolist())
    result = correlation.spearman_matrix(df, df.columns).toPandas()
    matrix = result.pivot(index="column_a", columns="column_b", values="spearman").loc[
        df.columns, df.columns
    ]
    np.testing.assert_allclose(
        matrix, pd.DataFrame(values).corr("spearman"), atol=1e-12
    )


def test_pearson_matrix_is_numerically_stable_with_large_offset(frame):
    values = (
        np.random.default_rng(0).normal(size=(200, 3)) @ np.triu(np.ones((3, 3))) + 1e9
    )
    df = (
        frame("a double, b double, c double", values.tolist())
        .repartition(3)
        .selectExpr("*", "0.1D AS constant")
    )
    matrix = correlation.pearson_matrix(df, df.columns)
    np.testing.assert_allclose(matrix[:3, :3], np.corrcoef(values.T), rtol=1e-7)
    assert np.isnan(matrix[3]).all()


def test_psi_is_zero_for_identical_distributions(awkward):
    result = population_stability_index(
        awkward, awkward.selectExpr("*", "1 AS day"), awkward.columns, "day"
    )
    assert column(result, "psi", "feature") == pytest.approx([0] * 5, abs=1e-12)


def test_approximate_profile_is_within_error_bounds(spark, small_dir):
    feed = read_pandas_table(small_dir, "shopper_feed")
    result = profiling.approx_column_profile(spark, small_dir).collect()
    assert len(result) == 19
    for row in result:
        values = feed[row.column_name].dropna()
        assert (row.value_count, row.null_count) == (
            len(values),
            len(feed) - len(values),
        )
        assert abs(row.approx_distinct - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )
        for name, quantile in {
            "p01": 0.01,
            "p25": 0.25,
            "p50": 0.5,
            "p75": 0.75,
            "p99": 0.99,
        }.items():
            if row.column_name not in NUMERIC_COLUMNS:
                assert row[name] is None
                continue
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1
