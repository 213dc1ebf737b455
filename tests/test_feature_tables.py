"""Test the wide feature tables against pandas reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd

from holdfast.presets import recipes
from holdfast.presets.tables import DOUBLE_COLUMNS, NUMERIC_COLUMNS, STRING_COLUMNS
from holdfast.queries import features, preparation, selection
from tests.helpers import read_pandas_table


def sort_by_customer(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values("customer_id").reset_index(drop=True)


def impute_and_cap(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    medians = train_df[DOUBLE_COLUMNS].drop(columns="cashback_amount").median()
    return df.fillna(medians).assign(cashback_amount=df.cashback_amount.clip(60, 300))


def assert_columns_close(
    actual_df: pd.DataFrame, expected: dict[str, pd.Series]
) -> None:
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual_df[name], values, rtol=1e-9, atol=1e-9, err_msg=name
        )


def test_interactions_skip_missing_factors(spark, tiny_dir):
    raw_df = sort_by_customer(read_pandas_table(tiny_dir, "shoppers"))
    expected = {
        name: raw_df[list(columns)].prod(axis=1)
        for name, columns in recipes.INTERACTIONS.items()
    }
    expected |= {f"{column}_power_2": raw_df[column] ** 2 for column in recipes.SQUARED}
    assert_columns_close(
        sort_by_customer(features.interaction_features(spark, tiny_dir).toPandas()),
        expected,
    )


def test_prepare_by_column_type_matches_pandas(spark, tiny_dir):
    train_df = read_pandas_table(tiny_dir, "shoppers")
    test_df = sort_by_customer(read_pandas_table(tiny_dir, "holdout_shoppers"))
    means = train_df[NUMERIC_COLUMNS].mean()
    imputed_df = train_df[NUMERIC_COLUMNS].fillna(means)
    iqr = (imputed_df.quantile(0.75) - imputed_df.quantile(0.25)).replace(0, 1)
    scaled_df = (test_df[NUMERIC_COLUMNS].fillna(means) - imputed_df.median()) / iqr
    expected = dict(scaled_df) | {
        f"{a}*{b}": scaled_df[a] * scaled_df[b]
        for a, b in combinations(NUMERIC_COLUMNS, 2)
    }
    for column in STRING_COLUMNS:
        category_indices = {
            category: i
            for i, category in enumerate(sorted(train_df[column].dropna().unique()))
        }
        expected[f"{column}_slot"] = (
            test_df[column].fillna(train_df[column].mode()[0]).map(category_indices)
        )
    assert_columns_close(
        sort_by_customer(
            preparation.prepare_by_column_type(spark, tiny_dir).toPandas()
        ),
        expected,
    )


def test_correlation_filter_matches_pandas(spark, tiny_dir):
    base_df = read_pandas_table(tiny_dir, "shoppers")[NUMERIC_COLUMNS].fillna(0)
    interactions_df = pd.DataFrame(
        {
            f"{a}_x_{b}": base_df[a] * base_df[b]
            for a, b in combinations(NUMERIC_COLUMNS, 2)
        }
    )
    feature_dfs = [
        base_df,
        np.sqrt(base_df.clip(0)).add_prefix("sqrt_"),
        np.log1p(base_df.clip(0)).add_prefix("log_"),
        interactions_df,
    ]
    corr_matrix = pd.concat(feature_dfs, axis=1).corr().abs()
    max_abs_corr = corr_matrix.where(np.tri(len(corr_matrix), k=-1, dtype=bool)).max(
        axis=1
    )

    actual_df = (
        selection.correlation_filter(spark, tiny_dir)
        .toPandas()
        .sort_values("column_no")
    )
    assert list(actual_df.feature) == list(corr_matrix.columns)
    np.testing.assert_allclose(actual_df.max_abs_corr, max_abs_corr, rtol=1e-9)
    assert list(actual_df.kept) == list(~(max_abs_corr > 0.95))
