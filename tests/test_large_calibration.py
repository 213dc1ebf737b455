"""Tests for calibrating boosted models trained on binned data."""

import numpy as np
import pytest
from holdfast.stages import encoding
from tests.helpers import column
from tests.large_fits import ROLES


@pytest.mark.parametrize(
    "odd_level", ["concat('it', chr(39), chr(92), '$', '{x}')", "string(X'FF')"]
)
def test_inline_target_encoding_matches_join_based_encoding(
    spark, monkeypatch, odd_level
):
    level_expr = (
        f"array('a', 'A', '', NULL, {odd_level}, 'unseen')[int(id % 6)] AS level"
    )
    df = spark.range(0, 60, 1, 1).selectExpr(
        "id", "int(id % 7 < id % 6) AS y", level_expr
    )
    encoder = encoding.TargetEncoder(["level"], "y")
    train_df = df.filter("id % 6 < 5")
    inline_rates = column(encoder.fit(train_df).transform(df), "level")
    monkeypatch.setattr(encoding, "MAX_INLINE_RATES", 0)
    assert inline_rates == column(encoder.fit(train_df).transform(df), "level")
