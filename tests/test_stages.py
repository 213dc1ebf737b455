import logging
import math

import pytest
from pyspark.ml import Pipeline, PipelineModel

from holdfast.stages.arithmetic import Arithmetic, Interactions, Polynomial
from holdfast.stages.encoding import TargetEncoder, OneHot, IndexEncoder
from holdfast.stages.filters import (
    CorrelationFilter,
    DropColumns,
    FilterRows,
    SparseFilter,
    VarianceFilter,
)
from holdfast.stages.groups import GroupStatistics
from holdfast.stages.imputation import FillNulls, Impute
from holdfast.stages.outliers import Outliers
from holdfast.stages.ranks import PercentileRanks
from holdfast.stages.recipe import FittedRecipe, Recipe
from holdfast.stages.rules import Bins, CompositeScores, Flags, Segments
from holdfast.stages.scaling import RobustScale, StandardScale, ZScores
from tests.helpers import NAN, column, rows


@pytest.fixture
def numbers(frame):
    return frame("id int, x double", enumerate([1.0, 2.0, 4.0, 10.0, None, NAN]))


def fit_transform_column(stage, df, col_name):
    return column(stage.fit(df).transform(df), col_name)


@pytest.mark.parametrize(
    ("strategy", "fill"), [("median", 3), ("mean", 4.25), ("mode", 1)]
)
def test_imputation_strategies(numbers, strategy, fill):
    assert fit_transform_column(Impute({"x": strategy}), numbers, "x") == [
        1,
        2,
        4,
        10,
        fill,
        fill,
    ]


def test_imputation_preserves_dtypes_and_handles_all_null_columns(frame):
    df = frame(
        "t string, n int, none string, x double",
        [(t, None, None, None) for t in [*"babac", None]],
    )
    imputer = Impute({"t": "mode", "n": "mode", "none": "mode", "x": "median"}).fit(df)
    assert imputer.values == {"t": "a", "n": 0, "none": None, "x": None}
    assert imputer.transform(df).dtypes == df.dtypes


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ({"action": "clip", "lower": 2, "upper": 5}, [2, 2, 4, 5, None, None]),
        ({"lower": 0, "lower_q": 0.25, "upper_q": 0.75}, [1.75, 2, 4, 5.5, None, None]),
        ({"action": "remove", "lower": 0, "lower_q": 0.25, "upper_q": 0.75}, [1, 2, 4]),
    ],
)
def test_outlier_rules(numbers, rule, expected):
    assert (
        fit_transform_column(
            Outliers({"x": rule, "id": {"action": "none"}}), numbers, "x"
        )
        == expected
    )


def test_one_hot_encoding_avoids_column_name_collisions(frame):
    # The unusual category values are synthetic edge cases.
    categories = [
        "Card",
        "card",
        "Card ",
        "",
        "a.b",
        "`${x}`",
        "it's",
        "Chèque",
        "Che\u0300que",
        "Ｗ",
        "🎁",
    ]
    df = frame(
        "id int, t string, t_card int",
        [(i, value, 7) for i, value in enumerate([*categories, None, "unseen"])],
    )
    encoder = OneHot(["t"]).fit(df.filter("t != 'unseen'"))
    encoded_df = encoder.transform(df)
    assert len({name.lower() for name in encoded_df.columns}) == len(categories) + 2
    assert column(encoded_df, "t_card") == [7] * 13
    indices = [*map(sorted(categories).index, categories), None, None]
    assert column(IndexEncoder(encoder.vocabularies).transform(df), "t_slot") == indices
    assert [row[2:] for row in sorted(encoded_df.collect())] == [
        tuple(int(i == j) for i in range(11)) for j in indices
    ]
    assert list(encoder.terms().values()) == [
        f"t_{category}" for category in sorted(categories)
    ]


def test_one_hot_encodes_rare_and_unseen_categories_as_other(frame):
    encoder = OneHot(["t"], drop_first=True, max_categories=3).fit(
        frame("t string", "ccbbdda")
    )
    encoded_df = encoder.transform(
        frame("id int, t string", enumerate(["b", "c", "d", "new", None]))
    )
    assert encoded_df.columns == ["id", "t_c", "t_other"]
    assert rows(encoded_df) == [(0, 0, 0), (1, 1, 0), (2, 0, 1), (3, 0, 1), (4, 0, 0)]


def test_target_encoding_smooths_towards_global_mean(frame):
    df = frame(
        "id int, t string, y int", [(0, "a", 1), (1, "a", 1), (2, "b", 0), (3, None, 0)]
    )
    assert fit_transform_column(TargetEncoder(["t"], "y", smoothing=2), df, "t") == [
        0.75,
        0.75,
        1 / 3,
        0.5,
    ]


@pytest.mark.parametrize(
    ("stage", "output", "center", "spread"),
    [
        (StandardScale(["x"]), "x", 4.25, 3.4910600),
        (RobustScale(["x"]), "x", 3, 3.75),
        (ZScores(["x"]), "x_zscore", 4.25, 4.0311289),
    ],
)
def test_scalers(numbers, frame, stage, output, center, spread):
    expected = [pytest.approx((x - center) / spread) for x in (1, 2, 4, 10)]
    assert fit_transform_column(stage, numbers, output) == [*expected, None, None]
    constant_df = frame("id int, x double", enumerate([0.1] * 31)).repartition(4)
    assert fit_transform_column(stage, constant_df, output) == [0] * 31


def test_arithmetic_never_returns_nan_or_infinity(frame):
    df = frame(
        "id int, a double, b double",
        [(0, 2, 3), (1, NAN, 4), (2, None, None), (3, -1, 0), (4, 1e308, 1e-308)],
    )
    features = [
        {"name": op, "operation": op, "operands": ["a", "b"]}
        for op in ("ratio", "product")
    ]
    features += [
        {"name": op, "operation": op, "operands": ["a"], "power": 1.5}
        for op in ("power", "log", "sqrt")
    ]
    result_df = Interactions({"both": ["a", "b"]}).transform(
        Arithmetic(features).transform(df)
    )
    assert column(result_df, "ratio") == [2 / 3, 0, 0, 0, 0]
    assert column(result_df, "product")[:3] == [6, None, None]
    assert column(result_df, "both")[:3] == [6, 4, 1]
    assert column(result_df, "power") == [pytest.approx(2**1.5), None, None, None, None]
    assert column(result_df, "log")[:4] == [
        pytest.approx(math.log(3)),
        None,
        None,
        None,
    ]
    assert column(result_df, "sqrt")[:4] == [math.sqrt(2), None, None, 0]


def test_polynomial_feature_names_and_values(frame):
    expanded_df = Polynomial(["a", "b"]).transform(frame("a int, b int", [(2, 3)]))
    assert expanded_df.first().asDict() == {
        "a": 2,
        "b": 3,
        "a^2": 4,
        "a*b": 6,
        "b^2": 9,
    }


def test_rules_treat_nan_as_missing(numbers):
    assert column(Flags({"big": "x > 3"}).transform(numbers), "big") == [
        0,
        0,
        1,
        1,
        0,
        0,
    ]
    segments = Segments(
        {"size": {"rules": [("x > 5", "L"), ("x > 1", "M")], "default": "?"}}
    )
    assert column(segments.transform(numbers), "size") == list("?MML??")
    named_segments = Segments(
        {"size": {"rules": [("x > 5", 2)], "default": 1, "names": "SL"}}, named=True
    )
    assert column(named_segments.transform(numbers), "size") == list("SSSLSS")
    bins = Bins({"bin": {"column": "x", "edges": [1, 2, 4], "labels": ["low", "high"]}})
    assert column(bins.transform(numbers), "bin") == [
        "low",
        "low",
        "high",
        None,
        None,
        None,
    ]
    assert column(FilterRows("x > 3").transform(numbers), "id") == [2, 3]


def test_composite_scores_scale_by_training_range_and_are_null_if_constant(numbers):
    scores_df = (
        CompositeScores({"s": "2 * x", "flat": "1"})
        .fit(numbers.filter("id IN (1, 2)"))
        .transform(numbers)
    )
    assert column(scores_df, "s") == [-50, 0, 100, 400, None, None]
    assert column(scores_df, "flat") == [None] * 6


def test_percentile_ranks_for_seen_and_unseen_values(frame, at_any_size):
    model = PercentileRanks(["x", "y"]).fit(
        frame("x double, y double", [(x, None) for x in (0, 2, 2, 5, 7, None)])
    )
    df = frame(
        "id int, x double, y double",
        [(i, x, 1) for i, x in enumerate([-1, -0.0, 2, 3, 7, 9, None, NAN])],
    )
    assert column(model.transform(df), "x_percentile_rank") == [
        0.1,
        0.2,
        0.5,
        0.7,
        1,
        1,
        None,
        None,
    ]
    assert column(model.transform(df), "y_percentile_rank") == [None] * 8


def test_group_statistics_with_multiple_grouping_keys(frame, at_any_size):
    train_df = frame(
        "k string, n int", [("a", 1)] * 6 + [("a", 8), ("b", 8), (None, 8)]
    )
    features = [
        {"name": "middle", "group_by": "k", "column": "n", "function": "median"},
        {"name": "total", "group_by": "n", "column": "n", "function": "sum"},
    ]
    test_df = frame(
        "id int, k string, n int",
        [(0, "a", 8), (1, "b", 1), (2, None, None), (3, "A", 2)],
    )
    result_df = (
        GroupStatistics(features)
        .fit(train_df)
        .transform(test_df)
        .select("id", "middle", "total")
    )
    assert rows(result_df) == [(0, 1, 24), (1, 8, 6), (2, None, None), (3, None, None)]


def test_correlation_filter_compares_against_already_dropped_columns(frame):
    data = [(u, u + 0.25 * v, u + 0.5 * v) for u in (-1, 1) for v in (-1, 1)]
    assert CorrelationFilter(0.95).fit(
        frame("a double, b double, c double", data)
    ).dropped == ["b", "c"]


def test_filter_thresholds_use_strict_inequality(frame):
    df = frame("half int, rare int", [(0, 1), (1, None), (0, None), (1, None)])
    assert VarianceFilter(0.25).fit(df).dropped == ["half", "rare"]
    assert SparseFilter(0.75).fit(df).dropped == []
    assert SparseFilter(0.7).fit(df).transform(df).columns == ["half"]


def test_missing_columns_warn_by_default_and_raise_in_strict_mode(numbers, caplog):
    with caplog.at_level(logging.WARNING):
        assert DropColumns(["x", "gone"]).transform(numbers).columns == ["id"]
        assert Flags({"ok": "x > 1", "bad": "lost > 1"}).transform(numbers).columns == [
            "id",
            "x",
            "ok",
        ]
    assert "gone" in caplog.text
    assert "lost" in caplog.text
    with pytest.raises(ValueError, match="gone"):
        Recipe.from_config(
            {"impute": {"strategies": {"gone": "mean"}}}, strict=True
        ).fit(numbers)


def test_invalid_recipe_config_raises(numbers):
    with pytest.raises(ValueError, match="Unknown stage"):
        Recipe.from_config({"scal": {}})
    with pytest.raises(TypeError, match="colums"):
        Recipe.from_config({"scale": {"colums": ["x"]}})
    with pytest.raises(ValueError, match="Unknown operation"):
        Arithmetic([{"name": "y", "operation": "cube", "operands": ["x"]}]).transform(
            numbers
        )
    assert Recipe.from_config({"scale": {"enabled": False}}).stages == {}


def test_audit_tracks_row_counts_through_outlier_removal(numbers):
    rules = {"x": {"action": "remove", "lower": 1, "upper": 5}}
    config = {"impute": {"constants": {"x": 0}}, "outliers": {"rules": rules}}
    audit_df = Recipe.from_config(config).fit(numbers).audit(numbers)
    assert rows(audit_df) == [
        (1, "validate", 6, 2, 2, 0),
        (2, "impute", 6, 2, 0, 2),
        (3, "outliers", 3, 2, 0, 0),
    ]


def test_recipe_save_load_round_trip(numbers, tmp_path, at_any_size):
    config = {
        "impute": {"strategies": {"x": "median"}},
        "group_statistics": {
            "features": [{"name": "mean_id", "group_by": "x", "column": "id"}]
        },
        "percentile_ranks": {"columns": ["x"]},
        "scale": {"exclude": ["id"]},
    }
    fitted = Recipe.from_config(config).fit(numbers)
    path = str(tmp_path / "recipe")
    fitted.save(path)
    assert rows(FittedRecipe.load(path).transform(numbers)) == rows(
        fitted.transform(numbers)
    )
    with pytest.raises(FileExistsError):
        fitted.save(path)
    with pytest.raises(TypeError):
        FillNulls.load(path)


def test_stages_work_in_an_mllib_pipeline(numbers, tmp_path):
    model = Pipeline(stages=[Impute({"x": "mean"}), ZScores(["x"])]).fit(numbers)
    model.save(str(tmp_path / "model"))
    assert rows(PipelineModel.load(str(tmp_path / "model")).transform(numbers)) == rows(
        model.transform(numbers)
    )
