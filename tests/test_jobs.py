"""End-to-end CLI tests on a synthetic dataset whose schema differs from the shop preset."""

import csv
import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from holdfast.cli import main
from holdfast.presets import SHOP
from holdfast.settings import enabled
from holdfast.sources.saved_models import load_model
from tests.helpers import (
    SYNTHETIC_COLUMNS,
    SYNTHETIC_SCHEMA,
    column,
    make_synthetic_rows,
)

ROLES = ["id", "y"]
CONFIG = {
    "columns": SYNTHETIC_COLUMNS,
    "id_column": "id",
    "label_column": "y",
    "review_segments": ["plan"],
    "cleaning": {
        "filter_rows": {"condition": "visits < 5"},
        "encode": {"columns": ["plan"]},
    },
    "preprocessing": {
        "impute": {"strategies": {"x": "mean"}},
        "scale": {},
        "encode": {"columns": ["plan"]},
    },
    "repairs": {"impute": {"strategies": {"x": "mean"}}},
    "features": {
        "arithmetic": {
            "features": [
                {"name": "twice_x", "operation": "sum", "operands": ["x", "x"]}
            ]
        }
    },
    "model_inputs": {
        "encode": {"columns": ["plan"]},
        "correlation_filter": {"exclude": ROLES},
    },
    "fold_count": 2,
    "top_features": 3,
    "selection_repeats": 2,
    "evaluation_repeats": 2,
    "models": {"logistic": {"kind": "logistic"}},
    "f1_models": {
        "tree": {"kind": "tree", "max_depth": 3, "grids": {"f1": {"degree": [1, 2]}}}
    },
    "calibrated_model": {"kind": "boosted", "trees": 2},
    "calibration_folds": 3,
}


@pytest.fixture
def job(spark, frame, tmp_path):
    """Provide train and test paths, an output directory, and ``run`` to invoke the CLI with config overrides."""
    train = str(tmp_path / "train")
    test = str(tmp_path / "test")
    out = tmp_path / "out"
    frame(
        SYNTHETIC_SCHEMA,
        make_synthetic_rows(600, seed=1) + make_synthetic_rows(5, seed=1),
    ).write.parquet(train)
    frame(SYNTHETIC_SCHEMA, make_synthetic_rows(300, seed=2)).write.parquet(test)

    def run(*args, **overrides):
        (tmp_path / "config.json").write_text(json.dumps(CONFIG | overrides))
        main(["--config", str(tmp_path / "config.json"), *map(str, args)])

    return SimpleNamespace(train=train, test=test, out=out, run=run)


def read_csv(directory: Path) -> pd.DataFrame:
    return pd.concat(
        [pd.read_csv(path) for path in sorted(directory.glob("part-*"))],
        ignore_index=True,
    )


def read_json(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(directory.glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def outputs(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir()}


def test_explore_rerun_overwrites_only_its_reports(job):
    job.run("explore", job.test, job.out)
    (job.out / "notes.txt").write_text("mine")
    job.run("explore", job.train, job.out)
    charts = {
        "box_plots",
        "histograms",
        "densities",
        "rank_correlations",
        "label_by_feature",
    }
    assert outputs(job.out) == {
        "missing_summary",
        "duplicates",
        "outlier_summary",
        "notes.txt",
        *charts,
    }
    assert list(read_csv(job.out / "missing_summary").column_name) == ["x", "plan"]
    assert len(read_json(job.out / "duplicates")) == 5
    with pytest.raises(ValueError, match="Missing required columns: age"):
        job.run(
            "explore", job.train, job.out, columns=SYNTHETIC_COLUMNS | {"age": "int"}
        )


def test_clean_writes_all_one_hot_columns(job):
    job.run("clean", job.train, job.out)
    cleaned = read_csv(job.out / "cleaned")
    assert list(cleaned.columns[-3:]) == ["plan_Basic", "plan_a, b", "plan_basic#2"]
    assert cleaned.visits.max() == 4
    assert list(read_csv(job.out / "overview").column_name) == list(SYNTHETIC_COLUMNS)


def test_preprocess_excludes_id_and_label_from_features(job):
    job.run("preprocess", job.train, job.out)
    train = read_csv(job.out / "prepared" / "train")
    assert (len(train), len(read_csv(job.out / "raw" / "test_labels"))) == (480, 120)
    assert (train.x.mean(), train.x.std(ddof=0)) == pytest.approx((0, 1), abs=1e-9)
    assert set(train.y) == {0, 1}
    assert [step["step_name"] for step in read_json(job.out / "audit")] == [
        "validate",
        "impute",
        "scale",
        "encode",
    ]


@pytest.mark.parametrize(
    ("strategy", "input_count"), [("none", 6), ("intersection", 1)]
)
def test_train_applies_feature_selection_strategy(spark, job, strategy, input_count):
    job.run(
        "train",
        job.train,
        job.test,
        job.out,
        selection_strategy=strategy,
        top_features=1,
        shap_rows=50,
    )
    assert (
        len(load_model(spark, str(job.out / "final_model")).scorer.inputs)
        == input_count
    )


def test_model_families_are_tuned_jointly_with_preprocessing(spark, job):
    job.run("tune-families", job.train, job.out)
    [results] = read_json(job.out / "results")
    inputs = load_model(spark, str(job.out / "models" / "tree")).scorer.inputs
    assert results["tree"]["cv_f1"] > 0.6
    assert ("x*visits" in inputs) == (results["tree"]["settings"]["degree"] == 2)


def test_reloaded_calibrated_model_reproduces_reported_metrics(spark, job):
    job.run("calibrate", job.train, job.test, job.out)
    scored = (
        load_model(spark, str(job.out / "calibrated_model"))
        .transform(spark.read.parquet(job.test))
        .toPandas()
    )
    [reported] = read_json(job.out / "metrics")
    assert reported["brier"] == pytest.approx(
        ((scored.probability - scored.y) ** 2).mean(), rel=1e-12
    )
    assert reported["tp"] == ((scored.probability >= 0.2) & (scored.y == 1)).sum()
    assert scored.probability.mean() == pytest.approx(scored.y.mean(), abs=0.06)
    assert set(read_csv(job.out / "errors_by_segment").segment) == {
        "basic",
        "Basic",
        "a, b",
    }
    assert read_csv(job.out / "borderline_errors").confidence.max() < 0.6


def test_builtin_queries_run_by_name(spark, tiny_dir, tmp_path):
    main(["query", "class_weights", tiny_dir, str(tmp_path)])
    assert pd.read_parquet(tmp_path / "class_weights").weight.mean() == pytest.approx(1)
    with pytest.raises(SystemExit, match="top_risk_customers"):
        main(["query", "top_risk", tiny_dir, str(tmp_path)])


def test_settings_files_reject_unknown_fields(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "good.yaml").write_text("fold_count: 3\n")
    (tmp_path / "bad.yaml").write_text("fold_cuont: 3\n")
    assert SHOP.overridden_by(str(tmp_path / "good.yaml")).fold_count == 3
    with pytest.raises(TypeError, match="fold_cuont"):
        SHOP.overridden_by(str(tmp_path / "bad.yaml"))


def test_shop_preset_grids_use_valid_hyperparameter_names():
    for model in [*enabled(SHOP.models).values(), *enabled(SHOP.f1_models).values()]:
        for grid in model["grids"].values():
            assert set(grid) - {"degree"} <= set(vars(SHOP.family(model)))
