"""Job configuration: table schema, preprocessing recipes and model settings."""

import dataclasses
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql.types import StructType

from holdfast.explain.importance import METHODS
from holdfast.models.families import FAMILIES, Family
from holdfast.models.tuning import DEFAULT_FOLDS, full_grid, sampled_grid
from holdfast.operators.columns import ColumnRoles
from holdfast.operators.metrics import DEFAULT_THRESHOLD
from holdfast.operators.splitting import DEFAULT_SEED


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Job settings, stored as plain data so that a JSON or YAML file can override any field.

    Recipes use the ``Recipe.from_config`` format. A model config has a ``kind`` from ``FAMILIES`` and that
    family's hyperparameters, and may also define named search ``grids`` and ``enabled: false``.
    """

    # Customer table schema: SQL types in column order, the ID column and the binary (0/1) label column.
    columns: Mapping[str, str]
    id_column: str
    label_column: str
    review_segments: Sequence[str] = ()

    # Recipes for the cleaning and preprocessing jobs, followed by the three used in the model pipeline.
    cleaning: Mapping[str, Mapping] = field(default_factory=dict)
    preprocessing: Mapping[str, Mapping] = field(default_factory=dict)
    repairs: Mapping[str, Mapping] = field(default_factory=dict)
    features: Mapping[str, Mapping] = field(default_factory=dict)
    model_inputs: Mapping[str, Mapping] = field(default_factory=dict)

    seed: int = DEFAULT_SEED
    test_share: float = 0.2
    validation_share: float = 0.2
    stratify_validation: bool = True
    fold_count: int = DEFAULT_FOLDS

    # `models` use "wide", "narrow" and optional "fine" grids; `f1_models` use "f1"; `calibrated_model` is one config.
    models: Mapping[str, Mapping] = field(default_factory=dict)
    f1_models: Mapping[str, Mapping] = field(default_factory=dict)
    calibrated_model: Mapping = field(default_factory=lambda: {"kind": "boosted"})
    calibration_folds: int = 10
    # If set, sample at most this many candidates from each grid.
    max_trials: int | None = None

    # The strategy is "average_rank", "union", "intersection", or "none" to keep every feature.
    selection_strategy: str = "average_rank"
    importance_methods: Sequence[str] = METHODS
    top_features: int = 50
    min_importance: float = 0.001
    selection_repeats: int = 10
    evaluation_repeats: int = 5
    # If set, feature selection computes SHAP values on a sample of this size instead of all validation rows.
    shap_rows: int | None = None

    threshold: float = DEFAULT_THRESHOLD
    evaluation_threshold: float = 0.3
    business_threshold: float = 0.2

    @property
    def roles(self) -> ColumnRoles:
        return ColumnRoles(self.id_column, self.label_column)

    @property
    def feature_names(self) -> list[str]:
        return [column for column in self.columns if column not in self.roles.columns]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(
                f"`{column}` {data_type}" for column, data_type in self.columns.items()
            )
        )

    @property
    def feature_schema(self) -> StructType:
        return StructType(
            [column for column in self.schema if column.name in self.feature_names]
        )

    def family(self, model_config: Mapping) -> Family:
        """Instantiate the model family specified by ``model_config``."""
        params = {
            name: value
            for name, value in model_config.items()
            if name not in ("kind", "grids", "enabled")
        }
        return FAMILIES[model_config["kind"]](**{"seed": self.seed, **params})

    def candidates(self, model_config: Mapping, grid_name: str) -> list[dict]:
        """Return the named grid's hyperparameter candidates. If it is missing, only the base config is tried."""
        grid = model_config.get("grids", {}).get(grid_name, {})
        return (
            full_grid(grid)
            if self.max_trials is None
            else sampled_grid(grid, self.max_trials, self.seed)
        )

    def overridden_by(self, path: str) -> "Settings":
        """Return a copy of these settings with overrides from a local JSON or YAML file."""
        text = Path(path).read_text(encoding="utf-8")
        if not path.endswith((".yaml", ".yml")):
            return dataclasses.replace(self, **json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                "YAML settings need PyYAML; install it or use JSON."
            ) from error
        return dataclasses.replace(self, **(yaml.safe_load(text) or {}))


def enabled(model_configs: Mapping[str, Mapping]) -> dict[str, Mapping]:
    """Return the enabled model configs. Models are enabled by default."""
    return {
        name: config
        for name, config in model_configs.items()
        if config.get("enabled", True)
    }
