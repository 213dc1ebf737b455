"""Preset schemas, rules, recipes and hyperparameter grids for e-commerce churn prediction."""

import dataclasses

from holdfast.presets import recipes, searches, tables
from holdfast.settings import Settings

SHOP = Settings(
    columns=tables.CUSTOMER_COLUMNS,
    id_column=tables.ROLES.id,
    label_column=tables.ROLES.label,
    review_segments=("marital_status", "prefered_order_cat"),
    cleaning=recipes.CLEANING,
    preprocessing=recipes.PREPROCESSING,
    repairs=recipes.IMPUTE_AND_CAP,
    features=recipes.FEATURES,
    model_inputs=recipes.MODEL_INPUTS,
    models=searches.MODELS,
    f1_models=searches.F1_MODELS,
)

# The same settings with exhaustive grids, which require several thousand model fits.
SHOP_EXHAUSTIVE = dataclasses.replace(
    SHOP, models=searches.EXHAUSTIVE_MODELS, f1_models=searches.EXHAUSTIVE_F1_MODELS
)
