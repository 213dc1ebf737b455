"""Cleaning, preprocessing and feature engineering recipes for the shop dataset, in ``Recipe.from_config`` format."""

from holdfast.presets import rules
from holdfast.presets.tables import (
    DOUBLE_COLUMNS,
    NUMERIC_COLUMNS,
    ROLES,
    STRING_COLUMNS,
)

# Engineered features mapped to their source columns.
RATIOS = {
    "app_usage_per_order": ("hour_spend_on_app", "order_count"),
    "orders_per_tenure_month": ("order_count", "tenure"),
    "app_usage_per_day_active": ("hour_spend_on_app", "day_since_last_order"),
    "cashback_per_order": ("cashback_amount", "order_count"),
    "coupon_usage_rate": ("coupon_used", "order_count"),
    "order_growth_velocity": ("order_amount_hike_from_last_year", "tenure"),
    "complaint_per_order": ("complain", "order_count"),
    "orders_per_complaint": ("order_count", "complain"),
    "order_momentum": ("order_count", "day_since_last_order"),
    "tenure_to_days_inactive_ratio": ("tenure", "day_since_last_order"),
    "devices_per_order": ("number_of_device_registered", "order_count"),
    "device_adoption_rate": ("number_of_device_registered", "tenure"),
    "satisfaction_per_tenure": ("satisfaction_score", "tenure"),
    "satisfaction_per_order": ("satisfaction_score", "order_count"),
}
LOGARITHMS = {
    "log_order_count": "order_count",
    "log_coupon_used": "coupon_used",
    "log_tenure": "tenure",
    "log_days_since_last_order": "day_since_last_order",
    "log_warehouse_to_home": "warehouse_to_home",
}
GROUP_MEANS = {
    "avg_tenure_by_complain_status": ("tenure", "complain"),
    "avg_orders_by_complain_status": ("order_count", "complain"),
    "avg_satisfaction_by_complain_status": ("satisfaction_score", "complain"),
    "avg_app_hours_by_gender": ("hour_spend_on_app", "gender"),
    "avg_orders_by_gender": ("order_count", "gender"),
    "avg_cashback_by_gender": ("cashback_amount", "gender"),
    "avg_app_hours_by_marital_status": ("hour_spend_on_app", "marital_status"),
    "avg_orders_by_marital_status": ("order_count", "marital_status"),
    "avg_satisfaction_by_marital_status": ("satisfaction_score", "marital_status"),
    "avg_orders_by_city_tier": ("order_count", "city_tier"),
    "avg_distance_by_city_tier": ("warehouse_to_home", "city_tier"),
    "avg_satisfaction_by_city_tier": ("satisfaction_score", "city_tier"),
    "avg_orders_by_satisfaction": ("order_count", "satisfaction_score"),
    "avg_tenure_by_satisfaction": ("tenure", "satisfaction_score"),
    "avg_days_inactive_by_satisfaction": ("day_since_last_order", "satisfaction_score"),
    "avg_orders_by_payment_mode": ("order_count", "preferred_payment_mode"),
    "avg_cashback_by_payment_mode": ("cashback_amount", "preferred_payment_mode"),
    "avg_app_hours_by_device": ("hour_spend_on_app", "preferred_login_device"),
    "avg_orders_by_device": ("order_count", "preferred_login_device"),
}
INTERACTIONS = {
    "tenure_X_satisfaction": ("tenure", "satisfaction_score"),
    "ordercount_X_cashback": ("order_count", "cashback_amount"),
    "hourspend_X_satisfaction": ("hour_spend_on_app", "satisfaction_score"),
    "coupon_X_orderamounthike": ("coupon_used", "order_amount_hike_from_last_year"),
    "coupon_X_ordercount": ("coupon_used", "order_count"),
    "complain_X_satisfaction": ("complain", "satisfaction_score"),
    "complain_X_dayssince": ("complain", "day_since_last_order"),
    "complain_X_ordercount": ("complain", "order_count"),
    "citytier_X_warehousetohome": ("city_tier", "warehouse_to_home"),
    "warehousetohome_X_satisfaction": ("warehouse_to_home", "satisfaction_score"),
    "warehousetohome_X_ordercount": ("warehouse_to_home", "order_count"),
    "tenure_X_ordercount": ("tenure", "order_count"),
    "tenure_X_cashback": ("tenure", "cashback_amount"),
    "hourspend_X_devices": ("hour_spend_on_app", "number_of_device_registered"),
    "devices_X_ordercount": ("number_of_device_registered", "order_count"),
}
SQUARED = ["tenure", "order_count", "satisfaction_score", "day_since_last_order"]
RANKED = [
    "tenure",
    "order_count",
    "cashback_amount",
    "hour_spend_on_app",
    "day_since_last_order",
]
Z_SCORED = ["tenure", "order_count", "satisfaction_score", "day_since_last_order"]

FEATURES = {
    "arithmetic": {
        "features": [
            {"name": name, "operation": "ratio", "operands": operands}
            for name, operands in RATIOS.items()
        ]
        + [
            {"name": name, "operation": "log", "operands": [column]}
            for name, column in LOGARITHMS.items()
        ]
    },
    "group_statistics": {
        "features": [
            {"name": name, "column": column, "group_by": key}
            for name, (column, key) in GROUP_MEANS.items()
        ]
    },
    "interactions": {"features": INTERACTIONS},
    "segments": {"features": rules.SEGMENTS},
    "scores": {"features": rules.SCORES},
    "flags": {"features": rules.FLAGS},
    "powers": {"degrees": {column: [2] for column in SQUARED}},
    "percentile_ranks": {"columns": RANKED},
    "zscores": {"columns": Z_SCORED},
    "zero_fill": {"exclude": ROLES.columns},
}

IMPUTE_AND_CAP = {
    "impute": {
        "strategies": {
            column: "median" for column in DOUBLE_COLUMNS if column != "cashback_amount"
        }
    },
    "outliers": {
        "rules": {"cashback_amount": {"action": "cap", "lower": 60, "upper": 300}}
    },
}

PREPROCESSING = {
    **IMPUTE_AND_CAP,
    "encode": {"columns": STRING_COLUMNS, "drop_first": True},
    "scale": {"columns": NUMERIC_COLUMNS},
}

# Scale last so that business rules and the variance filter operate on unscaled values.
MODEL_INPUTS = {
    "encode": {"columns": STRING_COLUMNS, "drop_first": True},
    "variance_filter": {"threshold": 0.01, "exclude": ROLES.columns},
    "correlation_filter": {"threshold": 0.95, "exclude": ROLES.columns},
    "scale": {"exclude": ROLES.columns},
}

# For exploratory analysis: customers with an implausible warehouse distance are excluded from most statistics.
CLEANING = {
    "fill_usage": {
        "kind": "impute",
        "strategies": {"hour_spend_on_app": "mean"},
        "constants": {"coupon_used": 0},
    },
    "filter_rows": {"condition": "warehouse_to_home <= 36"},
    "impute": {
        "strategies": {
            "tenure": "median",
            "day_since_last_order": "median",
            "order_amount_hike_from_last_year": "mean",
            "order_count": "mean",
        }
    },
    "encode": {"columns": STRING_COLUMNS},
}
