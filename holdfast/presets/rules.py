"""Business rules for the shop dataset: segments, scores, flags, tiers, campaigns and quality targets."""

_IS_LAPSING = "day_since_last_order >= 30 AND day_since_last_order < 60"
_HAS_LAPSED = "day_since_last_order >= 60"
_IS_DORMANT = "day_since_last_order > 30"
_IS_DISSATISFIED = "complain > 0 AND satisfaction_score < 3"
_IS_COUPON_DEPENDENT = "coupon_used / IF(order_count = 0, 1, order_count) > 0.7D"

# Lifecycle stages and value tiers, with one-based codes and display names.
SEGMENTS = {
    "lifecycle_stage": {
        "rules": [
            ("tenure < 3", 1),
            ("tenure >= 3 AND tenure < 12 AND order_count < 10", 2),
            ("tenure >= 12 AND order_count >= 10 AND day_since_last_order < 30", 3),
            (_IS_LAPSING, 4),
            (_HAS_LAPSED, 5),
        ],
        "default": 6,
        "names": ["New", "Growing", "Mature", "At-Risk", "Dormant", "Other"],
    },
    "value_tier": {
        "rules": [
            ("order_count >= 20 AND cashback_amount >= 200", 3),
            ("order_count >= 10 AND cashback_amount >= 100", 2),
        ],
        "default": 1,
        "names": ["Low", "Medium", "High"],
    },
}

# Weighted-sum expressions for the three scores on a 0-100 scale.
SCORES = {
    "engagement_score": (
        "2 * order_count + 1.5D * hour_spend_on_app + 10D * satisfaction_score + 5D * number_of_device_registered"
    ),
    "churn_risk_score": (
        "2 * day_since_last_order + 15D * complain + 10 * (5D - satisfaction_score) + 0.5D * warehouse_to_home"
    ),
    "loyalty_score": "2 * tenure + 3 * order_count + 10D * satisfaction_score - 5D * complain",
}

FLAGS = {
    "price_sensitivity_flag": _IS_COUPON_DEPENDENT,
    "multi_device_user_flag": "number_of_device_registered > 1",
    "complaint_unresolved_flag": _IS_DISSATISFIED,
    "dormant_customer_flag": _IS_DORMANT,
    "at_risk_flag": f"{_IS_DISSATISFIED} AND {_IS_DORMANT}",
}

# Bin edges and labels used in reports.
TIERS = {
    "tenure_segment": {
        "column": "tenure",
        "edges": [0, 3, 12, 24, 100],
        "labels": ["New", "Growing", "Mature", "Veteran"],
    },
    "order_frequency_tier": {
        "column": "order_count",
        "edges": [0, 5, 15, 30, 1000],
        "labels": ["Rare", "Occasional", "Frequent", "Power"],
    },
    "satisfaction_tier": {
        "column": "satisfaction_score",
        "edges": [0, 2, 3, 4, 6],
        "labels": ["Very Unsatisfied", "Unsatisfied", "Neutral", "Satisfied"],
    },
    "app_usage_tier": {
        "column": "hour_spend_on_app",
        "edges": [0, 1, 3, 5, 100],
        "labels": ["Low", "Medium", "High", "Very High"],
    },
    "distance_tier": {
        "column": "warehouse_to_home",
        "edges": [0, 10, 20, 30, 1000],
        "labels": ["Near", "Medium", "Far", "Very Far"],
    },
    "inactivity_tier": {
        "column": "day_since_last_order",
        "edges": [0, 7, 14, 30, 60, 1000],
        "labels": ["Active", "Recently Active", "Inactive", "At Risk", "Dormant"],
    },
    "cashback_tier": {
        "column": "cashback_amount",
        "edges": [0, 100, 200, 300, 10000],
        "labels": ["Low Value", "Medium Value", "High Value", "Premium"],
    },
}

# Conditions for assigning a flagged customer to a retention campaign.
ACTIONS = {
    "re_engage": _IS_LAPSING,
    "win_back": _HAS_LAPSED,
    "service_recovery": _IS_DISSATISFIED,
    "loyalty_offer": _IS_COUPON_DEPENDENT,
}
FALLBACK_ACTION = "general"
CAMPAIGN_SHARE = 0.1

# Misclassification costs and model quality thresholds.
ERROR_COSTS = {"miss_cost": 100, "alarm_cost": 10}
COST_SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
RECALL_TARGET = 0.94
QUALITY_GATE = {
    "min_roc_auc": 0.75,
    "min_f1": 0.6,
    "max_miss_rate": 0.25,
    "alert_roc_auc": 0.7,
}
MIN_STABILITY = 0.7
