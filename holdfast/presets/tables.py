"""Table schema and column groups for the shop dataset."""

from holdfast.operators.columns import ColumnRoles

ROLES = ColumnRoles(id="customer_id", label="churn")

CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "churn": "int",
    "tenure": "double",
    "preferred_login_device": "string",
    "city_tier": "int",
    "warehouse_to_home": "double",
    "preferred_payment_mode": "string",
    "gender": "string",
    "hour_spend_on_app": "double",
    "number_of_device_registered": "int",
    "prefered_order_cat": "string",
    "satisfaction_score": "int",
    "marital_status": "string",
    "number_of_address": "int",
    "complain": "int",
    "order_amount_hike_from_last_year": "double",
    "coupon_used": "double",
    "order_count": "double",
    "day_since_last_order": "double",
    "cashback_amount": "double",
}

FEATURE_COLUMNS = [column for column in CUSTOMER_COLUMNS if column not in ROLES.columns]
NUMERIC_COLUMNS = [
    column for column in FEATURE_COLUMNS if CUSTOMER_COLUMNS[column] != "string"
]
DOUBLE_COLUMNS = [
    column for column in FEATURE_COLUMNS if CUSTOMER_COLUMNS[column] == "double"
]
STRING_COLUMNS = [
    column for column in FEATURE_COLUMNS if CUSTOMER_COLUMNS[column] == "string"
]
