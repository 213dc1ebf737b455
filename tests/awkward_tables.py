"""Copies of the test tables with synthetic edge cases: all-null and constant columns, extremes and special strings."""

import shutil
from pathlib import Path

import duckdb

from holdfast.queries import table_path

_FEATURE_OVERRIDES = """
    NULL::DOUBLE AS hour_spend_on_app,
    NULL::INT AS number_of_address,
    NULL::VARCHAR AS gender,
    2 AS city_tier,
    if(order_count IS NULL, NULL, 0.5::DOUBLE) AS order_count,
    if(coupon_used = 0 AND hash(customer_id) % 2 = 0, -0.0::DOUBLE, coupon_used) AS coupon_used,
    if(marital_status IS NULL, NULL, '') AS marital_status,
    ['a`b', 'A`B', 'x.y', '${env:HOME}', 'it''s', 'back\\slash', 'two' || chr(10) || 'lines', 'other', 'null',
        ' ', '/* */', NULL][1 + (hash(customer_id) % 12)::INT] AS preferred_payment_mode
"""
_TABLE_OVERRIDES = {
    "shoppers": _FEATURE_OVERRIDES,
    "holdout_shoppers": "NULL::DOUBLE AS tenure",
    "score_log": """
        CASE hash(model_name) % 3 WHEN 0 THEN 1 ELSE y_true END AS y_true,
        if(hash(score_id) % 4 = 0, round(y_prob, 1), y_prob) AS y_prob,
        if(hash(score_id) % 50 = 0, upper(model_name) || ' é', model_name) AS model_name
    """,
    "importance_log": "if(fold = 1 AND method_name <> 'tree', NULL, round(importance, 2)) AS importance",
}
_UNCHANGED_TABLES = [
    "shopper_feed",
    "export_lines",
    "score_requests",
    "tree_nodes",
    "linear_terms",
    "segment_rules",
]


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Write the edge case tables to ``output_dir`` and return its path."""
    with duckdb.connect() as connection:
        for name, overrides in _TABLE_OVERRIDES.items():
            query = (
                f"SELECT * REPLACE ({overrides}) FROM '{table_path(data_dir, name)}'"
            )
            connection.execute(
                f"COPY ({query}) TO '{table_path(str(output_dir), name)}'"
            )
    for name in _UNCHANGED_TABLES:
        shutil.copyfile(table_path(data_dir, name), table_path(str(output_dir), name))
    return str(output_dir)
