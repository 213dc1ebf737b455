"""Batch and streaming scoring of requests with JSON feature payloads."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from holdfast.functions import json_text, sql
from holdfast.operators.columns import with_expensive_expr, with_exprs, with_many_exprs
from holdfast.operators.metrics import DEFAULT_THRESHOLD, apply_thresholds


def parse_payloads(
    requests_df: DataFrame, feature_schema: StructType, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Parse each ``payload``, returning ``passthrough_cols``, the feature columns and a nullable ``error``.

    The error is ``bad_json`` if the payload is not exactly one strict JSON object, or otherwise ``bad_value``
    if a numeric feature is neither a number nor null. Only top-level keys that exactly match a feature name
    are read, and duplicate keys use the last value. Absent features are null, and numbers are read as doubles.
    """
    parsed_df = with_expensive_expr(
        requests_df, "_parsed", json_text.parse_object("payload", feature_schema.names)
    )
    exprs, type_mismatches = {}, ["false"]
    for feature in feature_schema:
        variant = f"_parsed.{sql.name(feature.name)}"
        is_present = json_text.has_value(variant)
        if isinstance(feature.dataType, NumericType):
            exprs[feature.name] = json_text.as_number(variant)
            type_mismatches.append(f"{sql.name(feature.name)} IS NULL AND {is_present}")
        else:
            # A non-string value is present but matches no category, so use a Unicode noncharacter as a sentinel.
            unknown_category = f"IF({is_present}, {sql.literal(chr(0xFFFF))}, NULL)"
            exprs[feature.name] = (
                f"coalesce({json_text.as_text(variant)}, {unknown_category})"
            )
    error = sql.case_when(
        [
            ("_parsed IS NULL", "'bad_json'"),
            (" OR ".join(type_mismatches), "'bad_value'"),
        ]
    )
    return with_many_exprs(parsed_df, exprs).selectExpr(
        *sql.names([*passthrough_cols, *exprs]), f"{error} AS error"
    )


def answer_requests(
    requests_df: DataFrame,
    model: Transformer,
    feature_schema: StructType,
    passthrough_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return ``prediction`` and ``probability``, or an ``error``, per request. Invalid payloads never fail the job."""
    scored_df = model.transform(
        parse_payloads(requests_df, feature_schema, passthrough_cols)
    )
    scored_df = with_exprs(
        scored_df, {"probability": "IF(error IS NULL, probability, NULL)"}
    )
    predictions_df = apply_thresholds(scored_df, {"prediction": threshold})
    return predictions_df.select(
        *sql.names(passthrough_cols), "prediction", "probability", "error"
    )
