"""Strict JSON object parsing with ``from_json``, once per payload and inside the JVM.

``from_json`` ignores trailing content after the first value. To detect it, the payload is wrapped in an array
and followed by a sentinel object containing the payload's hash. The sentinel is parsed as the second of two
elements only if the payload was exactly one value. Values are parsed as variants to distinguish ``5`` from ``"5"``.
"""

from collections.abc import Sequence

from holdfast.functions import sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_OPENING, _BEFORE_SEAL, _CLOSING = map(sql.literal, ['{"items":[', ',{"_seal":', "}]}"])

_STRING_MARKER = "~"
_STRING_PATTERN = sql.literal(r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)')
_MARKED_STRING_REPLACEMENT = sql.literal(f'"{_STRING_MARKER}$1')


def parse_object(payload: str, keys: Sequence[str]) -> str:
    """Parse top-level ``keys`` into a struct of variants, or null unless the payload is exactly one valid object."""
    return f"coalesce({_parse_single_object(payload, keys, 'VARIANT')}, {_parse_as_text(payload, keys)})"


def has_value(variant: str) -> str:
    """Check that the key is present and its value is not JSON null."""
    return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}))"


def as_number(variant: str) -> str:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return f"IF(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS DOUBLE))"


def as_text(variant: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS STRING), NULL)"
    )


def _parse_single_object(payload: str, keys: Sequence[str], value_type: str) -> str:
    fields = ", ".join(
        [*(f"{sql.name(key)}: {value_type}" for key in keys), "_seal: BIGINT"]
    )
    schema = sql.literal(f"items ARRAY<STRUCT<{fields}>>, corrupt STRING")
    checksum = f"xxhash64({payload})"
    parsed = f"from_json(concat({_OPENING}, {payload}, {_BEFORE_SEAL}, {checksum}, {_CLOSING}), {schema}, {_STRICT_JSON_OPTIONS})"
    is_valid = f"_read.corrupt IS NULL AND size(_read.items) = 2 AND get(_read.items, 1)._seal = {checksum}"
    return _bind_variable("_read", parsed, f"IF({is_valid}, get(_read.items, 0), NULL)")


def _parse_as_text(payload: str, keys: Sequence[str]) -> str:
    """Parse values as strings. This slower fallback is needed because variants do not support duplicate keys.

    Every JSON string, including keys, is first prefixed with a marker to distinguish it from unquoted values.
    """

    def to_variant(token: str) -> str:
        branches = [
            (f"{token} IS NULL", "NULL"),
            (
                f"{token} LIKE '{_STRING_MARKER}%'",
                f"CAST(substr({token}, 2) AS VARIANT)",
            ),
        ]
        return sql.case_when(
            branches, f"coalesce(try_parse_json({token}), parse_json('{{}}'))"
        )

    marked_payload = (
        f"regexp_replace({payload}, {_STRING_PATTERN}, {_MARKED_STRING_REPLACEMENT})"
    )
    values = sql.struct(
        {key: to_variant(f"_tokens.{sql.name(_STRING_MARKER + key)}") for key in keys}
        | {"_seal": "0L"}
    )
    tokens = _parse_single_object(
        marked_payload, [_STRING_MARKER + key for key in keys], "STRING"
    )
    return _bind_variable("_tokens", tokens, f"IF(_tokens IS NULL, NULL, {values})")


def _bind_variable(variable: str, value: str, expr: str) -> str:
    """Bind ``variable`` to ``value`` within ``expr`` so that the value is evaluated only once."""
    return f"transform(array({value}), {variable} -> {expr})[0]"
