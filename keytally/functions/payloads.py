"""Flat JSON payload helpers with strict syntax validation and lenient numeric coercion.

A payload must be exactly one JSON object. Only top-level fields are read, names are case-sensitive,
and the last value is used for duplicate keys.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_WITHOUT_ESCAPES = r'"[^"\\\x00-\x1f]*+"'
_STRING_TAIL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class FieldKind(Enum):
    """How ``parse_json_fields`` reads a field. Both kinds yield null if the field is missing."""

    TEXT = "the content of a JSON string, or null for any other value"
    NUMBER = (
        "the digits of a number, quoted or not; 'true' for true; '' for any other value"
    )


def parse_json_fields(payload_col: str, schema: Mapping[str, FieldKind]) -> Column:
    """Parse ``payload_col`` into a struct with one string per ``schema`` field, or null if it is not a JSON object.

    List the fields in the order producers write them. Nearly all payloads match that exact layout
    and take a fast path that splits on quotes, which is several times cheaper than a full parse.
    All others fall back to Spark's JSON parser, which gives equivalent results.
    """
    if not all(re.fullmatch(r"\w+", name) for name in (payload_col, *schema)):
        raise ValueError("column and field names may hold letters, digits and '_' only")
    return F.expr(
        f"if({payload_col} RLIKE r'{_fast_path_pattern(schema)}', {_fast_path_sql(payload_col, schema)}, {_full_parse_sql(payload_col, schema)})"
    )


def as_double(number: Column) -> Column:
    """Cast a ``FieldKind.NUMBER`` field to double; true becomes 1, and null, invalid or non-finite values become 0."""
    value = number.try_cast("double")
    return (
        F.when(number == "true", 1.0)
        .when(F.abs(value) < float("inf"), value)
        .otherwise(0.0)
    )


def as_int(number: Column) -> Column:
    """Apply ``as_double``, truncating toward zero and clamping to the 32-bit integer range."""
    return F.greatest(F.least(as_double(number), F.lit(INT_MAX)), F.lit(INT_MIN)).cast(
        "int"
    )


def as_long(number: Column) -> Column:
    """Truncate a ``FieldKind.NUMBER`` field toward zero, returning 0 unless it is a number that fits in 64 bits."""
    double_value = number.try_cast("double")
    long_value = F.when(
        number.contains("e") | number.contains("E"),
        F.when(F.abs(double_value) < 2.0**63, double_value.cast("bigint")),
    ).otherwise(F.substring_index(number, ".", 1).try_cast("bigint"))
    return F.coalesce(long_value, F.lit(0))


def json_object(**fields: Column) -> Column:
    """Serialize the fields to compact JSON in the given order, including nulls."""
    columns = [value.alias(name) for name, value in fields.items()]
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return F.when(F.abs(value) < float("inf"), value)


def _fast_path_pattern(schema: Mapping[str, FieldKind]) -> str:
    field_patterns = [
        f'"{name}":{_STRING_WITHOUT_ESCAPES if kind is FieldKind.TEXT else _NUMBER}'
        for name, kind in schema.items()
    ]
    return r"\A\{" + ",".join(field_patterns) + r"\}\z"


def _fast_path_sql(payload_col: str, schema: Mapping[str, FieldKind]) -> str:
    def extract_before_quote(number: int) -> str:
        return f"""substring_index(substring_index({payload_col}, '"', {number}), '"', -1)"""

    fields, quote_count = {}, 0
    for name, kind in schema.items():
        quote_count += 4 if kind is FieldKind.TEXT else 2
        fields[name] = (
            extract_before_quote(quote_count)
            if kind is FieldKind.TEXT
            else f"btrim({extract_before_quote(quote_count + 1)}, ':,}}')"
        )
    return _named_struct_sql(fields)


def _full_parse_sql(payload_col: str, schema: Mapping[str, FieldKind]) -> str:
    # "12" and 12 are indistinguishable when read as strings, so prefix every JSON string,
    # including keys, with "s". No other JSON value starts with that character.
    tagged_json = (
        f"""regexp_replace({payload_col}, r'{_STRING_TAIL_PATTERN}', '"s$1')"""
    )
    # The parser ignores trailing content and does not report failures. Wrap the payload in an array,
    # followed by an untagged sentinel that is only reached if the entire payload is valid.
    wrapped_json = f"""concat('[', {tagged_json}, ',{{"mark":true}}]')"""
    fields_ddl = "".join(f"s{name}: string, " for name in schema)
    parsed = f"from_json({wrapped_json}, 'array<struct<{fields_ddl}mark: boolean>>', {_STRICT_JSON_OPTIONS})"
    struct_sql = _named_struct_sql(
        {
            name: _tagged_field_sql(payload_col, name, kind)
            for name, kind in schema.items()
        }
    )
    # Bind the parsed value to a lambda argument to avoid reparsing it on every reference.
    return f"transform(array({parsed}), pair -> if(get(pair, 1).mark AND get(pair, 0) IS NOT NULL, {struct_sql}, NULL))[0]"


def _tagged_field_sql(payload_col: str, name: str, kind: FieldKind) -> str:
    value = f"pair[0].s{name}"
    if kind is FieldKind.TEXT:
        return f"if(startswith({value}, 's'), substring({value}, 2), NULL)"
    return rf"""CASE WHEN {value} RLIKE r'\A(?:s?{_NUMBER}|true)\z' THEN replace({value}, 's')
                     WHEN {value} IS NOT NULL OR array_contains(json_object_keys({payload_col}), '{name}') THEN '' END"""


def _named_struct_sql(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )
