"""Parsing and validation of raw vote lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.text import delimited_field
from keytally.operators.records import TIME_ORDER, map_records

# Default allowlist of vote colours. Callers can override it.
ALLOWED_COLORS = ("green", "red", "yellow")


def filter_delimited_lines(lines: DataFrame) -> DataFrame:
    """Keep records whose value has at least two comma-separated fields."""
    return lines.filter(F.col("msg_value").contains(","))


def key_votes_by_user(
    lines: DataFrame, allowed: Sequence[str] | None = ALLOWED_COLORS
) -> DataFrame:
    """Return valid votes as records with the user as the key and the colour as the value.

    Fields are not trimmed, and an empty user ID is valid. If ``allowed`` is None, any
    non-empty second field counts as a vote.
    """
    parsed = map_records(
        filter_delimited_lines(lines),
        delimited_field("msg_value", 0),
        delimited_field("msg_value", 1),
    )
    return parsed.filter(
        F.col("msg_value") != ""
        if allowed is None
        else F.col("msg_value").isin(list(allowed))
    )


def decode_keyed_votes(keyed_votes: DataFrame) -> DataFrame:
    """Decode keyed vote records into ``user_id`` and ``color``, keeping the ordering columns."""
    return keyed_votes.selectExpr(
        *TIME_ORDER, "msg_key AS user_id", "msg_value AS color"
    )


def votes(
    lines: DataFrame, allowed: Sequence[str] | None = ALLOWED_COLORS
) -> DataFrame:
    """Parse raw lines and return the valid votes."""
    return decode_keyed_votes(key_votes_by_user(lines, allowed))


def with_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column that flags malformed lines. A disallowed colour does not count as malformed."""
    color = delimited_field("msg_value", 1)
    reason = (
        F.when(F.isnull("msg_value"), "null_value")
        .when(color.isNull(), "no_comma")
        .when(color == "", "no_color")
    )
    return lines.withColumn("reason", reason)
