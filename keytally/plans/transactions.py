"""Shared decoding for the bank and payment topics, whose payloads are JSON objects with an amount and a time."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import parse_instant
from keytally.functions.payloads import FieldKind, parse_json_fields
from keytally.operators.records import evaluate_once

# Rejection reasons that indicate a malformed payload. Records that only have a null value or key are skipped.
FATAL_REASONS = ("not_object", "no_amount", "bad_time")


def decode_transactions(
    records: DataFrame,
    schema: Mapping[str, FieldKind],
    parse_amount: Callable[[Column], Column],
    need_key: bool = True,
) -> DataFrame:
    """Decode every record's payload, adding ``fields``, ``amount`` and ``event_time``.

    ``reason`` holds the rejection reason for invalid records and is null for valid ones.
    """
    decoded = evaluate_once(records, "fields", parse_json_fields("msg_value", schema))
    decoded = evaluate_once(decoded, "event_time", parse_instant(F.col("fields.time")))
    reason = (
        F.when(F.isnull("msg_value"), "null_value")
        .when(F.isnull("fields"), "not_object")
        .when(F.isnull("fields.amount"), "no_amount")
        .when(F.isnull("event_time"), "bad_time")
    )
    if need_key:
        reason = reason.when(F.isnull("msg_key"), "null_key")
    return decoded.withColumns(
        {"amount": parse_amount(F.col("fields.amount")), "reason": reason}
    )


def is_fatal() -> Column:
    """Return a boolean column that is true when a decoded record's payload is malformed."""
    return F.coalesce(F.col("reason").isin(*FATAL_REASONS), F.lit(False))


def fail_on_fatal(decoded: DataFrame) -> DataFrame:
    """Apply strict mode: evaluating ``reason`` for a malformed payload fails the job with the record's position."""
    message = F.format_string(
        "%s in %s, partition %d, offset %d",
        "reason",
        "topic",
        "partition_no",
        "log_offset",
    )
    return decoded.withColumn(
        "reason", F.when(is_fatal(), F.raise_error(message)).otherwise(F.col("reason"))
    )
