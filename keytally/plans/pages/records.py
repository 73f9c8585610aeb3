"""Encoding and decoding of page-view topic payloads.

A view is a record whose payload is a JSON object with a string ``page``. Its user ID is the record
key. A long view is one whose duration is strictly greater than a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import floor_millis
from keytally.functions.payloads import (
    FieldKind,
    as_long,
    parse_json_fields,
    json_object,
)
from keytally.operators.records import POSITION_COLUMNS, evaluate_once, map_records

VIEW_FIELDS = {
    "userId": FieldKind.TEXT,
    "page": FieldKind.TEXT,
    "duration": FieldKind.NUMBER,
}
# A view's duration must exceed this threshold to count as long.
LONG_VIEW_THRESHOLD = 10


def decode(records: DataFrame, need_page: bool = False) -> DataFrame:
    """Parse each record's payload into ``user_id``, ``page`` and ``duration`` columns.

    ``reason`` holds the validation error for invalid records and is null for valid ones.
    """
    reason = F.when(F.isnull("msg_value"), "null_value").when(
        F.isnull("fields"), "not_object"
    )
    if need_page:
        reason = reason.when(F.isnull("fields.page"), "no_page")
    decoded_df = evaluate_once(
        records, "fields", parse_json_fields("msg_value", VIEW_FIELDS)
    )
    return decoded_df.withColumns(
        {
            "user_id": F.col("fields.userId"),
            "page": F.col("fields.page"),
            "duration": as_long(F.col("fields.duration")),
            "reason": reason,
        }
    ).drop("fields")


def with_user_id(records: DataFrame) -> DataFrame:
    """Select the record key as ``user_id`` without parsing payloads, for cheap hot-key detection."""
    return records.select(
        *POSITION_COLUMNS, "log_time", F.col("msg_key").alias("user_id")
    )


def views(records: DataFrame, threshold: int = LONG_VIEW_THRESHOLD) -> DataFrame:
    """Return each view's log position, ``log_time``, ``user_id``, ``page``, ``duration`` and ``is_long``."""
    is_long = (F.col("duration") > threshold).alias("is_long")
    views_df = decode(records).filter("page IS NOT NULL")
    return views_df.select(
        *POSITION_COLUMNS,
        "log_time",
        F.col("msg_key").alias("user_id"),
        "page",
        "duration",
        is_long,
    )


def long_views(records: DataFrame, threshold: int = LONG_VIEW_THRESHOLD) -> DataFrame:
    """Return the views whose duration exceeds ``threshold``."""
    return views(records, threshold).filter("is_long").drop("is_long")


def key_by_page(views_df: DataFrame) -> DataFrame:
    """Convert views to records keyed by page. Only the key is counted, so the value is a placeholder."""
    return map_records(views_df, F.col("page"), F.lit("0")).select(
        *POSITION_COLUMNS, "log_time", "msg_key", "msg_value"
    )


def encode_outbox_rows(outbox_df: DataFrame) -> DataFrame:
    """Encode outbox rows as page-view records keyed by user. A null duration defaults to 0."""
    payload = json_object(
        userId=F.col("user_id"),
        page=F.col("page"),
        duration=F.coalesce("duration", F.lit(0)),
    )
    return map_records(outbox_df, F.col("user_id"), payload).withColumn(
        "log_time", floor_millis("created_at")
    )
