"""Payload encoding, decoding and balance aggregates for the bank topic.

A posting is a record with a key, an amount and a valid timestamp. The key is the account; the name in
the payload does not affect balances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import (
    epoch,
    floor_millis,
    format_instant,
    parse_instant_lenient,
)
from keytally.functions.payloads import (
    FieldKind,
    as_int,
    as_long,
    parse_json_fields,
    json_object,
)
from keytally.operators.aggregates import Measures, count, max_measure, total
from keytally.operators.ordered import KeyOrder
from keytally.operators.records import (
    LOG_ORDER,
    SOURCE_HEADERS,
    evaluate_once,
    drop_null_keys,
    map_records,
    with_source_position,
)
from keytally.plans.transactions import decode_transactions

TRANSACTION_FIELDS = {
    "name": FieldKind.TEXT,
    "amount": FieldKind.NUMBER,
    "time": FieldKind.TEXT,
}
UPDATE_FIELDS = {
    "count": FieldKind.NUMBER,
    "balance": FieldKind.NUMBER,
    "time": FieldKind.TEXT,
}
# Output topic headers that identify the source posting of each update.
CAUSE_HEADERS = f"{SOURCE_HEADERS}, amount int"


def with_account(records: DataFrame) -> DataFrame:
    """Add an ``account`` column from the message key."""
    return records.withColumn("account", F.col("msg_key"))


def decode(records: DataFrame, need_key: bool = True) -> DataFrame:
    """Decode every record, adding ``account``, ``holder_name``, ``amount``, ``event_time`` and ``reason``."""
    decoded = decode_transactions(
        with_account(records), TRANSACTION_FIELDS, as_int, need_key
    )
    return decoded.withColumn("holder_name", F.col("fields.name")).drop("fields")


def postings(records: DataFrame) -> DataFrame:
    """Decode the records and return the valid postings, which count towards balances."""
    return (
        decode(drop_null_keys(records))
        .filter("reason IS NULL")
        .drop("topic", "msg_key", "reason")
    )


def repair_times(records: DataFrame) -> DataFrame:
    """Normalize payload timestamps that are valid except for a space, a missing time zone or a UTC offset."""
    parsed = evaluate_once(
        records, "fields", parse_json_fields("msg_value", TRANSACTION_FIELDS)
    )
    event_time = parse_instant_lenient(F.col("fields.time"))
    amount = F.col("fields.amount")
    payload = json_object(
        name=F.col("fields.name"),
        amount=as_int(amount),
        time=format_instant(event_time),
    )
    repaired = F.when(event_time.isNotNull() & amount.isNotNull(), payload).otherwise(
        F.col("msg_value")
    )
    return map_records(parsed, value=repaired).drop("fields")


def account_log_order(records: DataFrame) -> KeyOrder:
    """Build the per-account log ordering, detecting hot keys without decoding any payloads."""
    return KeyOrder.profile(with_account(records), ["account"], LOG_ORDER)


def balance_measures() -> Measures:
    """Return the per-account aggregates. Late postings are included but never decrease ``latest_time``."""
    return {
        "posting_count": count(),
        "balance": total("amount"),
        "latest_time": max_measure("event_time", epoch()),
    }


def encode_sends(outbox: DataFrame) -> DataFrame:
    """Encode outbox rows as transaction records keyed by account."""
    payload = json_object(
        name=F.col("account"), amount=F.col("amount"), time=format_instant("created_at")
    )
    return map_records(outbox, F.col("account"), payload).withColumn(
        "log_time", floor_millis("created_at")
    )


def encode_updates(updates: DataFrame) -> DataFrame:
    """Encode postings and their running totals as update records keyed by account."""
    payload = json_object(
        count=F.col("posting_count"),
        balance=F.col("balance"),
        time=format_instant("latest_time"),
    )
    return with_source_position(map_records(updates, F.col("account"), payload))


def decode_updates(records: DataFrame) -> DataFrame:
    """Decode update records, adding ``account``, ``posting_count``, ``balance`` and ``latest_time`` (a string)."""
    decoded = evaluate_once(
        with_account(records), "fields", parse_json_fields("msg_value", UPDATE_FIELDS)
    )
    return decoded.withColumns(
        {
            "posting_count": as_long(F.col("fields.count")),
            "balance": as_long(F.col("fields.balance")),
            "latest_time": F.col("fields.time"),
        }
    ).drop("fields")
