"""Payload encoding, decoding and aggregate measures for the payment topic.

A valid payment record has a key, an amount and a valid timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import epoch, floor_millis, format_instant
from keytally.functions.payloads import (
    FieldKind,
    as_double,
    finite_or_null,
    json_object,
)
from keytally.operators.aggregates import Measures, count, max_measure, lowest, total
from keytally.operators.records import drop_null_keys, map_records
from keytally.plans.transactions import decode_transactions

PAYMENT_FIELDS = {"amount": FieldKind.NUMBER, "time": FieldKind.TEXT}
STATISTICS_COLUMNS = (
    "payment_count",
    "sum_amount",
    "avg_amount",
    "max_amount",
    "min_amount",
    "latest_time",
)


def decode(records: DataFrame, need_key: bool = True) -> DataFrame:
    """Decode every record, adding ``transaction_id``, ``amount``, ``event_time`` and ``reason``."""
    decoded = decode_transactions(records, PAYMENT_FIELDS, as_double, need_key)
    return decoded.withColumn("transaction_id", F.col("msg_key")).drop("fields")


def payments(records: DataFrame) -> DataFrame:
    """Decode the records and return only valid payments."""
    return (
        decode(drop_null_keys(records))
        .filter("reason IS NULL")
        .drop("topic", "msg_key", "msg_value", "reason")
    )


def amount_measures(seed: float | None = None) -> Measures:
    """Return count, sum, max and min measures for the amount. Max and min start from ``seed`` if given."""
    return {
        "payment_count": count(),
        "sum_amount": total("amount"),
        "max_amount": max_measure("amount", seed),
        "min_amount": lowest("amount", seed),
    }


def statistics_measures(seed: float | None = 0.0) -> Measures:
    """Return the per-key measures. With the default seed, the minimum is 0 if all amounts are positive."""
    return {**amount_measures(seed), "latest_time": max_measure("event_time", epoch())}


def with_average(statistics: DataFrame) -> DataFrame:
    """Add ``avg_amount``. It is derived on demand because averages are not additive."""
    return statistics.withColumn(
        "avg_amount", F.try_divide("sum_amount", "payment_count")
    )


def encode_sends(outbox: DataFrame) -> DataFrame:
    """Encode outbox rows as payment records keyed by transaction ID."""
    payload = json_object(
        amount=finite_or_null(F.col("amount")), time=format_instant("created_at")
    )
    return map_records(outbox, F.col("transaction_id"), payload).withColumn(
        "log_time", floor_millis("created_at")
    )


def encode_statistics(statistics: DataFrame) -> DataFrame:
    """Encode statistics as changelog records keyed by transaction ID."""
    payload = json_object(
        count=F.col("payment_count"),
        sum=F.col("sum_amount"),
        avg=F.col("avg_amount"),
        max=F.col("max_amount"),
        min=F.col("min_amount"),
        time=format_instant("latest_time"),
    )
    return map_records(with_average(statistics), F.col("transaction_id"), payload)


def decode_statistics(records: DataFrame) -> DataFrame:
    """Decode changelog records, adding ``transaction_id`` and the ``STATISTICS_COLUMNS``."""
    fields = F.from_json(
        "msg_value",
        "count bigint, sum double, avg double, max double, min double, time timestamp",
    )
    return records.select(
        "*",
        F.col("msg_key").alias("transaction_id"),
        F.inline(F.array(fields)).alias(*STATISTICS_COLUMNS),
    )
