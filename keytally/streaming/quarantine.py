"""Quarantines invalid records along with their log position and rejection reason."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.operators.records import POSITION_COLUMNS
from keytally.scratch import cached
from keytally.sources.batches import BatchTable
from keytally.sources.topics import record_schema
from keytally.streaming.application import Application


def get_quarantine_table(app: Application, value_type: str = "string") -> BatchTable:
    """Return the table of raw records quarantined by ``app``."""
    return app.table("quarantine", record_schema(value_type, "reason string"))


def clear_valid_raw_values(decoded: DataFrame) -> DataFrame:
    """Null out the raw value of records without a rejection ``reason`` to reduce their cached size."""
    return decoded.withColumn(
        "msg_value", F.when(F.isnotnull("reason"), F.col("msg_value"))
    )


def set_aside(
    decoded: DataFrame, quarantine: BatchTable, origin: str | None
) -> DataFrame:
    """Quarantine decoded records that have a rejection ``reason`` and return the valid records.

    Writes are deduplicated by the batch's ``origin``, or by record position if no origin is given.
    """
    invalid_df = decoded.filter("reason IS NOT NULL")
    if origin:
        quarantine.append(invalid_df, origin)
    else:
        quarantine.append_missing(invalid_df, POSITION_COLUMNS)
    return decoded.filter("reason IS NULL").drop("topic", "msg_value", "reason")


@contextmanager
def usable_records(
    decoded: DataFrame, quarantine: BatchTable, origin: str | None = None
) -> Iterator[DataFrame]:
    """Cache the records so payloads are decoded only once, then yield the valid records from ``set_aside``."""
    with cached(clear_valid_raw_values(decoded)) as cached_df:
        yield set_aside(cached_df, quarantine, origin)


def quarantine_stream(
    app: Application, decoded: DataFrame, value_type: str = "string"
) -> DataFrame:
    """Start a stage that quarantines records with a rejection ``reason`` and return the stream of valid records."""
    app.run(
        "quarantine",
        decoded.filter("reason IS NOT NULL"),
        get_quarantine_table(app, value_type).append,
    )
    return decoded.filter("reason IS NULL")
