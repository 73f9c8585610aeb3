"""Jobs that materialize a keyed topic as a table or compact the topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.counts import COUNT_BYTES, format_count_line, decode_count
from keytally.functions.instants import add_duration
from keytally.operators.records import LOG_ORDER, drop_null_keys, latest_per_key
from keytally.plans.tables.reports import value_history
from keytally.sources.batches import BatchTable
from keytally.sources.topics import FolderTopic
from keytally.sources.views import KeyedView, ViewSpec
from keytally.streaming.aggregates import maintain_view
from keytally.streaming.application import Application
from keytally.streaming.quarantine import quarantine_stream
from keytally.streaming.tables import ValueCounter, get_latest_changes

# Both tables retain deleted keys as tombstones (null values) so that a stale update cannot reinsert them.
LATEST_VALUES = ViewSpec(
    "latest_values",
    "msg_key string",
    "msg_value string, log_offset bigint, partition_no int",
)
LATEST_COUNTS = ViewSpec(
    "latest_counts",
    "msg_key string",
    "count bigint, log_offset bigint, partition_no int",
)
VALUE_COUNTS = ViewSpec("value_counts", "msg_value string", "users bigint")

HISTORY_SCHEMA = (
    "msg_key string, version_no bigint, msg_value string, from_offset bigint, to_offset bigint, "
    "valid_from timestamp, valid_to timestamp, ended_by string"
)


def merge_changes(view: KeyedView, records: DataFrame, batch_name: str) -> bool:
    """Upsert keyed records into a ``LATEST_VALUES`` view. Records older than the stored row are ignored."""
    if view.holds(batch_name):
        return False
    changes = drop_null_keys(records)
    existing = view.before(batch_name, changes.select("msg_key"))
    return view.upsert(
        get_latest_changes(changes, existing, view.keys, "msg_value", LOG_ORDER),
        batch_name,
    )


def keep_table(app: Application, records: DataFrame) -> None:
    """Maintain the stream's latest value per key in ``LATEST_VALUES``."""
    changes = drop_null_keys(records).select("msg_key", "msg_value", *LOG_ORDER)
    maintain_view(app, LATEST_VALUES, latest_per_key(changes, ["msg_key"], LOG_ORDER))


def count_by_value(app: Application, records: DataFrame) -> None:
    """Maintain the latest value per key in ``LATEST_VALUES`` and the key count per value in ``VALUE_COUNTS``."""
    changes = drop_null_keys(records).select("msg_key", "msg_value", *LOG_ORDER)
    ValueCounter(app, LATEST_VALUES, VALUE_COUNTS, LOG_ORDER).follow(changes)


def consume_counts(app: Application, records: DataFrame) -> BatchTable:
    """Consume binary-encoded counts into ``LATEST_COUNTS`` and write a line for each key with a newer record.

    Returns the text table of ``key=count`` lines. A tombstone for a known key is written as ``key=null``.
    """
    lines_table = app.table("lines", "value string", file_format="text")
    line = format_count_line(
        "msg_key", F.coalesce(F.col("count").cast("string"), F.lit("null"))
    )

    def write_changes(updates: DataFrame, origin: str) -> None:
        lines_table.append(
            updates.filter("is_news").select(line.alias("value")), origin
        )

    reason = F.when(F.octet_length("msg_value") != COUNT_BYTES, "wrong_length")
    valid_records = drop_null_keys(
        quarantine_stream(app, records.withColumn("reason", reason), "binary")
    )
    # The micro-batch timestamp shows whether a key's latest record is new. Duplicates resolve to the first arrival.
    batch_time = F.unix_micros(F.current_timestamp())
    decoded = valid_records.withColumns(
        {"count": decode_count("msg_value"), "arrived": batch_time}
    )
    latest_record = F.max_by(
        F.struct("count", *LOG_ORDER, "arrived"),
        F.struct(*LOG_ORDER, -F.col("arrived")),
    )
    latest_counts = decoded.groupBy("msg_key").agg(
        latest_record.alias("last"), F.count("count").alias("readings")
    )
    should_emit = (
        (F.col("last.arrived") >= batch_time) & (F.col("readings") > 0)
    ).alias("is_news")
    maintain_view(
        app,
        LATEST_COUNTS,
        latest_counts.select("msg_key", "last.*", should_emit),
        write_changes,
    )
    return lines_table


def write_history(records: DataFrame, path: str) -> DataFrame:
    """Write and return the value history of every key, overwriting the output of any previous run."""
    history = BatchTable(records.sparkSession, path, HISTORY_SCHEMA)
    history.replace(value_history(records))
    return history.read()


def compact(
    records: DataFrame,
    target: FolderTopic,
    keep_deletions: timedelta = timedelta(hours=24),
) -> None:
    """Write the latest record per partition and key to the new topic ``target`` in a single commit.

    Tombstones within ``keep_deletions`` of the topic's latest record are retained so that lagging
    consumers still see them. Once ``target`` is complete, rerunning on the same records is a no-op,
    and rerunning after the source topic has grown raises ``FileExistsError``.
    """
    tombstone_cutoff = records.agg(
        add_duration(F.max("log_time"), -keep_deletions)
    ).scalar()
    latest_records = latest_per_key(
        drop_null_keys(records), ["partition_no", "msg_key"], ["log_offset"]
    )
    compacted = latest_records.filter(
        F.col("msg_value").isNotNull() | (F.col("log_time") >= tombstone_cutoff)
    )
    target.append(
        compacted.hint("rebalance", "partition_no"), target.sole_origin(records)
    )
