"""Batch reports on the raw records of a keyed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.counts import decode_count
from keytally.functions.instants import utc_day
from keytally.operators.ordered import KeyOrder, lead, lag, running_count
from keytally.operators.records import LOG_ORDER, drop_null_keys


def value_history(records: DataFrame) -> DataFrame:
    """Build each key's SCD Type 2 history, with one row per run of consecutive equal, non-null values."""
    key_order = KeyOrder.profile(records, ["msg_key"], LOG_ORDER)
    with_previous = key_order.annotate(drop_null_keys(records), before=lag("msg_value"))
    changes = with_previous.filter("msg_value IS DISTINCT FROM before").withColumn(
        "start",
        F.struct("log_offset", "log_time", F.isnull("msg_value").alias("deletes")),
    )
    changes = key_order.pinned(changes.drop("topic", "before"))
    versions = key_order.annotate(
        changes, version_no=running_count(F.isnotnull("msg_value")), next=lead("start")
    )
    ended_by = (
        F.when(F.isnull("next"), "open")
        .when(F.col("next.deletes"), "delete")
        .otherwise("change")
    )
    return versions.filter("msg_value IS NOT NULL").select(
        "msg_key",
        "version_no",
        "msg_value",
        F.col("log_offset").alias("from_offset"),
        F.col("next.log_offset").alias("to_offset"),
        F.col("log_time").alias("valid_from"),
        F.col("next.log_time").alias("valid_to"),
        ended_by.alias("ended_by"),
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Label each key in two ``msg_key``/``msg_value`` snapshots as inserted, deleted, updated or unchanged."""
    before = old_snapshot.selectExpr("msg_key", "msg_value AS old_value").dropna()
    after = new_snapshot.selectExpr("msg_key", "msg_value AS new_value").dropna()
    action = (
        F.when(F.isnull("old_value"), "inserted")
        .when(F.isnull("new_value"), "deleted")
        .when(F.col("old_value") != F.col("new_value"), "updated")
        .otherwise("unchanged")
    )
    return before.join(after, "msg_key", "full").withColumn("action", action)


def daily_increases(records: DataFrame) -> DataFrame:
    """Compute the ``increase`` per key and day from a topic of binary-encoded cumulative counts.

    A count that decreases or follows a tombstone is treated as a counter reset to zero. A key's
    first reading only sets the baseline. Negative and malformed counts are skipped.
    """
    decoded = drop_null_keys(records).withColumn("count", decode_count("msg_value"))
    events = decoded.filter("count >= 0 OR msg_value IS NULL").select(
        "msg_key", *LOG_ORDER, utc_day("log_time").alias("log_day"), "count"
    )
    with_previous = KeyOrder.profile(records, ["msg_key"], LOG_ORDER).annotate(
        events.distinct(),
        before=lag("count"),
        reading_no=running_count(F.isnotnull("count")),
    )
    is_first = F.col("reading_no") == 1
    is_reset = ~is_first & (F.isnull("before") | (F.col("count") < F.col("before")))
    delta = (
        F.when(is_first, 0)
        .when(is_reset, F.col("count"))
        .otherwise(F.col("count") - F.col("before"))
    )
    return (
        with_previous.filter("count IS NOT NULL")
        .groupBy("msg_key", "log_day")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_reset).alias("restarts"),
            F.sum(delta).alias("increase"),
        )
    )
