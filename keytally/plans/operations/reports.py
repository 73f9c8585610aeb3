"""Audits of raw topics. ``records`` contains one or more topics, identified by the ``source`` column."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.instants import micros, micros_between, utc_day
from keytally.operators.joins import lookup_join
from keytally.operators.ordered import KeyOrder, lag, running_max
from keytally.operators.records import POSITION_COLUMNS, drop_null_keys
from keytally.operators.skew import HotKeys
from keytally.plans.bank import records as bank
from keytally.plans.pages import records as page
from keytally.plans.payments import records as payment
from keytally.plans.transactions import is_fatal
from keytally.plans.votes import records as vote
from keytally.plans.words.records import words
from keytally.scratch import materialize
from keytally.sources.catalog import union_sources

PARTITION = ("source", "partition_no")

# Inclusive upper bound of each lateness bucket; anything later is "over_1d".
LATENESS_BUCKETS = {
    "on_time": timedelta(0),
    "within_1m": timedelta(minutes=1),
    "within_10m": timedelta(minutes=10),
    "within_1h": timedelta(hours=1),
    "within_1d": timedelta(days=1),
}

# Maps each topic to the function that adds its application's rejection ``reason`` column.
_VALIDATORS = {
    "text_lines": lambda lines: lines.withColumn(
        "reason", F.when(F.isnull("msg_value"), "null_value")
    ),
    "color_votes": vote.with_reason,
    "bank_transactions": bank.decode,
    "payment_transactions": payment.decode,
    "page_views": partial(page.decode, need_page=True),
}


def offset_range_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``records``, ``first_offset`` and ``last_offset``."""
    return [
        F.count("log_offset").alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    ]


def find_rejected_records(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the records in the named input topics that fail their application's validation."""
    columns = [*POSITION_COLUMNS, "msg_key", "msg_value", "reason"]
    validated = {
        name: _VALIDATORS[name](records).select(columns)
        for name, records in topics.items()
    }
    return union_sources(validated).filter("reason IS NOT NULL")


def find_strict_decode_stops(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return each transaction partition's first fatal offset and the number of records it blocks in strict mode."""
    stop_offsets = materialize(
        find_rejected_records(topics)
        .filter(is_fatal())
        .groupBy(*PARTITION)
        .agg(
            F.count("*").alias("fatal_records"),
            F.min("log_offset").alias("stop_offset"),
        )
    )
    positions = union_sources(topics).select(*PARTITION, "log_offset")
    is_blocked = F.coalesce(F.col("log_offset") >= F.col("stop_offset"), F.lit(False))
    return (
        lookup_join(positions, stop_offsets, HotKeys.find(positions, PARTITION))
        .groupBy(*PARTITION)
        .agg(
            F.coalesce(F.max("fatal_records"), F.lit(0)).alias("fatal_records"),
            F.max("stop_offset").alias("stop_offset"),
            F.count_if(~is_blocked).alias("records_before"),
            F.count_if(is_blocked).alias("records_blocked"),
        )
    )


def partition_health(records: DataFrame) -> DataFrame:
    """Return each partition's offset range, offset gaps, distinct key count and hottest key."""
    key_counts = drop_null_keys(records).groupBy(*PARTITION, "msg_key").count()
    key_stats = key_counts.groupBy(*PARTITION).agg(
        F.count("*").alias("distinct_keys"),
        F.min(F.struct(-F.col("count"), "msg_key"))["msg_key"].alias("top_key"),
        F.max("count").alias("top_key_records"),
    )
    partition_stats = _offset_gaps(records).join(key_stats, list(PARTITION), "left")
    return partition_stats.fillna({"distinct_keys": 0, "top_key_records": 0})


def lateness_distribution(records: DataFrame) -> DataFrame:
    """Bucket each topic's records by lateness relative to the running maximum ``log_time`` in their partition."""
    timestamps = records.select(*PARTITION, "log_offset", "log_time")
    with_stream_time = KeyOrder.profile(timestamps, PARTITION, ["log_offset"]).annotate(
        timestamps, clock=running_max("log_time")
    )
    lateness_us = micros_between("log_time", "clock")
    bucket_cases = [
        F.when(lateness_us <= micros(limit), name)
        for name, limit in LATENESS_BUCKETS.items()
    ]
    buckets = with_stream_time.groupBy(
        "source", F.coalesce(*bucket_cases, F.lit("over_1d")).alias("bucket")
    ).agg(F.count("*").alias("records"), F.max(lateness_us).alias("max_lateness_us"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy("source"))
    return buckets.select(
        "source", "bucket", "records", share.alias("share"), "max_lateness_us"
    )


def find_split_keys(records: DataFrame) -> DataFrame:
    """Return the keys that span multiple partitions, each with its most frequent partition.

    Offsets do not order records across partitions, and a consumer with per-partition state
    would hold several partial results for such a key.
    """
    key_counts = drop_null_keys(records).groupBy(*PARTITION, "msg_key").count()
    key_stats = key_counts.groupBy("source", "msg_key").agg(
        F.count("*").alias("partitions"),
        F.min(F.struct(-F.col("count"), "partition_no"))["partition_no"].alias(
            "home_partition"
        ),
        F.sum("count").alias("records"),
        (F.sum("count") - F.max("count")).alias("stray_records"),
    )
    return key_stats.filter("partitions > 1")


def state_growth(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the new and cumulative counts of application state keys per input topic and day."""

    def select_day_and_key(df: DataFrame, key_column: str) -> DataFrame:
        return df.select(
            utc_day("log_time").alias("log_day"), F.col(key_column).alias("key")
        )

    keys = union_sources(
        {
            "text_lines": words(
                topics["text_lines"], drop_empty=False
            ).withColumnRenamed("word", "key"),
            "color_votes": select_day_and_key(
                vote.votes(topics["color_votes"]), "user_id"
            ),
            "bank_transactions": select_day_and_key(
                bank.postings(topics["bank_transactions"]), "account"
            ),
            "payment_transactions": select_day_and_key(
                payment.payments(topics["payment_transactions"]), "transaction_id"
            ),
            "page_views": select_day_and_key(
                page.long_views(topics["page_views"]), "page"
            ),
        }
    )
    first_seen = keys.groupBy("source", "key").agg(F.min("log_day").alias("log_day"))
    daily_counts = first_seen.groupBy("source", "log_day").agg(
        F.count("*").alias("new_keys")
    )
    return daily_counts.withColumn(
        "keys", F.sum("new_keys").over(Window.partitionBy("source").orderBy("log_day"))
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return record counts, offset ranges, null counts and payload bytes per topic, day and partition."""
    return archive.groupBy("source", "log_day", "partition_no").agg(
        *offset_range_aggregates(),
        F.count_if(F.isnull("msg_key")).alias("null_keys"),
        F.count_if(F.isnull("msg_value")).alias("null_values"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("value_bytes"),
    )


def _offset_gaps(records: DataFrame) -> DataFrame:
    """Summarize offset gaps per partition, packing offsets into 64-bit bitmaps so that far fewer rows are sorted."""
    offsets = records.select(
        *PARTITION, "log_offset", F.shiftright("log_offset", 6).alias("block")
    )
    bitmap = F.expr("bit_or(shiftleft(1L, int(log_offset & 63)))")
    # Each run of zero bits between the block's first and last offset is a gap.
    gap_lengths = F.transform(
        F.regexp_extract_all(F.btrim(F.bin(bitmap), F.lit("0")), F.lit("0+"), 0),
        F.length,
    )
    blocks = offsets.groupBy(*PARTITION, "block").agg(
        *offset_range_aggregates(), gap_lengths.alias("holes")
    )
    with_previous_offset = KeyOrder.profile(offsets, PARTITION, ["block"]).annotate(
        blocks, lower=lag("last_offset")
    )
    gap_before_block = F.coalesce(F.col("first_offset") - F.col("lower") - 1, F.lit(0))
    return with_previous_offset.groupBy(*PARTITION).agg(
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum(F.array_size("holes")) + F.count_if(gap_before_block > 0)).alias("gaps"),
        F.max(F.greatest(gap_before_block, F.array_max("holes"))).alias("widest_gap"),
    )
