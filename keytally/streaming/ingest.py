"""Deduplicate producer retries for exactly-once ingestion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.operators.records import SOURCE_HEADERS
from keytally.scratch import cached
from keytally.sources.topics import Topic

SEND_ID_HEADER = "send_id bigint"
# Headers that identify an update by the source record that produced it.
UPDATE_HEADERS = f"source_topic string, {SOURCE_HEADERS}"
_RETRY_BUCKETS = 64


def deduplicate_stream(
    stream: DataFrame, id_col: str = "send_id", retention: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``id_col``. Payloads are not compared.

    IDs are kept in state indefinitely, or for at least ``retention`` (such as ``"7 days"``) after they
    arrive. The watermark uses processing time, so no row is ever dropped as late data.
    """
    # Streaming deduplication has no partial aggregation before its shuffle. A message that is retried
    # indefinitely would overload one task, so deduplicate within randomly salted buckets first.
    salted_df = stream.withColumn("_lane", F.floor(F.rand() * _RETRY_BUCKETS))
    if retention is None:
        return (
            salted_df.dropDuplicates([id_col, "_lane"])
            .dropDuplicates([id_col])
            .drop("_lane")
        )
    watermarked_df = salted_df.withColumn(
        "_arrived", F.current_timestamp()
    ).withWatermark("_arrived", retention)
    partially_deduped_df = watermarked_df.dropDuplicatesWithinWatermark(
        [id_col, "_lane"]
    )
    return partially_deduped_df.dropDuplicatesWithinWatermark([id_col]).drop(
        "_lane", "_arrived"
    )


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Drop the output records that a job redelivered after a failure. Accepts batch or streaming DataFrames.

    Per-record updates are deduplicated on ``UPDATE_HEADERS``, and counts on their key and ``ORIGIN_HEADER``.
    A batch is replayed only a few times, so each record has few duplicates.
    """
    source_cols = ["source_topic", "source_partition", "source_offset"]
    return records.dropDuplicates(
        source_cols
        if "source_offset" in records.columns
        else ["batch_origin", "msg_key"]
    )


def publish_once(
    outbox: DataFrame, encode: Callable[[DataFrame], DataFrame], topic: Topic
) -> None:
    """Publish the ``outbox`` rows that are not yet in ``topic``, ordered by ``send_id``.

    The topic must declare ``SEND_ID_HEADER``. Rows that share a ``send_id`` must be identical.
    """
    unpublished_df = outbox.distinct().join(
        topic.read().select("send_id"), "send_id", "left_anti"
    )
    with cached(unpublished_df):
        topic.publish(encode(unpublished_df), order=["send_id"])
