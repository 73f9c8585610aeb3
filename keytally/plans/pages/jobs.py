"""Jobs that publish, count, decode and rekey page views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import utc_day
from keytally.operators.aggregates import aggregate, count
from keytally.operators.records import (
    TIME_ORDER,
    repartition_for_write,
    with_source_position,
)
from keytally.plans.pages import records as page
from keytally.scratch import cached
from keytally.sources.batches import BatchTable
from keytally.sources.topics import FolderTopic, Topic
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import maintain_view, publish_counts
from keytally.streaming.application import Application
from keytally.streaming.quarantine import (
    get_quarantine_table,
    quarantine_stream,
    usable_records,
)

PAGE_COUNTS = ViewSpec("page_counts", "page string", "views bigint")

TYPED_SCHEMA = (
    "partition_no int, log_offset bigint, log_time timestamp, msg_key string, user_id string, page string, "
    "duration bigint, log_day date"
)


def publish_views(
    outbox_df: DataFrame,
    topic: Topic,
    quarantine_path: str,
    batch_id: str | None = None,
) -> None:
    """Publish outbox rows as JSON keyed by user, and quarantine rows with a null ``user_id``.

    Retries are not deduplicated. Pass a ``batch_id`` to make reruns idempotent.
    """
    quarantine_table = BatchTable(
        outbox_df.sparkSession, quarantine_path, outbox_df.schema.toDDL()
    )
    quarantine_table.append(outbox_df.filter("user_id IS NULL"), batch_id)
    # A unique attempt number lets a heavily retried send be spread across tasks, avoiding skew.
    with cached(
        outbox_df.filter("user_id IS NOT NULL").withColumn(
            "attempt", F.monotonically_increasing_id()
        )
    ) as valid_df:
        topic.publish(
            page.encode_outbox_rows(valid_df), batch_id, ["send_id", "attempt"]
        )


def count_page_views(
    app: Application,
    records: DataFrame,
    output_topics: Sequence[Topic] = (),
    threshold: int = page.LONG_VIEW_THRESHOLD,
) -> None:
    """Maintain long-view counts per page in ``PAGE_COUNTS``, and publish changes to all ``output_topics``."""
    valid_df = quarantine_stream(app, page.decode(records))
    long_views_df = valid_df.filter(
        F.col("page").isNotNull() & (F.col("duration") > threshold)
    )

    def publish_changes(changes_df: DataFrame, batch_id: str) -> None:
        publish_counts(changes_df, "page", "views", output_topics, batch_id)

    maintain_view(
        app,
        PAGE_COUNTS,
        aggregate(long_views_df, ["page"], {"views": count()}),
        publish_changes if output_topics else None,
    )


def write_typed_views(app: Application, records: DataFrame) -> BatchTable:
    """Stream JSON objects into a typed table partitioned by day, quarantine the rest, and return the table."""
    typed_table = app.table("page_views", TYPED_SCHEMA, layout=["log_day"])
    quarantine_table = get_quarantine_table(app)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with usable_records(batch_df, quarantine_table, batch_id) as valid_df:
            typed_table.append(
                repartition_for_write(
                    valid_df.withColumn("log_day", utc_day("log_time")), "log_day"
                ),
                batch_id,
            )

    app.run("typed_views", page.decode(records), write_batch)
    return typed_table


def republish_by_page(records: DataFrame, topic: FolderTopic) -> None:
    """Publish long views to a new topic, keyed by page and ordered by timestamp.

    Rerunning with the same records is a no-op; rerunning with different records raises ``FileExistsError``.
    """
    with cached(page.key_by_page(page.long_views(records))) as rekeyed_df:
        topic.publish(
            with_source_position(rekeyed_df), topic.sole_origin(records), TIME_ORDER
        )
