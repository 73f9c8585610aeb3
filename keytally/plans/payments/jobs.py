"""Jobs that publish, aggregate and decode payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import format_instant
from keytally.operators.aggregates import aggregate
from keytally.operators.records import (
    LOG_ORDER,
    POSITION_COLUMNS,
    drop_null_keys,
    with_source_position,
    with_source_topic,
)
from keytally.plans.payments import records as payment
from keytally.plans.transactions import fail_on_fatal
from keytally.sources.batches import BatchTable
from keytally.sources.topics import Topic
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import maintain_view, per_record_updates
from keytally.streaming.application import Application
from keytally.streaming.ingest import publish_once
from keytally.streaming.quarantine import (
    get_quarantine_table,
    set_aside,
    clear_valid_raw_values,
    usable_records,
)
from keytally.streaming.state import run_with_state

_AMOUNT_STATS_SCHEMA = (
    "payment_count bigint, sum_amount double, max_amount double, min_amount double"
)
STATISTICS = ViewSpec(
    "transaction_statistics",
    "transaction_id string",
    f"{_AMOUNT_STATS_SCHEMA}, latest_time timestamp",
)
OVERALL = ViewSpec(
    "overall_statistics",
    "scope string",
    f"{_AMOUNT_STATS_SCHEMA}, latest_time timestamp",
)
WINDOWS = ViewSpec(
    "payment_windows",
    "window_start timestamp",
    f"window_end timestamp, {_AMOUNT_STATS_SCHEMA}",
)

TYPED_SCHEMA = "partition_no int, log_offset bigint, transaction_id string, amount double, epoch_millis bigint, time_text string"


def publish_payments(outbox_df: DataFrame, topic: Topic) -> None:
    """Deduplicate outbox sends and publish them as JSON keyed by transaction ID."""
    publish_once(outbox_df, payment.encode_sends, topic)


def keep_statistics(
    app: Application,
    records: DataFrame,
    output: Topic,
    seed: float | None = 0.0,
    strict: bool = False,
    any_order: bool = False,
) -> None:
    """Maintain ``STATISTICS`` per transaction ID, and publish one update per payment.

    ``seed`` initializes the minimum and maximum; pass None to use only observed amounts. Invalid records
    are quarantined. With ``strict``, a malformed payload fails the job instead. A payment that arrives out
    of log order also fails the job, unless ``any_order`` is set because only the totals matter.
    """
    statistics_view = app.view(STATISTICS)
    quarantine_table = get_quarantine_table(app)
    measures = payment.statistics_measures(seed)

    def update_statistics(
        batch_df: DataFrame, state_df: DataFrame, batch_id: str
    ) -> None:
        valid_df = set_aside(batch_df, quarantine_table, batch_id).drop("msg_key")
        with per_record_updates(
            statistics_view, valid_df, state_df, measures, batch_id, any_order
        ) as updates_df:
            output.publish(
                with_source_position(payment.encode_statistics(updates_df)),
                batch_id,
                LOG_ORDER,
            )

    decoded_df = payment.decode(with_source_topic(records))
    checked_df = fail_on_fatal(decoded_df) if strict else decoded_df
    lookup_keys_df = drop_null_keys(records).selectExpr("msg_key AS transaction_id")
    run_with_state(
        app,
        statistics_view,
        clear_valid_raw_values(checked_df),
        update_statistics,
        asked=lookup_keys_df,
    )


def keep_overall_statistics(app: Application, records: DataFrame) -> None:
    """Maintain a single-row aggregate of all payments in ``OVERALL``, with an unseeded minimum and maximum."""
    totals_df = aggregate(
        payment.payments(records), [], payment.statistics_measures(seed=None)
    )
    maintain_view(
        app,
        OVERALL,
        totals_df.fillna({"payment_count": 0}).withColumn("scope", F.lit("all")),
    )


def keep_window_statistics(
    app: Application,
    records: DataFrame,
    length: str = "1 hour",
    advance: str = "15 minutes",
) -> None:
    """Maintain payment statistics over sliding event-time windows in ``WINDOWS``. Windows never close."""
    windowed_df = payment.payments(records).withColumn(
        "window", F.window("event_time", length, advance)
    )
    flattened_df = windowed_df.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    )
    maintain_view(
        app,
        WINDOWS,
        aggregate(
            flattened_df, ["window_start", "window_end"], payment.amount_measures()
        ),
    )


def write_typed_payments(app: Application, records: DataFrame) -> BatchTable:
    """Idempotently append valid payloads to a typed table and quarantine the rest. Return the typed table."""
    typed_table = app.table("payment_transactions", TYPED_SCHEMA)
    time_columns = {
        "epoch_millis": F.unix_millis("event_time"),
        "time_text": format_instant("event_time"),
    }
    with usable_records(
        payment.decode(records, need_key=False), get_quarantine_table(app)
    ) as valid_df:
        typed_table.append_missing(valid_df.withColumns(time_columns), POSITION_COLUMNS)
    return typed_table
