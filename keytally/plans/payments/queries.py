"""Queries over ``payment_transactions`` and ``payment_outbox``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.records import (
    LOG_ORDER,
    SOURCE_HEADERS,
    source_position_columns,
)
from keytally.plans.payments import jobs, reports
from keytally.plans.payments.records import (
    STATISTICS_COLUMNS,
    decode_statistics,
    encode_statistics,
    with_average,
)
from keytally.scratch import cached
from keytally.sources.catalog import table
from keytally.sources.tables import ParquetTable
from keytally.streaming.application import Application
from keytally.streaming.ingest import SEND_ID_HEADER
from keytally.streaming.replay import simulate_crash_recovery

_UNSEEDED_STATS_COLUMNS = (
    "payment_count",
    "sum_amount",
    "avg_amount",
    "min_amount",
    "max_amount",
)


def transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming count, sum, average, min, max and latest event time per transaction ID.

    An ID can have multiple records, such as instalments or refunds. Min and max are both seeded with 0.
    """
    app = Application.fresh(spark, "transaction-stats")
    output_topic = app.topic("statistics_updates")
    jobs.keep_statistics(
        app,
        _payments_table(spark, data_dir).stream_in_order(LOG_ORDER),
        output_topic,
        any_order=True,
    )
    return with_average(app.view(jobs.STATISTICS).read()).select(
        "transaction_id", *STATISTICS_COLUMNS
    )


def transaction_stats_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics changelog, with the source position of the payment behind each update.

    Consumers that react to individual payments need every update, not just the last one per batch.
    """
    app = Application.fresh(spark, "transaction-updates")
    output_topic = app.topic("statistics_updates", headers=SOURCE_HEADERS)
    jobs.keep_statistics(
        app, _payments_table(spark, data_dir).stream_in_order(LOG_ORDER), output_topic
    )
    return decode_statistics(output_topic.read()).select(
        *source_position_columns(), "transaction_id", *STATISTICS_COLUMNS
    )


def global_transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole stream into one row of statistics, with unseeded min and max.

    Most IDs occur once, so per-ID statistics say little about overall traffic. The state size is
    constant.
    """
    app = Application.fresh(spark, "overall-stats")
    jobs.keep_overall_statistics(app, _payments_table(spark, data_dir).stream())
    return _read_overall_statistics(app)


def exactly_once_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall statistics after a simulated crash and restart, which must not double-count payments."""
    app = Application.fresh(spark, "overall-recovery")
    simulate_crash_recovery(
        app, _payments_table(spark, data_dir).read(), jobs.keep_overall_statistics
    )
    return _read_overall_statistics(app)


def hopping_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming statistics over one-hour windows that slide every 15 minutes.

    Overlapping windows smooth the series and avoid splitting a burst at a window boundary.
    """
    app = Application.fresh(spark, "payment-windows")
    jobs.keep_window_statistics(app, _payments_table(spark, data_dir).stream())
    return with_average(app.view(jobs.WINDOWS).read()).select(
        "window_start", "window_end", *_UNSEEDED_STATS_COLUMNS
    )


def publish_payment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment outbox, deduplicated by send ID, and return the records with their parsed fields.

    JSON cannot represent NaN or infinity, so those amounts are serialised as null.
    """
    topic = Application.fresh(spark, "payment-sender").topic(
        "payment_transactions", headers=SEND_ID_HEADER
    )
    jobs.publish_payments(table(spark, data_dir, "payment_outbox").read(), topic)
    fields = F.inline(F.array(F.from_json("msg_value", "amount double, time string")))
    return topic.read().select(
        "send_id", "msg_key", "msg_value", fields.alias("amount", "time_text")
    )


def publish_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish aggregates as JSON records keyed by their grouping key, then read them back and decode them."""
    topic = Application.fresh(spark, "statistics-export").topic("statistics")
    with cached(
        reports.statistics(_payments_table(spark, data_dir).read())
    ) as statistics:
        topic.publish(
            encode_statistics(statistics).withColumn("log_time", F.col("latest_time"))
        )
    return decode_statistics(topic.read()).select("transaction_id", *STATISTICS_COLUMNS)


def decode_payment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payment topic into a typed table with leniently parsed amounts and normalised timestamps.

    This gives analysts columns instead of JSON. Records that cannot be decoded are quarantined.
    """
    app = Application.fresh(spark, "payment-decode")
    return jobs.write_typed_payments(
        app, _payments_table(spark, data_dir).read()
    ).read()


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payments by hour, by day and overall in a single report.

    Distinct ID counts are not additive, so they are computed separately at each grain.
    """
    return reports.rollup(_payments_table(spark, data_dir).read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile payment amounts per day.

    Outliers distort the mean, whereas percentiles separate typical amounts from the tail.
    """
    return reports.daily_percentiles(_payments_table(spark, data_dir).read())


def _payments_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    return table(spark, data_dir, "payment_transactions")


def _read_overall_statistics(app: Application) -> DataFrame:
    return with_average(app.view(jobs.OVERALL).read()).select(
        *_UNSEEDED_STATS_COLUMNS, "latest_time"
    )
