"""Batch reports on payments. Each takes the raw records of the payment topic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import floor_to_interval, utc_day
from keytally.operators.aggregates import aggregate
from keytally.plans.payments.records import (
    STATISTICS_COLUMNS,
    amount_measures,
    payments,
    statistics_measures,
    with_average,
)


def statistics(
    records: DataFrame,
    keys: Sequence[str] = ("transaction_id",),
    seed: float | None = 0.0,
) -> DataFrame:
    """Compute the streaming job's statistics in one batch pass, grouped by ``keys`` (globally if empty)."""
    return with_average(
        aggregate(payments(records), keys, statistics_measures(seed))
    ).select(*keys, *STATISTICS_COLUMNS)


def rollup(records: DataFrame) -> DataFrame:
    """Roll up payments by hour, by day and overall, with exact distinct counts of transaction IDs."""
    measures = amount_measures()
    with_hour = payments(records).withColumn(
        "hour", floor_to_interval("event_time", timedelta(hours=1))
    )
    # Pre-aggregate by ID and hour so the rollup does not replicate a hot key's rows across all three grains.
    pre_aggregated = aggregate(with_hour, ["hour", "transaction_id"], measures)
    rolled_up = (
        pre_aggregated.withColumn("day", floor_to_interval("hour", timedelta(days=1)))
        .rollup("day", "hour")
        .agg(
            F.count_distinct("transaction_id").alias("transaction_ids"),
            *[measure.reduce(name).alias(name) for name, measure in measures.items()],
        )
    )
    grain = (
        F.when(F.isnotnull("hour"), "hour")
        .when(F.isnotnull("day"), "day")
        .otherwise("all")
    )
    return with_average(rolled_up).select(
        grain.alias("grain"),
        F.coalesce("hour", "day").alias("period_start"),
        "payment_count",
        "transaction_ids",
        "sum_amount",
        "avg_amount",
        "min_amount",
        "max_amount",
    )


def daily_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute approximate amount percentiles per day, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    daily_stats = (
        payments(records)
        .groupBy(utc_day("log_time").alias("log_day"))
        .agg(
            F.count("*").alias("payment_count"),
            quantiles.alias("amount"),
            F.lit(list(percentiles)).alias("pct"),
        )
    )
    exploded = daily_stats.select(
        "log_day", "payment_count", F.inline(F.arrays_zip("pct", "amount"))
    )
    return exploded.select("log_day", "pct", "payment_count", "amount")
