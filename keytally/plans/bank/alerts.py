"""Streaming account alerts for unusual amounts and prolonged inactivity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import micros, utc_day
from keytally.operators.aggregates import count, max_measure, running_aggregate, total
from keytally.operators.ordered import KeyOrder, lead
from keytally.operators.records import (
    POSITION_COLUMNS,
    TIME_ORDER,
    drop_null_keys,
    latest_per_key,
)
from keytally.plans.bank.records import postings, with_account
from keytally.scratch import cached
from keytally.sources.batches import BatchTable
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import per_record_updates
from keytally.streaming.application import Application
from keytally.streaming.state import raise_if_out_of_order, run_with_state

AMOUNT_MOMENTS = ViewSpec(
    "amount_moments",
    "account string",
    "postings bigint, amounts bigint, squares decimal(38, 0)",
)
ACTIVITY = ViewSpec(
    "account_activity", "account string", "idle_since timestamp, balance bigint"
)
IDLE_ALERTS = ViewSpec(
    "idle_alerts",
    "account string, idle_since timestamp",
    "resumed_at timestamp, balance bigint",
)

AMOUNT_ALERT_SCHEMA = "partition_no int, log_offset bigint, account string, amount int, earlier_count bigint, z_score double"
_STORED_ACTIVITY_SCHEMA = (
    f"{ACTIVITY.keys}, {ACTIVITY.values}, filed_in bigint, log_day date"
)


def flag_unusual_amounts(
    app: Application, records: DataFrame, deviations: float = 4.0, min_history: int = 10
) -> BatchTable:
    """Append an alert for each posting whose amount is a z-score outlier against its account's history.

    Returns the alerts table. The job fails if a posting arrives out of log order.
    """
    moments = app.view(AMOUNT_MOMENTS)
    alerts = app.table("amount_alerts", AMOUNT_ALERT_SCHEMA)
    amount = F.col("amount").cast("bigint")
    amount_squared = (amount * amount).cast("decimal(38, 0)")
    measures = {
        "postings": count(),
        "amounts": total(amount),
        "squares": total(amount_squared),
    }

    def process_batch(batch_df: DataFrame, state_df: DataFrame, origin: str) -> None:
        with per_record_updates(
            moments, batch_df, state_df, measures, origin
        ) as updates:
            history = updates.withColumns(
                {
                    "earlier_count": F.col("postings") - 1,
                    "amounts": F.col("amounts") - amount,
                    "squares": F.col("squares") - amount_squared,
                }
            ).filter(F.col("earlier_count") >= min_history)
            scored = history.withColumn(
                "z_score", _z_score(amount, "earlier_count", "amounts", "squares")
            )
            alerts.append(scored.filter(F.abs("z_score") > deviations), origin)

    postings_df = postings(records).select(*POSITION_COLUMNS, "account", "amount")
    run_with_state(
        app,
        moments,
        postings_df,
        process_batch,
        asked=with_account(drop_null_keys(records)),
    )
    return alerts


def flag_idle_accounts(
    app: Application, records: DataFrame, silence: timedelta = timedelta(hours=24)
) -> None:
    """Upsert an alert into ``IDLE_ALERTS`` for each period longer than ``silence`` without a posting.

    Stream time is the maximum ``log_time`` of all postings so far. The job fails if a posting is older
    than its account's latest. An alert is raised as soon as stream time passes the timeout, and the next
    posting sets its ``resumed_at``. Activity is partitioned by the day of each account's latest posting,
    so a batch reads only the most recent partitions to find newly idle accounts.
    """
    activity = app.view(ACTIVITY)
    alerts = app.view(IDLE_ALERTS)
    activity_by_day = app.table(
        "activity_by_day", _STORED_ACTIVITY_SCHEMA, layout=["log_day"]
    )
    stream_time = app.table("stream_time", "micros bigint")
    measures = {"idle_since": max_measure("log_time"), "balance": total("amount")}

    def is_idle_at(time_micros: Column | int) -> Column:
        return F.lit(time_micros) - F.unix_micros("idle_since") > micros(silence)

    def find_newly_idle(previous_time: int, now: int, origin: str) -> DataFrame:
        first_day = utc_day(F.timestamp_micros(F.lit(previous_time - micros(silence))))
        recent = (
            activity_by_day.read(before=origin)
            .filter(F.col("log_day") >= first_day)
            .drop("log_day")
        )
        return latest_per_key(recent, ["account"], ["filed_in"]).filter(
            is_idle_at(now) & ~is_idle_at(previous_time)
        )

    def process_batch(batch_df: DataFrame, state_df: DataFrame, origin: str) -> None:
        first_times = batch_df.groupBy("account").agg(
            F.min("log_time").alias("log_time")
        )
        previous_time = stream_time.read_last(before=origin).first()
        now = max(
            [
                *batch_df.agg(F.unix_micros(F.max("log_time"))).first(),
                *(previous_time or ()),
            ]
        )
        if previous_time:
            raise_if_out_of_order(
                first_times.join(state_df, "account").filter("log_time < idle_since")
            )
        key_order = KeyOrder.profile(batch_df, ["account"], TIME_ORDER)
        active_state = state_df.join(first_times, "account", "left_semi")
        updates = running_aggregate(
            batch_df, key_order, measures, active_state, resumed_at=lead("log_time")
        )
        with cached(
            updates.select("account", "idle_since", "resumed_at", "balance")
        ) as updates:
            idle_periods = updates.filter(
                is_idle_at(F.coalesce(F.unix_micros("resumed_at"), F.lit(now)))
            )
            if previous_time:
                timed_out = find_newly_idle(previous_time.micros, now, origin).join(
                    first_times, "account", "left_anti"
                )
                idle_periods = idle_periods.unionByName(
                    timed_out, allowMissingColumns=True
                )
            alerts.upsert(idle_periods, origin)
            latest = updates.filter("resumed_at IS NULL")
            metadata_cols = {
                "log_day": utc_day("idle_since"),
                "filed_in": F.lit(activity_by_day.number_of(origin)),
            }
            activity_by_day.append(latest.withColumns(metadata_cols), origin)
            stream_time.append(
                batch_df.sparkSession.range(now, now + 1, numPartitions=1).toDF(
                    "micros"
                ),
                origin,
            )
            activity.upsert(latest, origin)

    postings_df = postings(records).select(*TIME_ORDER, "account", "amount")
    run_with_state(
        app,
        activity,
        postings_df,
        process_batch,
        asked=with_account(drop_null_keys(records)),
    )


def _z_score(
    value: Column, count_col: str, sum_col: str, sum_squares_col: str
) -> Column:
    """Return the z-score of ``value``, or null if the population standard deviation is 0.

    The integer sums are centred on the integer part of the mean before casting to double, so large,
    similar amounts lose no precision and identical amounts give a variance of exactly 0.
    """
    int_mean = F.expr(f"{sum_col} div nullif({count_col}, 0)")
    remainder = F.col(sum_col) - int_mean * F.col(count_col)
    centred_squares = F.col(sum_squares_col) - int_mean.cast("decimal(11, 0)") * (
        F.col(sum_col) + remainder
    )
    scaled_variance = centred_squares.cast("double") * F.col(count_col) - F.pow(
        remainder, 2
    )
    return F.try_divide(
        (value - int_mean).cast("double") * F.col(count_col) - remainder,
        F.sqrt(scaled_variance),
    )
