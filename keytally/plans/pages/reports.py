"""Batch reports built from the raw records of the page-view topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.instants import floor_to_interval, add_duration, utc_day
from keytally.operators.ordered import KeyOrder, key_total, running_sum
from keytally.operators.records import drop_null_keys
from keytally.operators.sketches import distinct_sketch
from keytally.plans.pages.records import LONG_VIEW_THRESHOLD, long_views, views
from keytally.scratch import materialize

DAILY_AUDIENCE_SCHEMA = "log_day date, views bigint, users binary"


def rolling_view_counts(
    records: DataFrame, lookback: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Count each page's long views over the trailing ``lookback``, at each of its long-view timestamps.

    A view emits +1 at its timestamp and -1 when it expires. Time is bucketed into slots of length
    ``lookback``, and another +1 carries the view into the next slot. Each (page, slot) partition is then
    summed independently in linear time, whereas a sliding window frame would be quadratic on a hot page.
    """
    events_df = long_views(records).select(
        "page", "log_time", floor_to_interval("log_time", lookback).alias("own_slot")
    )
    deltas_df = events_df.withColumns(
        {
            "next_slot": add_duration("own_slot", lookback),
            "expiry": add_duration("log_time", lookback),
        }
    ).selectExpr(
        "page",
        "stack(3, log_time, 1, true, next_slot, 1, false, expiry, -1, false) AS (moment, delta, is_view)",
    )
    net_deltas_df = deltas_df.groupBy("page", "moment").agg(
        F.sum("delta").alias("delta"), F.max("is_view").alias("is_view")
    )
    slot_window = Window.partitionBy(
        "page", floor_to_interval("moment", lookback)
    ).orderBy("moment")
    counts_df = net_deltas_df.withColumn("views", F.sum("delta").over(slot_window))
    return counts_df.filter("is_view").selectExpr("page", "moment AS log_time", "views")


def engagement_metrics(records: DataFrame) -> DataFrame:
    """Compute views, long views, distinct viewers, and the exact median and maximum duration per page.

    The median is derived from a duration histogram to avoid collecting all of a page's views.
    """
    grouping_sets = [("page", "duration"), ("page", "user_id")]
    counts_df = materialize(
        views(records)
        .groupingSets(grouping_sets, "page", "duration", "user_id")
        .count()
    )
    histogram_df = counts_df.filter("duration IS NOT NULL")
    cumulative_df = KeyOrder.profile(histogram_df, ["page"], ["duration"]).annotate(
        histogram_df, up_to=running_sum("count"), of_all=key_total("count")
    )
    metrics_df = (
        cumulative_df.unionByName(
            counts_df.filter("user_id IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("page")
        .agg(
            F.max("of_all").alias("views"),
            F.sum(
                F.when(
                    F.col("duration") > LONG_VIEW_THRESHOLD, F.col("count")
                ).otherwise(0)
            ).alias("long_views"),
            F.count("user_id").alias("viewers"),
            F.min(
                F.when(2 * F.col("up_to") >= F.col("of_all"), F.col("duration"))
            ).alias("median_duration"),
            F.max("duration").alias("max_duration"),
        )
    )
    return metrics_df.selectExpr(
        "page",
        "views",
        "long_views",
        "long_views / views AS long_share",
        "viewers",
        "median_duration",
        "max_duration",
    )


def retention(records: DataFrame) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active day."""
    user_days_df = (
        views(drop_null_keys(records))
        .select("user_id", utc_day("log_time").alias("log_day"))
        .distinct()
    )
    cohorts_df = user_days_df.withColumn(
        "cohort_day", F.min("log_day").over(Window.partitionBy("user_id"))
    )
    counts_df = cohorts_df.groupBy(
        "cohort_day", F.datediff("log_day", "cohort_day").alias("days_since")
    ).agg(F.count("*").alias("active_users"))
    cohort_stats_df = counts_df.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_day"))
    )
    return cohort_stats_df.withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


def daily_audience(records: DataFrame) -> DataFrame:
    """Aggregate views that have a user into a daily count and a distinct-user sketch for storage."""
    views_by_day = views(drop_null_keys(records)).groupBy(
        utc_day("log_time").alias("log_day")
    )
    return views_by_day.agg(
        F.count("*").alias("views"),
        distinct_sketch("user_id", precision=15).alias("users"),
    )


def rolling_audience(daily_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate active users per day and over the trailing ``window_days``, using only ``daily_audience`` output."""
    exploded_df = daily_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("age")
    )
    is_same_day = F.col("age") == 0
    rolling_df = exploded_df.groupBy(F.date_add("log_day", "age").alias("log_day")).agg(
        F.max(F.when(is_same_day, F.col("views"))).alias("views"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias("daily_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"),
    )
    return rolling_df.filter("views IS NOT NULL")
