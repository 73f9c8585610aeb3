"""Batch reports on votes. Each takes the output of ``records.votes``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.instants import utc_day
from keytally.operators.ordered import KeyOrder, lag, running_sum
from keytally.operators.records import POSITION_COLUMNS, TIME_ORDER, latest_per_key
from keytally.plans.votes.records import ALLOWED_COLORS
from keytally.scratch import materialize


def choice_counts(votes: DataFrame) -> DataFrame:
    """Count the votes, distinct voters and current users (by latest vote) for each choice."""
    user_choices = materialize(
        votes.groupBy("user_id", "color").agg(
            F.count("*").alias("votes"), F.max(F.struct(*TIME_ORDER)).alias("last")
        )
    )
    all_time_counts = user_choices.groupBy("color").agg(
        F.sum("votes").alias("votes"), F.count("*").alias("ever_users")
    )
    current_counts = (
        latest_per_key(user_choices.drop("votes"), ["user_id"], ["last"])
        .groupBy("color")
        .count()
    )
    return all_time_counts.join(current_counts, "color", "left").selectExpr(
        "color AS choice", "votes", "ever_users", "coalesce(count, 0) AS users"
    )


def count_changelog(votes: DataFrame) -> DataFrame:
    """Return each count increment and retraction with the colour's running total."""
    deltas = materialize(
        _to_count_deltas(
            _with_previous_color(votes).filter("color IS DISTINCT FROM previous_color")
        )
    )
    changelog = KeyOrder.profile(deltas, ["color"], TIME_ORDER).annotate(
        deltas, users=running_sum("delta")
    )
    return changelog.select(*POSITION_COLUMNS, "color", "user_id", "delta", "users")


def switch_matrix(votes: DataFrame) -> DataFrame:
    """Count votes and users per colour transition. First votes have ``from_color`` set to ``none``."""
    transitions = _with_previous_color(votes).selectExpr(
        "coalesce(previous_color, 'none') AS from_color", "color AS to_color", "user_id"
    )
    matrix = transitions.groupBy("from_color", "to_color").agg(
        F.count("*").alias("votes"), F.count_distinct("user_id").alias("users")
    )
    return matrix.withColumn(
        "share", F.col("votes") / F.sum("votes").over(Window.partitionBy("from_color"))
    )


def daily_standings(
    votes: DataFrame, colors: Sequence[str] = ALLOWED_COLORS
) -> DataFrame:
    """Return the end-of-day user count per colour for every day from the first vote to the last."""
    # Only each user's latest vote per day matters, so even a hot key is reduced to one row per day.
    daily_votes = latest_per_key(
        votes.withColumn("log_day", utc_day("log_time")),
        ["user_id", "log_day"],
        TIME_ORDER,
    )
    previous_color = F.lag("color").over(
        Window.partitionBy("user_id").orderBy("log_day")
    )
    deltas = _to_count_deltas(daily_votes.withColumn("previous_color", previous_color))
    daily_deltas = materialize(
        deltas.groupBy("log_day", "color").agg(F.sum("delta").alias("delta"))
    )

    date_spine = daily_deltas.agg(
        F.explode(F.sequence(F.min("log_day"), F.max("log_day"))).alias("log_day")
    )
    zero_deltas = date_spine.select(
        "log_day",
        F.explode(F.lit(list(colors))).alias("color"),
        F.lit(0).alias("delta"),
    )
    net_changes = (
        daily_deltas.union(zero_deltas)
        .groupBy("log_day", "color")
        .agg(F.sum("delta").alias("net_change"))
    )
    running_total = F.sum("net_change").over(
        Window.partitionBy("color").orderBy("log_day")
    )
    return net_changes.select(
        "log_day", "color", running_total.alias("users"), "net_change"
    )


def _with_previous_color(votes: DataFrame) -> DataFrame:
    return KeyOrder.profile(votes, ["user_id"], TIME_ORDER).annotate(
        votes, previous_color=lag("color")
    )


def _to_count_deltas(transitions: DataFrame) -> DataFrame:
    """Expand each vote into a +1 delta for its colour and a -1 delta for the previous colour, if any."""
    deltas = transitions.withColumnRenamed("color", "new_color").selectExpr(
        "*", "stack(2, previous_color, -1, new_color, 1) AS (color, delta)"
    )
    return deltas.filter("color IS NOT NULL").drop("previous_color", "new_color")
