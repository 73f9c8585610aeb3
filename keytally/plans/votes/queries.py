"""Queries over ``color_votes``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keytally.operators.records import POSITION_COLUMNS, TIME_ORDER, as_table
from keytally.plans.periods import CUTOVER_TIME
from keytally.plans.votes import jobs, reports
from keytally.plans.votes.records import decode_keyed_votes, key_votes_by_user, votes
from keytally.sources.catalog import table
from keytally.streaming.aggregates import with_published_count
from keytally.streaming.application import Application
from keytally.streaming.replay import split_at_time


def favorite_color_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming user count per favourite colour, alongside the last published count.

    Each user is counted once, under their latest valid vote, so a changed vote moves them from one colour
    to another.
    """
    app = Application.fresh(spark, "favorite-color")
    output = app.topic("color_counts", value_type="binary")
    jobs.count_favorite_colors(
        app, table(spark, data_dir, "color_votes").stream(), output
    )
    return with_published_count(app.view(jobs.COLOR_COUNTS), output)


def staged_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned votes as read by an independent consumer of the staging topic.

    Staging lets downstream jobs skip parsing and filtering the raw lines.
    """
    app = Application.fresh(spark, "staged-votes")
    staging_topic = app.topic("votes_by_user")
    sink_topic = app.topic("received")
    jobs.stage_votes(app, table(spark, data_dir, "color_votes").stream(), staging_topic)
    app.append_files("consume_votes", staging_topic.stream(), sink_topic.path)
    return decode_keyed_votes(sink_topic.read()).select(
        *POSITION_COLUMNS, "log_time", "user_id", "color"
    )


def staged_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the votes and read the topic back as a table of each user's favourite colour and vote time."""
    app = Application.fresh(spark, "staged-table")
    topic = app.topic("votes_by_user")
    jobs.stage_votes(app, table(spark, data_dir, "color_votes").stream(), topic)
    return decode_keyed_votes(as_table(topic.read(), TIME_ORDER)).selectExpr(
        "user_id", "color", "log_time AS voted_at"
    )


def backfill_then_stream(
    spark: SparkSession, data_dir: str, cutover_time: datetime = CUTOVER_TIME
) -> DataFrame:
    """Return the colour counts after a batch backfill and again after streaming the remaining votes.

    This bootstraps the state from a long history without replaying all of it through the stream.
    """
    lines = table(spark, data_dir, "color_votes")
    history, _ = split_at_time(lines.read(), cutover_time)
    _, live_stream = split_at_time(lines.stream(), cutover_time)
    app = Application.fresh(spark, "vote-backfill")
    counts = app.view(jobs.COLOR_COUNTS)
    jobs.backfill_votes(app, history, "history")
    counts_at_cutover = counts.read().withColumnRenamed("users", "earlier_users")
    jobs.count_keyed_votes(app, key_votes_by_user(live_stream))
    return (
        counts.read()
        .join(counts_at_cutover, "color", "left")
        .selectExpr(
            "color",
            "coalesce(earlier_users, 0) AS users_at_handover",
            "users AS users_now",
        )
    )


def favorite_choice_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes and users per choice with the colour allowlist disabled.

    Shows what users vote for outside the allowed colours, including misspellings.
    """
    return reports.choice_counts(
        votes(table(spark, data_dir, "color_votes").read(), allowed=None)
    )


def color_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the colour counts, with updates applied in vote order.

    Use it to trace a count back to the votes that incremented and decremented it.
    """
    return reports.count_changelog(_read_votes(spark, data_dir))


def color_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition matrix between favourite colours.

    Rows with the same source and target colour measure retention; the rest show which colours users switch to.
    """
    return reports.switch_matrix(_read_votes(spark, data_dir))


def daily_color_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the colour counts.

    The live view holds only the current counts. This provides their history, including days without votes.
    """
    return reports.daily_standings(_read_votes(spark, data_dir))


def _read_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes(table(spark, data_dir, "color_votes").read())
