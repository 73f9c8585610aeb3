"""Queries over ``user_themes`` and ``count_records``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.counts import format_count_line
from keytally.operators.records import POSITION_COLUMNS, as_table
from keytally.plans.periods import CUTOVER_TIME
from keytally.plans.tables import jobs, reports
from keytally.scratch import new_scratch_path
from keytally.sources.catalog import table
from keytally.sources.topics import FolderTopic
from keytally.streaming.application import Application
from keytally.streaming.replay import split_at_time

_THEME_COLUMN_RENAMES = {
    "msg_key": "user_id",
    "msg_value": "theme",
    "old_value": "old_theme",
    "new_value": "new_theme",
}


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current theme, with the position and log time of the record that set it.

    The latest record is chosen by log order, not timestamp. A tombstone (null value) deletes the user.
    """
    current_themes = as_table(
        table(spark, data_dir, "user_themes").read().drop("topic")
    )
    return current_themes.select(
        "msg_key", "msg_value", *POSITION_COLUMNS, "log_time"
    ).withColumnsRenamed(_THEME_COLUMN_RENAMES)


def materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the theme stream as a named view and query each user's current theme with SQL."""
    app = Application.fresh(spark, "theme-table")
    jobs.keep_table(app, table(spark, data_dir, "user_themes").stream())
    view_name = app.view(jobs.LATEST_VALUES).register()
    return spark.sql(
        f"SELECT msg_key AS user_id, msg_value AS theme FROM {view_name} WHERE msg_value IS NOT NULL"
    )


def table_regroup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per current theme from the stream. Themes with no remaining users keep a count of 0.

    Updates and deletes are applied incrementally as retractions, so no full recount is needed.
    """
    app = Application.fresh(spark, "theme-counts")
    jobs.count_by_value(app, table(spark, data_dir, "user_themes").stream())
    return app.view(jobs.VALUE_COUNTS).read().withColumnsRenamed(_THEME_COLUMN_RENAMES)


def table_upsert_merge(
    spark: SparkSession, data_dir: str, cutover_time: datetime = CUTOVER_TIME
) -> DataFrame:
    """Merge the changes since ``cutover_time`` into the theme table and return the row-level diff.

    Changes older than the stored row or its tombstone are ignored.
    """
    themes = Application.fresh(spark, "theme-merge").view(jobs.LATEST_VALUES)
    history, changes = split_at_time(
        table(spark, data_dir, "user_themes").read(), cutover_time
    )
    jobs.merge_changes(themes, history, "history")
    old_snapshot = themes.read()
    jobs.merge_changes(themes, changes, "later")
    return reports.diff_snapshots(old_snapshot, themes.read()).withColumnsRenamed(
        _THEME_COLUMN_RENAMES
    )


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's theme history with validity intervals (SCD Type 2).

    Unlike the current-state table, this supports point-in-time lookups.
    """
    records = table(spark, data_dir, "user_themes").read()
    return jobs.write_history(
        records, new_scratch_path(spark, "theme-history")
    ).withColumnsRenamed(_THEME_COLUMN_RENAMES)


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the theme topic to the latest record per key, retaining its last 24 hours of tombstones.

    New consumers can build the same table from far fewer records.
    """
    compacted = FolderTopic(
        spark, new_scratch_path(spark, "themes-compacted"), by_partition=True
    )
    jobs.compact(table(spark, data_dir, "user_themes").read(), compacted)
    return compacted.read()


def count_topic_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current count per key from a stream of binary-encoded counts.

    This is the downstream consumer for any of the counting applications.
    """
    app = Application.fresh(spark, "count-consumer")
    jobs.consume_counts(app, table(spark, data_dir, "count_records").stream())
    current_counts = (
        app.view(jobs.LATEST_COUNTS)
        .read()
        .selectExpr("msg_key AS page", "count AS view_count")
        .dropna()
    )
    return current_counts.withColumn(
        "line", format_count_line("page", F.col("view_count"))
    )


def counter_daily_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counts to daily increases, accounting for counter resets and tombstones.

    Simply subtracting consecutive readings would report every reset as a large decrease.
    """
    records = table(spark, data_dir, "count_records").read()
    return reports.daily_increases(records).withColumnRenamed("msg_key", "page")
