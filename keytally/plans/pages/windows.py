"""Streaming counts of long views per page and time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import floor_to_interval, add_duration
from keytally.operators.aggregates import count, max_measure, top_n_per_group
from keytally.operators.records import POSITION_COLUMNS
from keytally.plans.pages.records import LONG_VIEW_THRESHOLD, decode, long_views
from keytally.sources.batches import BatchTable
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import (
    compute_updated_totals,
    maintain_view,
    per_record_updates,
)
from keytally.streaming.application import Application
from keytally.streaming.state import run_with_state

_WINDOW_KEYS = "window_start timestamp, page string"
WINDOW_COUNTS = ViewSpec(
    "page_window_counts", _WINDOW_KEYS, "window_end timestamp, views bigint"
)
HOUR_COUNTS = ViewSpec("page_hour_counts", _WINDOW_KEYS, "views bigint")
LEADERBOARD = ViewSpec(
    "hourly_leaders", "hour_start timestamp, rank_no int", "page string, views bigint"
)
GRACE_COUNTS = ViewSpec(
    "page_grace_counts", _WINDOW_KEYS, "views bigint, late_views bigint"
)
PARTITION_CLOCKS = ViewSpec(
    "partition_clocks", "partition_no int", "stream_time timestamp"
)

LATE_VIEW_SCHEMA = "partition_no int, log_offset bigint, log_time timestamp, page string, stream_time timestamp"


def count_per_window(
    app: Application,
    records: DataFrame,
    length: str = "60 seconds",
    watermark: str | None = None,
) -> None:
    """Maintain ``WINDOW_COUNTS``. By default, a late view updates its window regardless of age.

    Set a ``watermark`` such as ``"3 days"`` to bound the state: expired windows keep their stored
    counts, and late views for those windows are dropped.
    """
    input_df = records.withWatermark("log_time", watermark) if watermark else records
    maintain_view(app, WINDOW_COUNTS, _count_by_window(input_df, length))


def keep_hourly_leaders(app: Application, records: DataFrame, size: int = 3) -> None:
    """Maintain each hour's ``size`` most viewed pages in ``LEADERBOARD``.

    Counts only increase, so only the previous top pages and the updated pages need to be reranked.
    """
    leaderboard_view = app.view(LEADERBOARD)

    def rerank(changes_df: DataFrame, batch_id: str) -> None:
        updates_df = changes_df.selectExpr(
            "window_start AS hour_start", "page", "views"
        )
        previous_top_df = leaderboard_view.before(
            batch_id, updates_df.select("hour_start")
        ).select(*updates_df.columns)
        candidates_df = (
            updates_df.unionByName(previous_top_df)
            .groupBy("hour_start", "page")
            .agg(F.max("views").alias("views"))
        )
        leaderboard_view.upsert(
            top_n_per_group(
                candidates_df, ["hour_start"], [F.desc("views"), "page"], size
            ),
            batch_id,
        )

    maintain_view(app, HOUR_COUNTS, _count_by_window(records, "1 hour"), rerank)


def count_with_grace(
    app: Application,
    records: DataFrame,
    length: timedelta = timedelta(minutes=1),
    grace: timedelta = timedelta(minutes=10),
) -> BatchTable:
    """Maintain ``GRACE_COUNTS``, and return the side table of views that missed the grace period.

    A window closes in a partition once that partition's stream time (its maximum timestamp so far) reaches
    the window end plus ``grace``. Unlike a watermark, stream time advances per record, so the result does
    not depend on batch boundaries. A record that arrives out of log order within its partition fails the job.
    """
    stream_times_view = app.view(PARTITION_CLOCKS)
    counts_view = app.view(GRACE_COUNTS)
    late_views_table = app.table("late_views", LATE_VIEW_SCHEMA)
    is_late = F.col("stream_time") >= add_duration("window_start", length + grace)
    measures = {"views": count(~is_late), "late_views": count(is_late)}

    def update_counts(batch_df: DataFrame, state_df: DataFrame, batch_id: str) -> None:
        # There is only one stream-time row per partition, so read them all.
        stream_times_df = stream_times_view.before(batch_id, with_last_record=True)
        with per_record_updates(
            stream_times_view,
            batch_df,
            stream_times_df,
            {"stream_time": max_measure("log_time")},
            batch_id,
        ) as updates_df:
            views_df = updates_df.filter("page IS NOT NULL")
            late_views_table.append(views_df.filter(is_late), batch_id)
            counts_view.upsert(
                compute_updated_totals(views_df, state_df, counts_view.keys, measures),
                batch_id,
            )

    page_if_long = F.when(F.col("duration") > LONG_VIEW_THRESHOLD, F.col("page")).alias(
        "page"
    )
    window_start = floor_to_interval("log_time", length).alias("window_start")
    run_with_state(
        app,
        counts_view,
        decode(records).select(
            *POSITION_COLUMNS, "log_time", window_start, page_if_long
        ),
        update_counts,
    )
    return late_views_table


def _count_by_window(records: DataFrame, length: str) -> DataFrame:
    counts_df = (
        long_views(records).groupBy(F.window("log_time", length), "page").count()
    )
    return counts_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "page",
        "count AS views",
    )
