"""Stateful streaming jobs for user sessions, viewing habits and distinct viewer counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import floor_to_interval, micros
from keytally.operators.aggregates import count
from keytally.operators.folds import Fold
from keytally.operators.records import drop_null_keys
from keytally.operators.sessions import sessionize
from keytally.operators.sketches import distinct_sketch
from keytally.plans.pages.records import long_views, views, with_user_id
from keytally.scratch import cached
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import maintain_fold_state, maintain_view
from keytally.streaming.application import Application
from keytally.streaming.state import run_with_state

SESSIONS = ViewSpec(
    "sessions",
    "user_id string, session_start timestamp",
    "session_end timestamp, views bigint, long_views bigint",
)
# Slots are time buckets as long as the session gap, so a user has at most one session per slot.
SESSION_SLOTS = ViewSpec(
    "session_slots",
    "user_id string, slot bigint",
    f"session_start timestamp, {SESSIONS.values}",
)
VIEWING_HABITS = ViewSpec(
    "viewing_habits",
    "user_id string",
    "views bigint, smoothed_duration double, opening_streak bigint, current_streak bigint, longest_streak bigint",
)
PAGE_REACH = ViewSpec("page_reach", "page string", "views bigint, viewers bigint")


def keep_sessions(
    app: Application, records: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> None:
    """Maintain ``SESSIONS``. If a late view bridges sessions, the merged session replaces them.

    A view can only affect sessions in its own ``SESSION_SLOTS`` slot and the two adjacent slots.
    """
    sessions_view = app.view(SESSIONS)
    slots_view = app.view(SESSION_SLOTS)
    measures = {
        "views": count(),
        "long_views": count(F.col("is_long")),
        "new_views": count(),
    }

    def explode_slots(start_col: str, end_col: str, padding: int = 0) -> Column:
        start, end = (
            F.unix_micros(floor_to_interval(name, gap)) for name in (start_col, end_col)
        )
        return F.explode(
            F.sequence(
                start - padding * micros(gap),
                end + padding * micros(gap),
                F.lit(micros(gap)),
            )
        )

    def upsert_sessions(
        batch_df: DataFrame, state_df: DataFrame, batch_id: str
    ) -> None:
        existing_df = (
            state_df.drop("slot", "last_record")
            .distinct()
            .withColumn("new_views", F.lit(0))
        )
        with cached(
            sessionize(
                batch_df, "user_id", "log_time", gap, measures, existing_df
            ).filter("new_views > 0")
        ) as merged_df:
            # A session's first row upserts it; each remaining row deletes a session it supersedes.
            starts = F.posexplode(
                F.array_prepend("replaces", F.col("own_start"))
            ).alias("piece", "session_start")
            changes_df = merged_df.withColumnRenamed(
                "session_start", "own_start"
            ).select("*", starts)
            sessions_view.upsert(changes_df, batch_id, deleted=F.col("piece") > 0)
            slots_view.upsert(
                merged_df.withColumn(
                    "slot", explode_slots("session_start", "session_end")
                ),
                batch_id,
            )

    lookup_keys_df = with_user_id(drop_null_keys(records)).withColumn(
        "slot", explode_slots("log_time", "log_time", padding=1)
    )
    run_with_state(
        app,
        slots_view,
        views(drop_null_keys(records)).select("user_id", "log_time", "is_long"),
        upsert_sessions,
        lookup_keys_df,
    )


def keep_habits(app: Application, records: DataFrame, memory: float = 0.9) -> None:
    """Maintain each user's smoothed duration and long-view streaks in ``VIEWING_HABITS``, in log order."""
    maintain_fold_state(
        app,
        VIEWING_HABITS,
        views(drop_null_keys(records)),
        build_viewing_habits_fold(memory),
        asked=with_user_id(drop_null_keys(records)),
    )


def build_viewing_habits_fold(memory: float) -> Fold:
    """Build a fold that tracks long-view streaks and an exponential moving average of duration.

    ``memory`` is the decay factor. The opening streak is tracked only so that partial states can be merged.
    """

    def update_state(state: tuple, duration: int, is_long: bool) -> tuple:
        view_count, ema, opening_streak, current_streak, longest_streak = state
        current_streak = current_streak + 1 if is_long else 0
        opening_streak = (
            current_streak if current_streak == view_count + 1 else opening_streak
        )
        return (
            view_count + 1,
            memory * ema + (1 - memory) * duration,
            opening_streak,
            current_streak,
            max(longest_streak, current_streak),
        )

    def merge_states(left: tuple, right: tuple) -> tuple:
        left_count, left_ema, left_opening, left_current, left_longest = left
        right_count, right_ema, right_opening, right_current, right_longest = right
        boundary_streak = left_current + right_opening
        return (
            left_count + right_count,
            left_ema * memory**right_count + right_ema,
            boundary_streak if left_opening == left_count else left_opening,
            boundary_streak if right_opening == right_count else right_current,
            max(left_longest, boundary_streak, right_longest),
        )

    return Fold(
        VIEWING_HABITS.values,
        (0, 0.0, 0, 0, 0),
        ["duration", "is_long"],
        update_state,
        merge_states,
    )


def estimate_page_reach(app: Application, records: DataFrame) -> None:
    """Maintain each page's long-view count and approximate distinct users of those views in ``PAGE_REACH``."""
    approx_viewers = F.hll_sketch_estimate(distinct_sketch("user_id"))
    reach_df = (
        long_views(records)
        .groupBy("page")
        .agg(F.count("*").alias("views"), approx_viewers.alias("viewers"))
    )
    maintain_view(app, PAGE_REACH, reach_df)
