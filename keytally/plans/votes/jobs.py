"""The favourite-colour application: stage votes keyed by user, then count users by their latest vote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keytally.operators.records import TIME_ORDER
from keytally.plans.votes.records import (
    ALLOWED_COLORS,
    decode_keyed_votes,
    key_votes_by_user,
    votes,
)
from keytally.sources.topics import FolderTopic, Topic
from keytally.sources.views import ViewSpec
from keytally.streaming.application import Application
from keytally.streaming.tables import ValueCounter

FAVORITES = ViewSpec(
    "favorite_colors",
    "user_id string",
    "color string, log_time timestamp, partition_no int, log_offset bigint",
)
COLOR_COUNTS = ViewSpec("color_counts", "color string", "users bigint")


def count_favorite_colors(
    app: Application,
    lines: DataFrame,
    output: Topic,
    allowed: Sequence[str] | None = ALLOWED_COLORS,
) -> None:
    """Stage and count the votes in ``lines``, writing the counts to ``COLOR_COUNTS`` and ``output``."""
    staging_topic = app.topic("votes_by_user")
    stage_votes(app, lines, staging_topic, allowed)
    count_keyed_votes(app, staging_topic.stream(), [output])


def stage_votes(
    app: Application,
    lines: DataFrame,
    staging_topic: FolderTopic,
    allowed: Sequence[str] | None = ALLOWED_COLORS,
) -> None:
    """Append valid votes to ``staging_topic``, keyed by user, keeping the source partition, offset and time."""
    app.append_files(
        "stage_votes", key_votes_by_user(lines, allowed), staging_topic.path
    )


def count_keyed_votes(
    app: Application, keyed_votes: DataFrame, outputs: Sequence[Topic] = ()
) -> None:
    """Maintain each user's latest vote in ``FAVORITES`` and the user count per colour in ``COLOR_COUNTS``."""
    ValueCounter(app, FAVORITES, COLOR_COUNTS, TIME_ORDER).follow(
        decode_keyed_votes(keyed_votes), outputs
    )


def backfill_votes(
    app: Application,
    history: DataFrame,
    backfill_id: str,
    allowed: Sequence[str] | None = ALLOWED_COLORS,
) -> None:
    """Batch-load historical lines, once per ``backfill_id``. A later stream continues from the loaded state."""
    ValueCounter(app, FAVORITES, COLOR_COUNTS, TIME_ORDER).load(
        votes(history, allowed), backfill_id
    )
