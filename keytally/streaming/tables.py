"""Maintains a table of the latest value per key and counts its rows by value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.operators.records import latest_per_key
from keytally.scratch import cached
from keytally.sources.topics import Topic
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import (
    get_increments_table,
    maintain_view,
    publish_counts,
)
from keytally.streaming.application import Application
from keytally.streaming.state import run_with_state


def get_latest_changes(
    changes_df: DataFrame,
    state_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    order: Sequence[str],
) -> DataFrame:
    """Return each key's latest change if it is newer than the stored row, with the previous value in ``replaced``.

    Keep deletes in the table as tombstones (null values) so that an older, late-arriving change cannot undo them.
    """
    existing_df = state_df.select(
        *keys,
        F.col(value_column).alias("replaced"),
        F.struct(*order).alias("_stored_at"),
    )
    latest_df = latest_per_key(
        changes_df.select(*keys, value_column, *order), keys, order
    )
    is_newer = F.col("_stored_at").isNull() | (F.struct(*order) > F.col("_stored_at"))
    return (
        latest_df.join(existing_df, list(keys), "left")
        .filter(is_newer)
        .drop("_stored_at")
    )


class ValueCounter:
    """Maintains each key's latest value by ``order`` in ``table``, and the number of ``users`` per value in ``counts``.

    The first stage upserts changes into the table and records +1 for each new value and -1 for each replaced one.
    The second stage sums these deltas. A value no longer held by any key is retained with a count of 0.
    """

    def __init__(
        self, app: Application, table: ViewSpec, counts: ViewSpec, order: Sequence[str]
    ):
        self._app = app
        self._table = app.view(table)
        self._counts = counts
        self._increments = get_increments_table(app, counts)
        self._order = order
        (self._value,) = app.view(counts).keys

    def follow(self, changes_df: DataFrame, outputs: Sequence[Topic] = ()) -> None:
        """Apply a stream of changes and publish the updated counts to ``outputs``."""
        run_with_state(self._app, self._table, changes_df, self._apply)
        self._add_up(self._app, outputs)

    def load(self, changes_df: DataFrame, batch_name: str) -> None:
        """Apply stored changes in batch mode, once per ``batch_name``. A later stream resumes from that state."""
        self._apply(
            changes_df,
            self._table.before(batch_name, changes_df.select(*self._table.keys)),
            batch_name,
        )
        self._add_up(replace(self._app, flush_interval=None), ())

    def _apply(self, changes_df: DataFrame, state_df: DataFrame, origin: str) -> None:
        value_column = self._value
        with cached(
            get_latest_changes(
                changes_df, state_df, self._table.keys, value_column, self._order
            )
        ) as updates_df:
            deltas_df = updates_df.selectExpr(
                f"stack(2, `{value_column}`, 1, replaced, -1) AS (`{value_column}`, users)"
            )
            zero_deltas_df = changes_df.select(value_column, F.lit(0).alias("users"))
            net_deltas_df = (
                deltas_df.union(zero_deltas_df)
                .dropna()
                .groupBy(value_column)
                .agg(F.sum("users").alias("users"))
            )
            self._increments.append(net_deltas_df, origin)
            self._table.upsert(updates_df, origin)

    def _add_up(self, app: Application, outputs: Sequence[Topic]) -> None:
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_time = F.current_timestamp()
        increments_df = (
            self._increments.as_source().stream().withColumn("seen_at", batch_time)
        )
        changed_at = F.coalesce(
            F.max(F.when(F.col("users") != 0, F.col("seen_at"))), F.min("seen_at")
        )
        totals_df = increments_df.groupBy(self._value).agg(
            F.sum("users").alias("users"), changed_at.alias("changed_at")
        )

        def publish_changed_counts(batch_df: DataFrame, origin: str) -> None:
            publish_counts(
                batch_df.filter("has_changed"), self._value, "users", outputs, origin
            )

        flagged_df = totals_df.withColumn(
            "has_changed", F.col("changed_at") >= batch_time
        )
        maintain_view(
            app, self._counts, flagged_df, publish_changed_counts if outputs else None
        )
