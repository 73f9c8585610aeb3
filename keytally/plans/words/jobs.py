"""Streaming word counts."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from keytally.functions.text import ASCII_WORD
from keytally.operators.aggregates import aggregate, count
from keytally.operators.sketches import FREQUENT_ITEMS_SCHEMA, update_frequent_items
from keytally.plans.words.records import daily_counts, words
from keytally.scratch import cached
from keytally.sources.batches import BatchTable
from keytally.sources.topics import Topic
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import maintain_view, publish_counts
from keytally.streaming.application import Application
from keytally.streaming.state import run_with_state

WORD_COUNTS = ViewSpec("word_counts", "word string", "occurrences bigint")
FLUSHED_COUNTS = ViewSpec("flushed_word_counts", "word string", "occurrences bigint")

DAY_COUNT_SCHEMA = "flush_day date, word string, added bigint"

# Words with at least this share of all occurrences must be reported as frequent.
FREQUENT_WORD_MIN_SHARE = 0.002


def count_words(
    app: Application,
    lines: DataFrame,
    output: Topic,
    word_chars: str = ASCII_WORD,
    drop_empty: bool = False,
) -> None:
    """Maintain all-time word counts in ``WORD_COUNTS`` and publish updated counts to ``output``."""
    totals = aggregate(
        words(lines, word_chars, drop_empty), ["word"], {"occurrences": count()}
    )

    def publish(updated_counts: DataFrame, batch_id: str) -> None:
        publish_counts(updated_counts, "word", "occurrences", [output], batch_id)

    maintain_view(app, WORD_COUNTS, totals, publish)


def flush_counts_daily(
    app: Application, lines: DataFrame, input_ends: bool = False
) -> BatchTable:
    """Flush the latest count of each changed word to the returned changelog once per day.

    Each day is flushed once, when a line from a later day arrives. Setting ``input_ends`` also flushes the
    final day and requires an application without a flush interval. Late lines for an already flushed day
    count towards the earliest open day.
    """
    if input_ends and app.flush_interval:
        raise ValueError("the input of a job with a flush interval has no end")
    buffer = _DailyCountBuffer(app)
    totals = app.view(FLUSHED_COUNTS)
    changelog = app.table("word_flushes", f"{DAY_COUNT_SCHEMA}, occurrences bigint")

    def flush(
        closed_counts: DataFrame, stored_totals: DataFrame, batch_id: str
    ) -> None:
        word_window = Window.partitionBy("word").orderBy("flush_day")
        running_total = F.coalesce("occurrences", F.lit(0)) + F.sum("added").over(
            word_window
        )
        updates = closed_counts.join(stored_totals, "word", "left").withColumn(
            "occurrences", running_total
        )
        with cached(
            updates.withColumn(
                "is_last", F.lead("flush_day").over(word_window).isNull()
            )
        ) as updates:
            changelog.append(updates, batch_id)
            totals.upsert(updates.filter("is_last"), batch_id)

    app.run("day_counts", lines, buffer.add)
    if input_ends:
        buffer.close_last()
    run_with_state(app, totals, buffer.closed.as_source().stream(), flush)
    return changelog


def track_frequent_words(
    app: Application, lines: DataFrame, share: float = FREQUENT_WORD_MIN_SHARE
) -> None:
    """Maintain a frequent-items summary of ``4 / share`` counters, regardless of vocabulary size."""
    summaries = _frequent_word_summaries(app)

    def update_summary(batch: DataFrame, batch_id: str) -> None:
        items = words(batch).select(F.col("word").alias("item"))
        summaries.append(
            update_frequent_items(
                summaries.read_last(batch_id), items, math.ceil(4 / share)
            ),
            batch_id,
        )

    app.run("frequent_words", lines, update_summary)


def frequent_words(
    app: Application, share: float = FREQUENT_WORD_MIN_SHARE
) -> DataFrame:
    """Return every word with a relative frequency of at least ``share``, and none below ``share / 2``."""
    counters = (
        _frequent_word_summaries(app).read_last().select("total", F.inline("counters"))
    )
    heavy_hitters = counters.filter(F.col("estimate") >= F.col("total") * (share / 2))
    return heavy_hitters.selectExpr("item AS word", "estimate", "total AS total_words")


def _frequent_word_summaries(app: Application) -> BatchTable:
    return app.table("frequent_words", FREQUENT_ITEMS_SCHEMA)


class _DailyCountBuffer:
    """Buffers word counts for open days and emits each day to ``closed`` exactly once."""

    def __init__(self, app: Application):
        self.closed = app.table("closed_days", DAY_COUNT_SCHEMA)
        self._arrivals = app.table("day_counts", DAY_COUNT_SCHEMA, layout=["flush_day"])
        # Tracks the earliest open day and whether it has received any lines.
        self._open_day = app.table("open_day", "day date, has_lines boolean")

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Buffer a batch's word counts and close all days before its latest day."""
        state = self._open_day.read_last(before=batch_id).first()
        day = F.greatest("log_day", F.lit(state and state.day)).alias("flush_day")
        self._arrivals.append(
            daily_counts(lines).select(
                day, "word", F.col("occurrences").alias("added")
            ),
            batch_id,
        )
        (max_day,) = (
            self._arrivals.read_numbered([self._arrivals.number_of(batch_id)])
            .agg(F.max("flush_day"))
            .first()
        )
        if max_day and (max_day, True) != state:
            self._advance(state, max_day, True, batch_id)

    def close_last(self) -> None:
        """Close the open day if it has received any lines."""
        if (state := self._open_day.read_last().first()) and state.has_lines:
            self._advance(
                state, state.day + timedelta(days=1), False, f"end-of-{state.day}"
            )

    def _advance(
        self, state: Row | None, day: date, has_lines: bool, batch_id: str
    ) -> None:
        pending = self._arrivals.read().filter(F.col("flush_day") < day)
        pending = pending.filter(F.col("flush_day") >= state.day) if state else pending
        daily_totals = pending.groupBy("flush_day", "word").agg(
            F.sum("added").alias("added")
        )
        self.closed.append(
            daily_totals.repartitionByRange("flush_day", "word"),
            batch_id,
            in_order=True,
        )
        one_row = self.closed.spark.range(1, numPartitions=1)
        self._open_day.append(
            one_row.withColumns({"day": F.lit(day), "has_lines": F.lit(has_lines)}),
            batch_id,
        )
