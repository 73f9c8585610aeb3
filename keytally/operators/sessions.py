"""Sessionization of keyed events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.instants import floor_to_interval, micros, micros_between
from keytally.operators.aggregates import Measures, aggregate, max_measure, lowest


def sessionize(
    df: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Measures,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per session, with ``session_start``, ``session_end``, the measures and ``replaces``.

    Inactivity longer than ``gap`` ends a session. New rows may extend or merge the existing sessions
    in ``state_df``; ``replaces`` lists the old start times of those whose start changed as a result.

    Rows less than ``gap`` apart always share a session, so they are pre-aggregated into time buckets
    of that length. The window then sees only one row per bucket, however hot the key is.
    """
    all_measures = {
        "session_start": lowest(time_col),
        "session_end": max_measure(time_col),
        **measures,
    }
    spans = aggregate(
        df.withColumn("_slot", floor_to_interval(time_col, gap)),
        [key, "_slot"],
        all_measures,
    )
    spans = spans.select(key, *all_measures, F.lit(False).alias("_stored"))
    if state_df is not None:
        spans = spans.unionByName(
            state_df.select(key, *all_measures, F.lit(True).alias("_stored"))
        )

    window = Window.partitionBy(key).orderBy("session_start", "_stored")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        micros_between(previous_end, "session_start") > micros(gap), F.lit(True)
    )
    session_start = F.max(F.when(F.col("_opens"), F.col("session_start")))
    labelled = spans.withColumn("_opens", is_new_session).withColumn(
        "_start", session_start.over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    old_start = F.when(
        F.col("_stored") & (F.col("session_start") != F.col("_start")),
        F.col("session_start"),
    )
    agg_exprs = [
        measure.reduce(name).alias(name) for name, measure in all_measures.items()
    ]
    return (
        labelled.groupBy(key, "_start")
        .agg(*agg_exprs, F.collect_list(old_start).alias("replaces"))
        .drop("_start")
    )
