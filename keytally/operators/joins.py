"""Skew-aware lookup, as-of and interval joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import (
    floor_to_interval,
    micros,
    micros_between,
    add_duration,
)
from keytally.operators.ordered import KeyOrder, last_non_null
from keytally.operators.skew import HotKeys


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    how: str = "left",
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using the key columns of ``hot_keys``.

    Hot keys are salted across several tasks, and only their lookup rows are replicated.
    The salt is a hash of ``salt_cols``, or of the whole row by default.
    No broadcast is forced: Spark chooses one if the lookup table is small enough.
    """
    df, lookup_df, salt_keys = _salt_hot_keys(
        df, lookup_df, hot_keys, "_salt", salt_cols
    )
    return df.join(lookup_df, [*hot_keys.keys, *salt_keys], how).drop(*salt_keys)


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    profile_df: DataFrame | None = None,
) -> DataFrame:
    """Enrich each event with ``value_cols`` from its key's latest change at or before the event time.

    Both sides must have ``order_cols``: the timestamp first, then any tie-breakers between changes.
    The sides are unioned into one timeline per key, avoiding a pairwise join. If given, ``profile_df``
    is a cheaper DataFrame used in place of ``events`` to detect hot keys.
    """
    time_col, *tie_breakers = order_cols
    timeline_order = [time_col, "_is_event", *tie_breakers]
    updates = changes.select(
        key,
        *order_cols,
        F.lit(False).alias("_is_event"),
        F.struct(*value_cols).alias("_values"),
    )

    def build_timeline(df: DataFrame) -> DataFrame:
        keyed_updates = updates.filter(F.col(key).isNotNull())
        return df.withColumn("_is_event", F.lit(True)).unionByName(
            keyed_updates, allowMissingColumns=True
        )

    key_order = KeyOrder.profile(
        build_timeline(events if profile_df is None else profile_df),
        [key],
        timeline_order,
    )
    filled = key_order.annotate(
        build_timeline(events), _values=last_non_null(F.col("_values"))
    )
    return filled.filter("_is_event").select(*events.columns, "_values.*")


def interval_join(
    later: DataFrame,
    earlier: DataFrame,
    key: str,
    later_time: str,
    earlier_time: str,
    max_delay: timedelta,
) -> DataFrame:
    """Join rows on ``key`` where the earlier row precedes the later one by at most ``max_delay``.

    Both bounds are inclusive. Rows are joined on key and time bucket, so only the same or adjacent buckets
    are compared. This spreads a hot key over its buckets; a bucket that is hot on either side is salted.
    """
    keys = [key, "_slot"]
    time_bucket = floor_to_interval(later_time, max_delay)
    later = later.withColumn(
        "_slot", F.explode(F.array(time_bucket, add_duration(time_bucket, -max_delay)))
    )
    earlier = earlier.withColumn("_slot", floor_to_interval(earlier_time, max_delay))
    later_hot_keys = HotKeys.find(later, keys)
    earlier_hot_keys = HotKeys.find(earlier, keys)
    later, earlier, later_salt = _salt_hot_keys(
        later, earlier, later_hot_keys, "_later_salt"
    )
    earlier, later, earlier_salt = _salt_hot_keys(
        earlier, later, earlier_hot_keys, "_earlier_salt"
    )
    temp_cols = ["_slot", *later_salt, *earlier_salt]
    in_range = micros_between(earlier_time, later_time).between(0, micros(max_delay))
    return later.join(earlier, [key, *temp_cols]).filter(in_range).drop(*temp_cols)


def _salt_hot_keys(
    df: DataFrame,
    other: DataFrame,
    hot_keys: HotKeys,
    salt_key: str,
    salt_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``df`` and replicate them in ``other``. Return both and any extra join key."""
    if not hot_keys.cuts:
        return df, other, []
    salted = df.withColumn(
        salt_key, F.pmod(F.hash(*(salt_cols or df.columns)), hot_keys.piece_count())
    )
    return (
        salted,
        other.withColumn(
            salt_key, F.explode(F.sequence(F.lit(0), hot_keys.piece_count() - 1))
        ),
        [salt_key],
    )
