"""Skew-aware window functions that spread a hot key across multiple tasks.

A regular window sorts all rows of a key in one task. Here a hot key is split into contiguous pieces.
Each piece is its own window partition, and one summary row per piece carries state between pieces.
Rows are shuffled once, as in a regular window. Without hot keys, the plan is just a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keytally.operators.skew import HotKeys
from keytally.scratch import materialize


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated per piece and combined across pieces."""

    # Evaluates the window function within one piece.
    within: Callable[[WindowSpec], Column]
    # Aggregates a whole piece, given the order columns as a struct.
    summary: Callable[[Column], Column]
    # Computes the other pieces' contribution, as a window function over the key's summaries.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the carry, which may be null, with the within-piece value.
    combine: Callable[[Column, Column], Column]


def add(earlier: Column, later: Column) -> Column:
    """Add two partial sums, treating a null ``earlier`` as 0."""
    return F.coalesce(earlier, F.lit(0)) + later


def running_scan(
    value: Column | str,
    agg_func: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> Scan:
    """Apply ``agg_func`` cumulatively over each key's rows, including the current row."""
    return Scan(
        lambda window: agg_func(value).over(_cumulative_frame(window, 0)),
        lambda sort_key: agg_func(value),
        lambda summary, window: agg_func(summary).over(_cumulative_frame(window, -1)),
        combine,
    )


def running_sum(value: Column | str) -> Scan:
    """Compute the cumulative sum, treating nulls as 0."""
    return running_scan(F.coalesce(value, F.lit(0)), F.sum, add)


def running_count(condition: Column) -> Scan:
    """Compute the cumulative count of rows matching ``condition``."""
    return running_sum(condition.cast("int"))


def running_max(value: Column | str) -> Scan:
    """Compute the cumulative maximum."""
    return running_scan(value, F.max, F.greatest)


def row_number() -> Scan:
    """Assign 64-bit row numbers within each key, starting at 1."""
    return running_scan(F.lit(1), F.sum, add)


def key_total(value: Column | str) -> Scan:
    """Sum ``value`` over all rows of each key."""

    def unbounded_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    return Scan(
        lambda window: F.sum(value).over(unbounded_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(unbounded_frame(window)),
        F.coalesce,
    )


def last_non_null(value: Column) -> Scan:
    """Forward-fill with the last non-null value up to and including the current row."""
    return Scan(
        lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        lambda carry, within: F.coalesce(within, carry),
    )


def lag(col_name: str) -> Scan:
    """Get the column's value from the key's previous row, or null for the first row."""
    return _adjacent_row_scan(col_name, F.lag, F.max_by)


def lead(col_name: str) -> Scan:
    """Get the column's value from the key's next row, or null for the last row."""
    return _adjacent_row_scan(col_name, F.lead, F.min_by)


def is_last() -> Scan:
    """Flag the last row of each key."""
    return Scan(
        lambda window: F.lead(F.lit(True)).over(window),
        lambda sort_key: F.count("*"),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, within: carry.isNull() & within.isNull(),
    )


@dataclass(frozen=True)
class KeyOrder:
    """A skew-aware window partitioning and ordering. Null keys form their own group, and nulls sort first."""

    hot: HotKeys
    # Whether to range-partition the pieces of a hot key, so that output files preserve their order.
    ranged: bool = False

    @classmethod
    def profile(
        cls, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> KeyOrder:
        """Detect hot keys in ``rows``.

        Only the key and order columns are read, so any DataFrame with a similar distribution of
        those columns works, such as a raw topic in place of its decoded records.
        """
        return cls(HotKeys.find(rows, keys, order_cols))

    @property
    def keys(self) -> tuple[str, ...]:
        return self.hot.keys

    @property
    def order(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.hot.order_types)

    def pinned(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if there are hot keys, whose rows a scan would otherwise compute twice."""
        return materialize(rows) if self.hot.cuts else rows

    def annotate(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add or replace one column per scan. ``rows`` must be deterministic across reads."""
        if not self.hot.cuts:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {
                    name: scan.combine(F.lit(None), scan.within(window))
                    for name, scan in scans.items()
                }
            )

        pieces = self.hot.with_piece(rows, "_piece")
        window = Window.partitionBy(*self.keys, "_piece").orderBy(*self.order)
        partitioned = (
            pieces.repartitionByRange(*self.keys, "_piece") if self.ranged else pieces
        )
        partials = partitioned.withColumns(
            {f"_within_{name}": scan.within(window) for name, scan in scans.items()}
        )
        # Safe to broadcast: one row per piece of a hot key, so at most 2 * MAX_PIECES rows at any scale.
        carries = F.broadcast(self._carries(pieces.filter(self.hot.is_hot()), scans))
        joined = partials.join(
            carries, F.struct(*self.keys, "_piece") == F.col("_of_piece"), "left"
        )
        result_cols = {
            name: scan.combine(F.col(f"_carry_{name}"), F.col(f"_within_{name}"))
            for name, scan in scans.items()
        }
        return joined.withColumns(result_cols).select(
            *dict.fromkeys([*rows.columns, *scans])
        )

    def _carries(self, hot_rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = hot_rows.groupBy(*self.keys, "_piece").agg(
            *[
                scan.summary(sort_key).alias(f"_summary_{name}")
                for name, scan in scans.items()
            ]
        )
        window = Window.partitionBy(*self.keys).orderBy("_piece")
        return summaries.select(
            F.struct(*self.keys, "_piece").alias("_of_piece"),
            *[
                scan.carry(F.col(f"_summary_{name}"), window).alias(f"_carry_{name}")
                for name, scan in scans.items()
            ],
        )


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def _adjacent_row_scan(
    col_name: str, offset_func: Callable, boundary_agg: Callable
) -> Scan:
    # Wrap in a struct to distinguish a null value from having no adjacent row in this piece.
    wrapped = F.struct(col_name)
    return Scan(
        lambda window: offset_func(wrapped).over(window),
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda summary, window: offset_func(summary).over(window),
        lambda carry, within: F.coalesce(within, carry)[col_name],
    )
