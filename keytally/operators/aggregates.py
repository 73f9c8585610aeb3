"""Per-key measures, defined once and reusable for total, running or incremental aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.operators.ordered import KeyOrder, Scan, add, running_scan


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate: partial results can be re-aggregated without the original rows."""

    # Per-row input expression.
    value: Column
    # Aggregate function applied to row values and partial results.
    reduce: Callable[[Column | str], Column]
    # Pairwise equivalent of ``reduce``.
    combine: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching ``condition``."""
    return total(F.lit(1) if condition is None else condition.cast("int"))


def total(value: Column | str) -> Measure:
    """Return a sum measure. Integers are summed in 64 bits, and nulls count as 0."""
    return Measure(F.coalesce(value, F.lit(0)), F.sum, add)


def max_measure(column: str, seed: Column | float | None = None) -> Measure:
    """Return a measure for the maximum of ``column``, with ``seed`` as an optional lower bound."""
    return Measure(
        F.col(column) if seed is None else F.greatest(column, F.lit(seed)),
        F.max,
        F.greatest,
    )


def lowest(column: str, seed: Column | float | None = None) -> Measure:
    """Return a measure for the minimum of ``column``, with ``seed`` as an optional upper bound."""
    return Measure(
        F.col(column) if seed is None else F.least(column, F.lit(seed)), F.min, F.least
    )


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate to one row per key, merging in previous results from ``state_df``. Also supports streaming input."""
    values_df = df.select(
        *keys, *[measure.value.alias(name) for name, measure in measures.items()]
    )
    if state_df is not None:
        values_df = values_df.unionByName(state_df.select(*keys, *measures))
    return values_df.groupBy(*keys).agg(
        *[measure.reduce(name).alias(name) for name, measure in measures.items()]
    )


def running_aggregate(
    df: DataFrame,
    key_order: KeyOrder,
    measures: Measures,
    state_df: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add per-key running measures (including the current row) and any extra ``scans`` to every row.

    Previous results in ``state_df`` are unioned in with nulls in all other columns. They therefore sort
    first within their key, and can be identified in the output by their null order columns.
    """
    values_df = df.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    if state_df is not None:
        values_df = values_df.unionByName(
            state_df.select(*key_order.keys, *measures), allowMissingColumns=True
        )
    measure_scans = {
        name: running_scan(name, measure.reduce, measure.combine)
        for name, measure in measures.items()
    }
    return key_order.annotate(values_df, **measure_scans, **scans)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based rank in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so no task has to receive an entire large group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)
