"""The library's skew-aware joins and windows, configured for fine-grained splitting of hot keys.

Each row represents a document or an expensive comparison, so a few hundred rows justify a separate task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keytally.operators.joins import lookup_join
from keytally.operators.ordered import KeyOrder
from keytally.operators.skew import HotKeys

MIN_PIECE_ROWS = 100


def salted_join(
    rows: DataFrame, lookup_table: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a table with one row per key. ``rows`` is sampled for hot keys, so it should be cheap to read."""
    salt_columns = [name for name in rows.columns if name != "row"]
    return lookup_join(
        rows,
        lookup_table,
        HotKeys.find(rows, [join_key], least_rows=MIN_PIECE_ROWS),
        how,
        salt_columns,
    )


def build_key_order(
    rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> KeyOrder:
    """Build a per-key ordering for window functions that splits hot keys across tasks."""
    return KeyOrder(
        HotKeys.find(rows, partition_by, order_by, least_rows=MIN_PIECE_ROWS)
    )
