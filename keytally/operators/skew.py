"""Detect hot keys that are too large for one task and compute their split points."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.constants import array_literal

# Minimum row count that justifies a separate task. A key is split only if it has at least twice as many.
PIECE_ROWS_CONFIG_KEY = "spark.keytally.minPieceRows"
DEFAULT_PIECE_ROWS = 25_000

PIECES_PER_PARTITION = 8
MAX_PIECES = 20_000
SAMPLES_PER_PIECE = 16

_TO_INTEGER = {"timestamp": F.unix_micros, "date": F.unix_date}
_INTEGER_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")
_NULLS_FIRST_SENTINEL = -(2**63)


@dataclass(frozen=True)
class HotKeys:
    """Split points that divide a table's hot keys into pieces of roughly equal size.

    Each entry in ``cuts`` is ``(key hash, *order column values)``, and there are at most ``MAX_PIECES``
    entries regardless of table size. Like range partition bounds, they come from a sample and affect
    only how work is distributed, never the result.
    """

    keys: tuple[str, ...]
    order_types: tuple[tuple[str, str], ...]
    cuts: tuple[tuple[int, ...], ...]
    row_count: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str] = (),
        least_rows: int | None = None,
    ) -> HotKeys:
        """Count and sample ``df`` to detect hot keys. ``least_rows`` overrides the session's minimum piece size."""
        dtypes = dict(df.dtypes)
        order_types = tuple((name, dtypes[name]) for name in order_cols)
        row_count = df.count()
        rows_per_piece = _target_piece_rows(df.sparkSession, row_count, least_rows)
        cuts = []
        if row_count >= 2 * rows_per_piece:
            samples_per_piece = min(SAMPLES_PER_PIECE, rows_per_piece)
            sample = df.select(*keys, *order_cols).sample(
                samples_per_piece / rows_per_piece, seed=0
            )
            # Safe to collect: at most about SAMPLES_PER_PIECE * MAX_PIECES rows of a few integers each.
            sort_keys = sorted(
                tuple(row[0])
                for row in sample.select(_sort_key(keys, order_types)).collect()
            )
            for _, group in groupby(sort_keys, key=lambda sort_key: sort_key[0]):
                key_samples = list(group)
                num_pieces = len(key_samples) // samples_per_piece
                cuts += [
                    key_samples[i * len(key_samples) // num_pieces]
                    for i in range(1, num_pieces)
                ]
        return cls(tuple(keys), order_types, tuple(cuts[:MAX_PIECES]), row_count)

    def is_hot(self) -> Column:
        """Return a predicate matching hot keys. It uses only key columns, so it can be pushed down to the scan."""
        hashes = ", ".join(
            f"{key_hash}L" for key_hash in sorted({cut[0] for cut in self.cuts})
        )
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        return F.expr(f"xxhash64({quoted_keys}) IN ({hashes})")

    def piece_count(self) -> Column:
        """Return the number of pieces the row's key is split into, or 1 if it is not hot."""
        cut_counts = Counter(cut[0] for cut in self.cuts)
        cut_count_map = F.map_from_arrays(
            array_literal(list(cut_counts), "array<bigint>"),
            array_literal(list(cut_counts.values()), "array<int>"),
        )
        return F.when(
            self.is_hot(), F.element_at(cut_count_map, F.xxhash64(*self.keys)) + 1
        ).otherwise(1)

    def with_piece(self, df: DataFrame, col_name: str) -> DataFrame:
        """Add a piece ID that is non-decreasing in each hot key's sort order, and 0 for other keys.

        The ID counts the split points at or before the row, using binary search with one projection per bit.
        """
        search_key = F.when(self.is_hot(), _sort_key(self.keys, self.order_types))
        df = df.withColumns({"_sought": search_key, col_name: F.lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = array_literal(
                self.cuts[2**bit - 1 :: 2 ** (bit + 1)], "array<array<bigint>>"
            )
            in_upper_half = F.get(midpoints, F.col(col_name)) <= F.col("_sought")
            df = df.withColumn(
                col_name, F.col(col_name) * 2 + F.when(in_upper_half, 1).otherwise(0)
            )
        return df.drop("_sought")


def _target_piece_rows(
    spark: SparkSession, row_count: int, least_rows: int | None
) -> int:
    min_rows = least_rows or int(
        spark.conf.get(PIECE_ROWS_CONFIG_KEY, str(DEFAULT_PIECE_ROWS))
    )
    target_pieces = PIECES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(min_rows, row_count // min(target_pieces, MAX_PIECES) + 1)


def _sort_key(keys: Sequence[str], order_types: Sequence[tuple[str, str]]) -> Column:
    """Encode the key hash and order columns as an order-preserving integer array, with nulls first."""
    parts = [F.xxhash64(*keys)]
    for name, type_name in order_types:
        if type_name not in _TO_INTEGER and type_name not in _INTEGER_TYPES:
            raise TypeError(
                f"cannot cut along {name}: expected an integer, date or timestamp, not {type_name}"
            )
        parts.append(
            F.coalesce(
                _TO_INTEGER.get(type_name, F.col)(name).cast("bigint"),
                F.lit(_NULLS_FIRST_SENTINEL),
            )
        )
    return F.array(*parts)
