"""Assigns documents to shards balanced by bytes, tokens and rows, using vector bin packing."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.support.balance import build_key_order, salted_join
from keytally.llm.support.rows import (
    pack_row,
    id_order,
    row_no,
    text_or_empty,
    unpack_row,
)
from keytally.operators.ordered import row_number
from keytally.scratch import materialize, release

# Per-row overhead added to the size of the text.
ROW_OVERHEAD_BYTES = 16

_MEASURES = ("bytes", "tokens", "rows")
# A group is heavy if it exceeds 1/64 of a shard in any measure, so there are fewer than 3 * 64 per shard.
_HEAVY_PARTS = 64
_LANE_ROWS_PER_SHARD = 64
_PIECES_PER_SHARD = 16


def assign_shards(
    docs: DataFrame,
    shards: int,
    tokens: Column | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's ``keep`` columns (default: all) with its ``size``, ``shard`` and ``slot`` in that shard.

    Rows with identical text form a group with a demand vector of bytes (``size``), ``tokens`` (default: word
    count) and rows. Groups are assigned largest first. Among the shards with enough free bytes, each goes to
    the one that maximises the dot product of demand and remaining capacity, so bytes are the most evenly
    balanced measure. The few heavy groups are packed first, on the driver. The rest are hash-partitioned into
    lanes that are packed in parallel, each into its share of the remaining capacity. A group is split only if
    its bytes exceed the capacity of a whole shard.

    Slots are contiguous from 0 and ordered by ``doc_id``, with nulls last and ties in input order. Null texts
    and empty texts form two separate groups, both with zero text bytes. A long text is never split, even if
    it overflows a shard. Duplicate rows get separate slots. Null ``tokens`` count as 0. The three output
    columns overwrite input columns of the same name. Empty input produces an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    tokens = F.regexp_count(F.col("text"), F.lit(r"\S+")) if tokens is None else tokens
    measures = [
        (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "bytes"
        ),
        F.greatest(tokens.cast("bigint"), F.lit(0)).alias("tokens"),
        F.lit(1).alias("rows"),
    ]
    text_hash = F.xxhash64("text").alias("item")
    rows = materialize(
        docs.select(pack_row(docs, keep), row_no(), id_order(), text_hash, *measures)
    )
    totals = np.array(
        [total or 1 for total in rows.agg(*_sum_measures()).first()], float
    )

    item_rows = _split_oversized_groups(rows.drop("row"), totals[0] / shards)
    items = materialize(item_rows.groupBy("item").agg(*_sum_measures()))
    rows_with_shard = salted_join(
        item_rows, _assign_items_to_shards(items, totals, shards), "item"
    )
    assignments = materialize(rows_with_shard.select("row_no", "id_order", "shard"))
    numbered = build_key_order(assignments, ["shard"], ["id_order", "row_no"]).annotate(
        assignments, number=row_number()
    )
    release(items)
    joined = rows.join(numbered.select("row_no", "shard", "number"), "row_no")
    return unpack_row(
        joined, size=F.col("bytes"), shard=F.col("shard"), slot=F.col("number") - 1
    )


def write_shards(assignments: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet dataset, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_rows = assignments.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def bin_pack_vectors(
    demands: np.ndarray, free_capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin assigned to each row of ``demands``, and each bin's remaining capacity.

    Only the first dimension determines whether an item fits. An item that fits in no bin is assigned to
    the one with the most free capacity in that dimension.
    """
    free_capacity = free_capacity.copy()
    bins = np.zeros(len(demands), np.int32)
    for item in np.argsort(-demands.max(axis=1), kind="stable"):
        fits = free_capacity[:, 0] >= demands[item, 0]
        best_bin = np.where(fits, free_capacity @ demands[item], -np.inf).argmax()
        bins[item] = best_bin if fits[best_bin] else free_capacity[:, 0].argmax()
        free_capacity[bins[item]] -= demands[item]
    return bins, free_capacity


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def _split_oversized_groups(item_rows: DataFrame, shard_bytes: float) -> DataFrame:
    """Split groups larger than a shard by salting their ``item`` key. There are fewer such groups than shards."""
    oversized_groups = (
        item_rows.groupBy("item")
        .agg(*_sum_measures())
        .filter(F.col("bytes") > shard_bytes)
        .collect()
    )
    if not oversized_groups:
        return item_rows
    split_counts = [
        math.ceil(group.bytes / shard_bytes * _PIECES_PER_SHARD)
        for group in oversized_groups
    ]
    num_splits = F.map_from_arrays(
        F.lit([group.item for group in oversized_groups]), F.lit(split_counts)
    )[F.col("item")]
    salted_key = F.xxhash64("item", F.pmod(F.xxhash64("row_no"), num_splits))
    return item_rows.withColumn(
        "item", F.when(num_splits.isNotNull(), salted_key).otherwise(F.col("item"))
    )


def _assign_items_to_shards(
    items: DataFrame, totals: np.ndarray, shards: int
) -> DataFrame:
    """Assign a ``shard`` to each ``item``. Demands and free capacity are normalised so that one shard is 1."""
    shard_capacity = totals / shards

    def compute_demands(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in _MEASURES])
            / shard_capacity
        )

    is_heavy = (
        F.greatest(
            *[
                F.col(name) / float(limit)
                for name, limit in zip(_MEASURES, shard_capacity)
            ]
        )
        > 1 / _HEAVY_PARTS
    )
    heavy_items = items.filter(is_heavy).toArrow().sort_by("item")
    heavy_bins, free_capacity = bin_pack_vectors(
        compute_demands(heavy_items), np.ones((shards, len(_MEASURES)))
    )
    free_capacity = np.maximum(free_capacity, 1e-12)
    capacity_shares = free_capacity / free_capacity.sum(axis=0)

    def pack_lane(key: tuple, lane_items: pa.Table) -> pa.Table:
        lane_items = lane_items.sort_by("item")
        demands = compute_demands(lane_items)
        # Permute the shards per lane so that tie-breaking does not always favour the same shards.
        shard_order = (
            np.random.default_rng(key[0].as_py()).permutation(shards).astype(np.int32)
        )
        bins, _ = bin_pack_vectors(
            demands, capacity_shares[shard_order] * demands.sum(axis=0)
        )
        return pa.table({"item": lane_items["item"], "shard": shard_order[bins]})

    num_lanes = math.ceil(totals[2] / (shards * _LANE_ROWS_PER_SHARD))
    light_items = items.filter(~is_heavy).withColumn(
        "lane", F.pmod("item", F.lit(num_lanes))
    )
    light_assignments = light_items.groupBy("lane").applyInArrow(
        pack_lane, "item bigint, shard int"
    )
    return light_assignments.union(
        items.sparkSession.createDataFrame(
            pa.table({"item": heavy_items["item"], "shard": heavy_bins})
        )
    )
