"""Build near-duplicate groups from candidate buckets without producing one row per pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.support.balance import MIN_PIECE_ROWS, salted_join
from keytally.operators.graphs import connected_components
from keytally.scratch import materialize, materialize_result, release


def build_bucket_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Collect each ``bucket``'s distinct ``member`` values into blocks of up to roughly ``block_rows``.

    Single-member buckets are dropped. The result is materialized; ``entries`` is read twice.
    """
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    )
    oversized_buckets = materialize(block_counts.filter("blocks > 1"))
    with_block_counts = entries.join(oversized_buckets, "bucket", "left").fillna(
        {"blocks": 1}
    )
    block_id = F.pmod(F.hash("member"), F.col("blocks")).alias("block")
    grouped = with_block_counts.groupBy("bucket", "blocks", block_id).agg(
        F.collect_list("member").alias("members")
    )
    blocks = materialize(grouped.filter("blocks > 1 OR size(members) > 1"))
    release(oversized_buckets)
    return blocks


def self_join_blocks(blocks: DataFrame) -> DataFrame:
    """Self-join each bucket into bounded-size tiles (block pairs) that tasks can compare in memory.

    Each pair of bucket members appears in exactly one ``tile``: one in ``left`` and one in ``right``, or
    both in ``left`` when ``right`` is null. Tiles of an oversized bucket are distributed across all tasks.
    """
    diagonal_tiles = blocks.selectExpr(
        "bucket", "block AS low", "block AS high", "members AS left"
    )
    left_blocks = blocks.filter("block < blocks - 1").selectExpr(
        "bucket",
        "block AS low",
        "explode(sequence(block + 1, blocks - 1)) AS high",
        "members AS left",
    )
    right_blocks = blocks.filter("block > 0").selectExpr(
        "bucket",
        "explode(sequence(0, block - 1)) AS low",
        "block AS high",
        "members AS right",
    )
    tiles = left_blocks.join(right_blocks, ["bucket", "low", "high"]).unionByName(
        diagonal_tiles, allowMissingColumns=True
    )
    return tiles.select(
        F.struct("bucket", "low", "high").alias("tile"), "left", "right"
    )


def local_connected_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the lowest node in each one's component, giving one edge per node."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    roots, (src, dst) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return nodes, nodes[roots]


def assign_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``leader`` with the minimum in its connected component and materialize the result."""

    def build() -> DataFrame:
        with_components = materialize(
            nodes.select("node", "leader").join(
                connected_components(edges, MIN_PIECE_ROWS), "node"
            )
        )
        component_leaders = with_components.groupBy("component").agg(
            F.min("leader").alias("lowest")
        )
        node_leaders = salted_join(
            with_components, component_leaders, "component"
        ).select("node", "lowest")
        return (
            nodes.join(node_leaders, "node", "left")
            .withColumn("leader", F.coalesce("lowest", "leader"))
            .drop("lowest")
        )

    return materialize_result(build)
