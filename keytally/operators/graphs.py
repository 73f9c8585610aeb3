"""Iterative graph algorithms over DataFrames of nodes (``node``) and edges (``source``, ``target``).

Each iteration is a join and an aggregation. Edges of high-degree nodes are salted in the join and
partially aggregated before the shuffle. Results are checkpointed to shared storage every few iterations
to truncate lineage and tolerate executor loss. Inputs should be cheap to read repeatedly.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.operators.joins import lookup_join
from keytally.operators.skew import HotKeys
from keytally.scratch import materialize, release

_PAGERANK_CHECKPOINT_INTERVAL = 9
_BFS_CHECKPOINT_INTERVAL = 4
_LEVELS_PER_REWRITE = 16
_POINTER_JUMPS = 2


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's PageRank ``score`` to within ``tolerance`` of its exact value.

    In ``edges``, ``share`` is the fraction of the source's score sent along the edge. In ``nodes``,
    ``is_sink`` marks nodes with no outgoing edges, whose scores are redistributed evenly to all nodes.
    """
    num_nodes, num_sinks = nodes.agg(F.count("*"), F.count_if("is_sink")).first()
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    if not num_nodes:
        return scores
    # Zero-weight self-loops retain every node and its previous score in each iteration.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS share", "is_sink"
    )
    graph = materialize(
        edges.select("source", "target", "share").unionByName(
            self_loops, allowMissingColumns=True
        )
    )
    hot_keys = HotKeys.find(graph, ["source"])
    # The remaining error is bounded by the last relative change times the mean number of hops a
    # node's score has propagated, and that mean is at most logarithmic in the size of the graph.
    threshold = tolerance * (1 - damping) / (1 + math.log(num_nodes))

    def compute_base_score(total_score: float, sink_score: float) -> float:
        """Return the score each node receives from random jumps and sink redistribution."""
        return ((1 - damping) * total_score + damping * sink_score) / num_nodes

    total_score, sink_score, delta = float(num_nodes), float(num_sinks), math.inf
    while delta > threshold:
        previous_checkpoint = scores
        base_score = compute_base_score(total_score, sink_score)
        new_score = (
            F.sum(F.col("share") * F.col("score")) * damping + base_score
        ).alias("score")
        last_score = F.max(F.when(F.col("is_sink").isNotNull(), F.col("score"))).alias(
            "last_score"
        )
        for _ in range(_PAGERANK_CHECKPOINT_INTERVAL):
            messages = _send_messages(
                scores.select("node", "score"), graph, hot_keys, "inner"
            )
            scores = messages.groupBy(F.col("target").alias("node")).agg(
                new_score, last_score, F.max("is_sink").alias("is_sink")
            )
        scores = materialize(scores)
        release(previous_checkpoint)
        total_score, sink_score, delta = scores.selectExpr(
            "sum(score)",
            "sum(if(is_sink, score, 0))",
            "max(abs(score - last_score) / score)",
        ).first()
        delta = max(
            delta, abs(compute_base_score(total_score, sink_score) / base_score - 1)
        )
    release(graph)
    return scores.select("node", (F.col("score") / total_score).alias("score"))


def hop_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum hop count (``depth``) from any start node to each reachable node, using BFS."""
    graph = edges.select("source", "target")
    hot_keys = HotKeys.find(graph, ["source"])
    frontier = start_nodes.select("node", F.lit(0).alias("depth"))
    levels = [frontier]
    for max_depth in count(_BFS_CHECKPOINT_INTERVAL, _BFS_CHECKPOINT_INTERVAL):
        reached = frontier
        for _ in range(_BFS_CHECKPOINT_INTERVAL):
            messages = _send_messages(reached, graph, hot_keys, "right")
            candidates = messages.selectExpr(
                "stack(2, source, depth, target, depth + 1) AS (node, depth)"
            )
            reached = (
                candidates.filter("node IS NOT NULL")
                .groupBy("node")
                .agg(F.min("depth").alias("depth"))
            )
        new_nodes = materialize(reached.join(_union(levels), "node", "left_anti"))
        levels.append(new_nodes)
        frontier = new_nodes.filter(F.col("depth") == max_depth)
        if frontier.isEmpty():
            return _union(levels)
        if len(levels) > _LEVELS_PER_REWRITE:
            compacted = materialize(_union(levels[:-1]))
            release(*levels[:-1])
            levels = [compacted, new_nodes]


def connected_components(
    edges: DataFrame, min_piece_rows: int | None = None
) -> DataFrame:
    """Label each node that has an edge to another node with its ``component``, a representative node.

    Each round ranks the nodes in a new random order, follows lowest-ranked neighbours to a leader,
    and contracts the graph to those leaders. A star contracts in one round and a chain shrinks by a
    constant fraction, so the number of rounds is logarithmic. ``min_piece_rows`` is the minimum
    number of edges per piece when splitting a high-degree node.
    """
    remaining = materialize(_symmetrize_edges(edges))
    leaders_by_round = []
    while (
        hot_keys := HotKeys.find(remaining, ["source"], least_rows=min_piece_rows)
    ).row_count:
        leaders = materialize(
            _find_leaders(remaining, hot_keys, seed=len(leaders_by_round))
        )
        leaders_by_round.append(leaders)
        # Edges are symmetric, so the same source keys are hot after reversing them.
        reversed_edges = lookup_join(remaining, leaders, hot_keys, "inner").selectExpr(
            "target AS source", "leader AS target", "source AS old_target"
        )
        relabelled = lookup_join(reversed_edges, leaders, hot_keys, "inner").selectExpr(
            "leader AS source", "target"
        )
        contracted = materialize(relabelled.filter("source <> target").distinct())
        release(remaining)
        remaining = contracted

    components = (leaders_by_round.pop() if leaders_by_round else remaining).toDF(
        "node", "component"
    )
    for leaders in reversed(leaders_by_round):
        labels = components.withColumnRenamed("node", "leader")
        components = lookup_join(
            leaders,
            labels,
            HotKeys.find(leaders, ["leader"], least_rows=min_piece_rows),
        ).select(
            F.col("source").alias("node"),
            F.coalesce("component", "leader").alias("component"),
        )
    return components


def _send_messages(
    node_values: DataFrame, edges: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    """Join each node's values to its outgoing edges.

    Both sides are shuffled, and the edge shuffle is reused by all iterations in a plan. Broadcasting
    the edges instead would leave the few tasks that hold the nodes to process every edge.
    """
    return lookup_join(
        edges,
        node_values.withColumnRenamed("node", "source").hint("shuffle_hash"),
        hot_keys,
        how,
    )


def _find_leaders(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Map each ``source`` to a ``leader`` by following lowest-ranked neighbours for a few hops."""

    def rank_key(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("rank"),
            F.col(col_name).alias("node"),
        )

    pointers = (
        edges.filter("source IS NOT NULL")
        .groupBy("source")
        .agg(F.min(rank_key("target"))["node"].alias("next"))
    )
    walks = pointers.withColumn("start", F.col("source"))
    for _ in range(_POINTER_JUMPS):
        walks = lookup_join(
            walks.selectExpr("start", "next AS source"), pointers, hot_keys
        )
    # Every walk eventually enters a two-node cycle. Use the lower-ranked node as the leader.
    leader = F.least(rank_key("source"), rank_key("next"))["node"]
    return walks.select(F.col("start").alias("source"), leader.alias("leader"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.filter("source <> target").selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    return pairs.distinct()


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
