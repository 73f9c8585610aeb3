from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from keytally.operators.graphs import connected_components, hop_distances, pagerank
from tests.builders import make_df, collect_as_dict

LINK_SCHEMA = "source string, target string"


def exact_page_ranks(
    nodes: list[str], weights: dict[tuple[str, str], float]
) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_pagerank_handles_hub_sinks_cycle_and_isolated_node(spark, small_pieces):
    weights = {("hub", f"n{i}"): 0.1 for i in range(10)}
    weights |= {
        ("n0", "hub"): 1.0,
        ("n1", "hub"): 0.5,
        ("n1", ""): 0.5,
        ("", "n1"): 1.0,
    }
    nodes = sorted({"alone", *(node for edge in weights for node in edge)})
    sources = {source for source, _ in weights}
    ranks_df = pagerank(
        make_df(
            spark,
            [(node, node not in sources) for node in nodes],
            "node string, is_sink boolean",
        ),
        make_df(
            spark,
            [(*edge, weight) for edge, weight in weights.items()],
            f"{LINK_SCHEMA}, share double",
        ),
    )
    assert collect_as_dict(ranks_df) == pytest.approx(
        exact_page_ranks(nodes, weights), rel=1e-3
    )


def test_hop_distances_follow_directed_edges_to_any_depth(spark, small_pieces):
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(10)]
    leaf_edges = [("c2", f"leaf{i}") for i in range(12)]
    edges_df = make_df(
        spark,
        [*chain_edges, *leaf_edges, ("c0", "c2"), ("c9", "c0"), ("outside", "c0")],
        LINK_SCHEMA,
    )
    expected = {"c0": 0, "c1": 1} | {f"c{i}": i - 1 for i in range(2, 11)}
    expected |= {leaf: 2 for _, leaf in leaf_edges}
    assert (
        collect_as_dict(
            hop_distances(make_df(spark, [("c0",)], "node string"), edges_df)
        )
        == expected
    )


def test_hop_distances_on_long_chain_with_many_materializations(spark):
    edges_df = spark.range(70).selectExpr("id AS source", "id + 1 AS target")
    distances_df = hop_distances(spark.range(1).selectExpr("id AS node"), edges_df)
    assert collect_as_dict(distances_df) == {node: node for node in range(71)}


def test_connected_components_on_long_chain_star_and_pair(spark, small_pieces):
    chain_nodes = [f"c{i}" for i in range(120)]
    random.Random(1).shuffle(chain_nodes)
    star_edges = [(f"s{i}", "hub") for i in range(60)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges[:5],
        ("", "p"),
        ("self", "self"),
        ("half", None),
    ]
    members = defaultdict(set)
    for node, component in collect_as_dict(
        connected_components(make_df(spark, edges, LINK_SCHEMA))
    ).items():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {"", "p"},
        {"hub", *(leaf for leaf, _ in star_edges)},
        set(chain_nodes),
    ]
    assert all(component in nodes for component, nodes in members.items())
