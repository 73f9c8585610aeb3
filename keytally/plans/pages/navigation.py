"""Clickstream analysis of transitions between pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import micros, micros_between
from keytally.operators.aggregates import top_n_per_group
from keytally.operators.graphs import hop_distances, pagerank
from keytally.operators.joins import lookup_join
from keytally.operators.ordered import KeyOrder, lag
from keytally.operators.records import POSITION_COLUMNS, TIME_ORDER
from keytally.operators.skew import HotKeys
from keytally.plans.pages.records import views, with_user_id
from keytally.scratch import materialize
from keytally.sources.batches import BatchTable

# The row with a null ``from_page`` holds the most frequent targets overall.
NEXT_PAGE_MODEL_SCHEMA = "from_page string, targets array<string>"


def get_page_transitions(
    records: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return every view as ``to_page``, with ``from_page`` set if the view completes a transition.

    A transition is two consecutive views by one user, on different pages and at most ``max_gap`` apart.
    """
    user_order = KeyOrder.profile(with_user_id(records), ["user_id"], TIME_ORDER)
    lagged_df = user_order.annotate(
        views(records), last_page=lag("page"), last_time=lag("log_time")
    )
    is_transition = (
        F.col("user_id").isNotNull()
        & (F.col("last_page") != F.col("page"))
        & (micros_between("last_time", "log_time") <= micros(max_gap))
    )
    from_page = F.when(is_transition, F.col("last_page")).alias("from_page")
    return lagged_df.select(
        *POSITION_COLUMNS, "log_time", from_page, F.col("page").alias("to_page")
    )


def moves(records: DataFrame) -> DataFrame:
    """Return only the transitions, each with the log position and timestamp of its second view."""
    return get_page_transitions(records).filter("from_page IS NOT NULL")


def compute_page_ranks(records: DataFrame) -> DataFrame:
    """Compute each page's inbound and outbound transition counts and its transition-weighted PageRank."""
    counts_df = _count_transitions(records)
    endpoints_df = counts_df.selectExpr(
        "stack(2, target, if(source IS NULL, 0L, count), 0L, source, 0L, count) AS (page, moves_in, moves_out)"
    )
    pages_df = materialize(
        endpoints_df.filter("page IS NOT NULL")
        .groupBy("page")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    edges_df = counts_df.filter("source IS NOT NULL")
    outbound_totals_df = pages_df.selectExpr("page AS source", "moves_out")
    weighted_edges_df = lookup_join(
        edges_df, outbound_totals_df, HotKeys.find(edges_df, ["source"]), "inner"
    ).selectExpr("source", "target", "count / moves_out AS share")
    scores_df = pagerank(
        pages_df.selectExpr("page AS node", "moves_out = 0 AS is_sink"),
        weighted_edges_df,
    )
    return pages_df.join(scores_df.withColumnRenamed("node", "page"), "page")


def compute_click_depths(records: DataFrame, home_page: str = "/") -> DataFrame:
    """Compute each page's shortest-path distance from ``home_page``, or null if it is unreachable."""
    counts_df = _count_transitions(records)
    nodes_df = counts_df.select(F.col("target").alias("node")).distinct()
    depths_df = hop_distances(
        nodes_df.filter(F.col("node") == home_page),
        counts_df.filter("source IS NOT NULL"),
    )
    return nodes_df.join(depths_df, "node", "left").withColumnRenamed("node", "page")


def train_next_page_model(
    transitions_df: DataFrame, model_path: str, top_n: int = 3
) -> None:
    """Save the most frequent target pages per source page and overall."""
    counts_df = transitions_df.groupingSets(
        [("from_page", "to_page"), ("to_page",)], "from_page", "to_page"
    ).count()
    # Keep one extra candidate, since the source page is excluded from its own suggestions.
    top_targets_df = top_n_per_group(
        counts_df, ["from_page"], [F.desc("count"), "to_page"], top_n + 1
    )
    targets = F.sort_array(F.collect_list(F.struct("rank_no", "to_page")))["to_page"]
    model_df = top_targets_df.groupBy("from_page").agg(targets.alias("targets"))
    BatchTable(transitions_df.sparkSession, model_path, NEXT_PAGE_MODEL_SCHEMA).append(
        model_df
    )


def suggest_next_pages(
    transitions_df: DataFrame, model_path: str, top_n: int = 3
) -> DataFrame:
    """Add ``suggestions`` for each ``from_page``, padding short lists with the most frequent targets overall."""
    model_df = BatchTable(
        transitions_df.sparkSession, model_path, NEXT_PAGE_MODEL_SCHEMA
    ).read_last()
    fallback_targets = model_df.filter("from_page IS NULL").select("targets").scalar()
    joined_df = lookup_join(
        transitions_df, model_df, HotKeys.find(transitions_df, ["from_page"])
    )
    empty_array = F.array().cast("array<string>")
    candidates = F.array_union(
        F.coalesce("targets", empty_array), F.coalesce(fallback_targets, empty_array)
    )
    suggestions = F.slice(F.array_remove(candidates, F.col("from_page")), 1, top_n)
    return joined_df.select(*transitions_df.columns, suggestions.alias("suggestions"))


def _count_transitions(records: DataFrame) -> DataFrame:
    """Count views per ``source`` and ``target``; ``source`` is null for views without a transition."""
    return materialize(
        get_page_transitions(records)
        .groupBy(F.col("from_page").alias("source"), F.col("to_page").alias("target"))
        .count()
    )
