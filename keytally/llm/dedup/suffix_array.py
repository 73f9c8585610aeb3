"""Build suffix and LCP arrays over many sequences by distributed prefix doubling, using only the DataFrame API."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keytally.llm.support.balance import build_key_order
from keytally.operators.ordered import lag
from keytally.scratch import materialize, release

# Marks the end of a sequence. Sorts before all symbols and prefix ranks.
_END_SENTINEL = -1


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of all sequences and compute the longest common prefix (LCP) of adjacent suffixes.

    ``symbols`` is a materialized table with one row per position: a non-negative ``symbol``, a unique
    ``place`` that increases by 1 along a sequence, and the ``length`` of the suffix that starts there.

    Returns a materialized table of the same rows with two more columns. ``rank`` is unique and increases
    in suffix order, but is not consecutive. ``lcp`` is the length of the longest common prefix with the
    preceding suffix in rank order.
    """
    levels = _rank_prefixes(
        symbols.withColumn("before", F.lag("symbol").over(_sequence_window()))
    )
    resolved = reduce(
        DataFrame.unionByName, [level.filter("NOT is_open") for level in levels]
    )
    sorted_suffixes = resolved.drop("is_open", "follower").orderBy("names", "place")
    ranked = materialize(
        sorted_suffixes.withColumn("rank", F.monotonically_increasing_id())
    )
    release(*levels)

    with_bounds = materialize(_with_lcp_bounds(ranked))
    result = materialize(
        _with_lcp(with_bounds, symbols).select(*symbols.columns, "rank", "lcp")
    )
    release(ranked, with_bounds)
    return result


def _rank_prefixes(symbols: DataFrame) -> list[DataFrame]:
    """Return one table per doubling round, where ``names[k]`` ranks a suffix by its first ``2 ** k`` symbols.

    A sequence is excluded from later rounds once each of its suffixes is unique or ranked over its full length.
    """
    ranked = symbols.withColumns({"names": F.array("symbol"), "is_shared": F.lit(True)})
    levels, prefix_length = [], 1
    while True:
        full_window = _sequence_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_columns = {
            "is_open": F.max(
                F.col("is_shared") & (F.col("length") > prefix_length)
            ).over(full_window),
            "follower": F.lead(_last_prefix_rank(), prefix_length, _END_SENTINEL).over(
                _sequence_window()
            ),
        }
        levels.append(materialize(ranked.withColumns(window_columns).drop("is_shared")))
        pairs = levels[-1].filter("is_open").withColumn("name", _last_prefix_rank())
        if pairs.isEmpty():
            return levels
        # Sort only distinct pairs. Both sides of the join are plain shuffles, so Spark can split skewed partitions.
        distinct_pairs = pairs.groupBy("name", "follower").agg(
            (F.count("*") > 1).alias("is_shared")
        )
        pair_ranks = distinct_pairs.orderBy("name", "follower").withColumn(
            "doubled", F.monotonically_increasing_id()
        )
        ranked = pairs.join(pair_ranks, ["name", "follower"])
        ranked = ranked.withColumn(
            "names", F.array_append("names", F.col("doubled"))
        ).drop("name", "doubled")
        prefix_length *= 2


def _with_lcp_bounds(ranked: DataFrame) -> DataFrame:
    """Bound each suffix's LCP using the prefix ranks it shares with the suffix at position ``neighbour``.

    If both suffixes are preceded by the same symbol, the LCP is reducible: it equals the previous
    position's LCP minus 1. These rows get bounds of 0.
    """
    with_suffix_struct = ranked.withColumn(
        "other", F.struct("place", "length", "before", "names")
    )
    with_predecessor = build_key_order(ranked, ["symbol"], ["rank"]).annotate(
        with_suffix_struct, other=lag("other")
    )
    predecessor = F.col("other")
    matching_levels = F.size(
        F.filter(
            "names",
            lambda prefix_rank, level: prefix_rank
            == F.get(predecessor["names"], level),
        )
    )
    is_reducible = F.coalesce(F.col("before") == predecessor["before"], F.lit(False))

    def lcp_bound(level: Column) -> Column:
        limit = F.least(
            F.pow(F.lit(2), level).cast("bigint"),
            F.col("length"),
            predecessor["length"],
        )
        return F.when(predecessor.isNotNull() & ~is_reducible, limit).otherwise(0)

    bounds = {
        "neighbour": predecessor["place"],
        "at_least": lcp_bound(matching_levels - 1),
        "at_most": lcp_bound(matching_levels),
    }
    return with_predecessor.withColumns(bounds).drop("other", "names", "before")


def _with_lcp(with_bounds: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute exact LCP values by comparing the symbols between the lower and upper bounds.

    This takes O(n log n) comparisons for n positions, however repetitive the input is.
    """
    offsets = F.explode(F.sequence("at_least", F.col("at_most") - 1)).alias("offset")
    probes = with_bounds.filter("at_least < at_most").select(
        "place", "neighbour", offsets
    )
    for side in ("place", "neighbour"):
        symbol_lookup = symbols.select(
            F.col("place").alias("probe"), F.col("symbol").alias(f"at_{side}")
        )
        probes = probes.withColumn("probe", F.col(side) + F.col("offset")).join(
            symbol_lookup, "probe"
        )
    mismatches = (
        probes.filter("at_place <> at_neighbour")
        .groupBy("place")
        .agg(F.min("offset").alias("mismatch"))
    )
    # The common prefix's end position never decreases along a sequence, so a running max fills in reducible values.
    prefix_end = F.max(F.col("place") + F.coalesce("mismatch", "at_most")).over(
        _sequence_window()
    )
    return with_bounds.join(mismatches, "place", "left").withColumn(
        "lcp", prefix_end - F.col("place")
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy(F.col("place") + F.col("length")).orderBy("place")


def _last_prefix_rank() -> Column:
    return F.element_at("names", -1)
