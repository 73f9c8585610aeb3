"""Fixed-size sketches of distinct counts and frequencies that can be stored and merged."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT_ITEMS_SCHEMA = (
    "total bigint, counters array<struct<estimate: bigint, item: string>>"
)


def distinct_sketch(col_name: str, precision: int = 13) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch with ``2 ** precision`` registers."""
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), precision
    )


def update_frequent_items(
    summary: DataFrame, items: DataFrame, capacity: int
) -> DataFrame:
    """Merge the non-null ``item`` column into a Misra-Gries summary of at most ``capacity`` counters.

    The summary is a single row, or empty initially. Estimates never overcount, and undercount by at
    most ``total / (capacity + 1)`` regardless of batching (Agarwal et al., "Mergeable
    Summaries", 2012). An item without a counter has an estimate of 0.
    """
    # Track the total as the count of a null item, so one pass yields both the item counts and the total.
    new_counts = (
        items.groupBy("item")
        .count()
        .selectExpr("explode(array(item, NULL)) AS item", "count AS estimate")
    )
    stored_counts = summary.select(F.inline("counters")).unionByName(
        summary.select(F.col("total").alias("estimate")), allowMissingColumns=True
    )
    merged = (
        new_counts.unionByName(stored_counts)
        .groupBy("item")
        .agg(F.sum("estimate").alias("estimate"))
    )
    is_total = F.col("item").isNull()
    top_counts = merged.orderBy(is_total.desc(), F.desc("estimate"), "item").limit(
        capacity + 2
    )
    ranked = top_counts.agg(
        F.coalesce(F.max(F.when(is_total, F.col("estimate"))), F.lit(0)).alias("total"),
        F.sort_array(
            F.collect_list(F.when(~is_total, F.struct("estimate", "item"))), asc=False
        ).alias("ranked"),
    )
    cutoff = F.coalesce(F.get("ranked", capacity)["estimate"], F.lit(0))
    decremented = F.transform(
        "ranked",
        lambda counter: counter.withField("estimate", counter["estimate"] - cutoff),
    )
    return ranked.select(
        "total",
        F.filter(decremented, lambda counter: counter["estimate"] > 0).alias(
            "counters"
        ),
    )


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) of at most ``depth * width`` cells.

    Estimates never undercount. With probability ``1 - exp(-depth)``, an estimate overcounts by at most
    ``e / width`` of the total count.
    """

    width: int = 32_768
    depth: int = 5

    SCHEMA = "sketch_row int, cell int, occurrences bigint"

    def build(self, counts: DataFrame, item_col: str) -> DataFrame:
        """Build a sketch from ``item_col`` and ``count``. Sketches can be merged by summing matching cells."""
        cells = counts.select("count", self._cells(item_col))
        return cells.groupBy("sketch_row", "cell").agg(
            F.sum("count").alias("occurrences")
        )

    def estimate(self, sketch: DataFrame, df: DataFrame, item_col: str) -> DataFrame:
        """Return the frequency ``estimate`` for each distinct value of ``item_col``."""
        probes = df.select(item_col).distinct().select(item_col, self._cells(item_col))
        # Safe to broadcast: the sketch has at most depth * width rows regardless of input size.
        joined = probes.join(F.broadcast(sketch), ["sketch_row", "cell"], "left")
        return joined.groupBy(item_col).agg(
            F.min(F.coalesce("occurrences", F.lit(0))).alias("estimate")
        )

    def total(self, sketch: DataFrame) -> Column:
        """Return the exact number of occurrences in the sketch."""
        return sketch.filter("sketch_row = 0").agg(F.sum("occurrences")).scalar()

    def _cells(self, item_col: str) -> Column:
        cells = [
            F.pmod(F.xxhash64(F.lit(row), item_col), self.width).cast("int")
            for row in range(self.depth)
        ]
        return F.posexplode(F.array(*cells)).alias("sketch_row", "cell")
