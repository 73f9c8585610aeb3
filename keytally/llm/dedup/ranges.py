"""Join deduplication decisions, such as ranges to remove, back to their documents.

A document is keyed by its id and a hash of its text. Rows with the same id but different texts are
distinct documents, and rows that match on both are duplicates of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.support.rows import pack_row, id_order
from keytally.scratch import materialize

# Composite key used to identify and sort documents.
DOCUMENT_KEY_COLUMNS = ("id_order", "text_hash")


def document_key() -> list[Column]:
    """Return the expressions that derive ``DOCUMENT_KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    return [id_order(), F.xxhash64("text").alias("text_hash")]


def join_decisions(rows: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Materialize ``decisions`` (at most one narrow row per document key) and join it to the full rows.

    Decisions grow with the corpus, so they are never broadcast. A shuffle hash join builds a hash table
    from each partition of decisions and streams the texts, which a sort-merge join would have to sort.
    """
    return rows.join(
        materialize(decisions).hint("shuffle_hash"), list(DOCUMENT_KEY_COLUMNS), how
    )


def with_removed_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each document packed as ``row``, with its half-open ``ranges`` merged and sorted in ``removed``.

    The ranges are materialized eagerly.
    """
    range_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_range_start = F.when(
        F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")
    )
    merged = (
        ranges.select(*DOCUMENT_KEY_COLUMNS, "start", "end")
        .distinct()
        .withColumn("opens", new_range_start)
        .withColumn("start", F.max("opens").over(range_window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )
    joined = join_decisions(
        docs.select(pack_row(docs), *document_key()), merged, "left"
    )
    return joined.select("row", F.coalesce("removed", F.array()).alias("removed"))


def complement_ranges(removed_ranges: Column, size: Column) -> Column:
    """Return the non-empty ranges of ``[0, size)`` not covered by ``removed_ranges``."""
    starts = F.array_prepend(removed_ranges["end"], 0)
    ends = F.array_append(removed_ranges["start"], size)
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])
