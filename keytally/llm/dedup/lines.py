"""Deduplicate runs of consecutive lines using a suffix array. No Python code runs on executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.dedup.ranges import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    complement_ranges,
    with_removed_ranges,
)
from keytally.llm.dedup.suffix_array import build_suffix_array
from keytally.llm.support.balance import build_key_order, salted_join
from keytally.llm.support.rows import let, unpack_row
from keytally.operators.ordered import lead, running_scan, running_max
from keytally.scratch import materialize, release


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Return every row of ``docs`` with duplicate runs of lines removed from ``text``.

    A run qualifies if it has at least ``min_lines`` lines and ``min_chars`` characters; by default every
    run does. At each later occurrence of a qualifying run, the longest common prefix with the first
    occurrence is removed. Occurrences are ordered by ``doc_id``, then line number. ``removed`` lists the
    deleted lines as half-open ranges of zero-based line numbers.

    Lines are split on ``\\n`` and compared by a 63-bit hash. Blank lines neither break nor extend a run,
    and are removed only when inside one. Runs may overlap themselves, but never span documents.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Long texts are not
    truncated; each doubling of the longest repeat costs one more pass. A null ``doc_id`` sorts last, and
    ties are broken by a hash of the text. Rows with the same id and text are treated as one document and
    get the same result. Other columns pass through, except an existing ``removed`` column. Empty input
    produces empty output.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be at least 1")
    lines = _build_line_sequences(docs, min_lines, min_chars)
    suffixes = build_suffix_array(lines.drop(*DOCUMENT_KEY_COLUMNS))
    interval_members = _lcp_interval_members(suffixes)
    range_ends = lines.select(
        *DOCUMENT_KEY_COLUMNS,
        F.col("place").alias("last_place"),
        (F.col("line_no") + 1).alias("end"),
    )
    with_ranges = with_removed_ranges(
        docs, _find_maximal_repeats(interval_members).join(range_ends, "last_place")
    )
    release(lines, suffixes, interval_members)
    return unpack_row(
        with_ranges,
        text=_remove_line_ranges(F.col("row.text"), F.col("removed")),
        removed=F.col("removed"),
    )


def _build_line_sequences(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Build sequences of line hashes, split at unique lines since those cannot be part of a repeat.

    ``need`` is the line count of the shortest qualifying run starting at each position, or null if none exists.
    """

    def to_line_struct(line: Column, line_no: Column) -> Column:
        line_hash = F.shiftrightunsigned(F.xxhash64(line), 1)
        line_struct = F.struct(
            line_hash.alias("symbol"),
            line_no.alias("line_no"),
            F.length(line).alias("chars"),
        )
        return F.when(line.rlike(r"\S"), line_struct)

    non_blank = F.array_compact(F.transform(F.split("text", "\n"), to_line_struct))
    exploded = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY_COLUMNS, F.posexplode(non_blank).alias("index", "line")
    )
    lines = materialize(exploded.select(*DOCUMENT_KEY_COLUMNS, "index", "line.*"))
    duplicate_hashes = materialize(
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    with_positions = (
        salted_join(lines, duplicate_hashes, "symbol")
        .distinct()
        .repartitionByRange(*DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS, "index")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("sequence", F.col("place") - F.col("index"))
    )
    sequence_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "sequence")
    suffix_window = sequence_window.orderBy(F.desc("place"))
    with_lengths = with_positions.withColumns(
        {
            "length": F.count("*").over(suffix_window),
            "chars_left": F.sum("chars").over(suffix_window),
        }
    )
    lines_for_min_chars = F.count("*").over(
        sequence_window.orderBy("chars_left").rangeBetween(1 - min_chars, 0)
    )
    is_long_enough = (F.col("chars_left") >= min_chars) & (F.col("length") >= min_lines)
    min_run_length = F.when(
        is_long_enough, F.greatest(lines_for_min_chars, F.lit(min_lines))
    )
    result = materialize(
        with_lengths.select(
            *DOCUMENT_KEY_COLUMNS,
            "line_no",
            "place",
            "symbol",
            "length",
            min_run_length.alias("need"),
        )
    )
    release(lines, duplicate_hashes)
    return result


def _lcp_interval_members(suffixes: DataFrame) -> DataFrame:
    """Return the members of each LCP interval, excluding the first occurrence.

    An interval is a maximal range of the suffix array whose suffixes start with the same qualifying run.
    ``step`` is a member's LCP with the adjacent suffix in the direction of the first occurrence.
    """
    eligible = suffixes.filter("need IS NOT NULL")
    is_interval_start = F.col("lcp") < F.col("need")
    with_intervals = build_key_order(eligible, ["symbol"], ["rank"]).annotate(
        eligible,
        interval=running_max(F.when(is_interval_start, F.col("rank"))),
        next_lcp=lead("lcp"),
    )
    interval_members = materialize(
        with_intervals.filter(~is_interval_start | (F.col("next_lcp") >= F.col("need")))
    )
    first_occurrences = interval_members.groupBy("interval").agg(
        F.min_by("rank", "place").alias("first_rank")
    )
    is_after = F.col("rank") > F.col("first_rank")
    duplicates = salted_join(interval_members, first_occurrences, "interval").filter(
        "rank <> first_rank"
    )
    result = materialize(
        duplicates.select(
            "interval",
            "place",
            "line_no",
            is_after.alias("is_after"),
            F.abs(F.col("rank") - F.col("first_rank")).alias("distance"),
            F.when(is_after, F.col("lcp")).otherwise(F.col("next_lcp")).alias("step"),
        )
    )
    release(interval_members)
    return result


def _find_maximal_repeats(interval_members: DataFrame) -> DataFrame:
    """Find duplicate runs. A member's match length with the first occurrence is the minimum LCP between them."""
    distance_order = build_key_order(
        interval_members, ["interval", "is_after"], ["distance"]
    )
    with_match_lengths = distance_order.annotate(
        interval_members, shared=running_scan("step", F.min, F.least)
    )
    last_position = (F.col("place") + F.col("shared") - 1).alias("last_place")
    return with_match_lengths.groupBy(last_position).agg(
        F.min("line_no").alias("start")
    )


def _remove_line_ranges(text: Column, removed_ranges: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.transform(
            complement_ranges(removed_ranges, F.size(lines)),
            lambda gap: F.sequence(gap["start"], gap["end"] - 1),
        )
        return F.array_join(
            F.transform(F.flatten(retained_indices), lambda line_no: lines[line_no]),
            "\n",
        )

    return F.when(F.size(removed_ranges) == 0, text).otherwise(
        let(F.split(text, "\n"), join_retained_lines)
    )
