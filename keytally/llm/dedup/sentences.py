"""Deduplicate passages across a corpus by hashing sliding windows of sentences."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.dedup.ranges import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    complement_ranges,
    with_removed_ranges,
)
from keytally.llm.support.arrays import limit_arrow_batches, lengths_to_offsets
from keytally.llm.support.rows import let, text_or_empty, unpack_row

# Matches terminal punctuation before whitespace, a full-width terminator or a newline, plus trailing whitespace.
_SENTENCE_END = re.compile(r"""(?:[.!?]["')\]]*+(?=\s)|。|！|？|\n)\s*""".encode())
_SPANS_SCHEMA = "array<struct<span_hash bigint, start int, end int>>"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a repeated span of sentences is treated as a duplicate rather than coincidence.

    A span qualifies with at least ``sentences`` sentences and ``min_bytes`` bytes; by default any three
    consecutive sentences do. A span of at least ``long_bytes`` bytes qualifies regardless of sentence
    count. Only complete sentences are compared, so a repeated passage of any length is retained if its
    complete sentences do not form a qualifying span.
    """

    sentences: int = 3
    min_bytes: int = 1
    long_bytes: int = 120

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_bytes, self.long_bytes) < 1:
            raise ValueError("the limits of a span must be at least 1")

    def spans(self, sentence_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and stop indices of the shortest qualifying spans that start or end at each sentence."""
        offsets = lengths_to_offsets(sentence_lengths).astype(np.int64)
        starts = np.arange(len(sentence_lengths) + 1)
        default_stops = np.maximum(
            starts + self.sentences, np.searchsorted(offsets, offsets + self.min_bytes)
        )
        stops = np.minimum(
            default_stops, np.searchsorted(offsets, offsets + self.long_bytes)
        )
        # A span is the shortest one ending at its last sentence if it would not qualify without its first.
        span_counts = np.where(
            stops[:-1] <= len(sentence_lengths), np.maximum(np.diff(stops), 1), 0
        )
        stop_increments = np.arange(span_counts.sum()) - np.repeat(
            lengths_to_offsets(span_counts)[:-1], span_counts
        )
        return (
            np.repeat(starts[:-1], span_counts),
            np.repeat(stops[:-1], span_counts) + stop_increments,
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return every row of ``docs`` with duplicate sentence spans removed from ``text``.

    A span is a run of consecutive sentences that satisfies ``rule``. Its first occurrence is determined
    by ``doc_id``, then offset; later occurrences are removed, even within the same document. Spans are
    compared by a 64-bit hash that ignores whitespace between sentences. A sentence is removed with its
    trailing whitespace. ``removed`` lists the deleted text as half-open ranges of UTF-8 byte offsets.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Long texts are not
    truncated. A null ``doc_id`` sorts last, and ties are broken by a hash of the text. Rows with the same
    id and text are treated as one document and get the same result. Other columns pass through, except an
    existing ``removed`` column. Empty input produces empty output. ``docs`` is read three times.
    """
    limit_arrow_batches(docs.sparkSession)
    hash_spans_udf = F.arrow_udf(lambda texts: _hash_spans(texts, rule), _SPANS_SCHEMA)
    spans = docs.select(*document_key(), hash_spans_udf(text_or_empty()).alias("spans"))
    # Use inline_outer so the optimizer does not evaluate the UDF a second time to filter out empty arrays.
    spans = spans.select(*DOCUMENT_KEY_COLUMNS, F.inline_outer("spans")).filter(
        "span_hash IS NOT NULL"
    )
    sort_key = F.struct(*DOCUMENT_KEY_COLUMNS, "start")
    span_stats = spans.groupBy("span_hash").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    # A derived join key forces a plain shuffle on both sides of the join, so Spark can split skewed partitions.
    join_key = F.bitwise_not("span_hash").alias("key")
    first_occurrences = span_stats.filter("copies > 1").select(join_key, "first")
    duplicates = (
        spans.select(join_key, *DOCUMENT_KEY_COLUMNS, "start", "end")
        .join(first_occurrences, "key")
        .filter(sort_key > F.col("first"))
    )
    removed_ranges = F.col("removed")
    return unpack_row(
        with_removed_ranges(docs, duplicates),
        text=_remove_byte_ranges(F.col("row.text"), removed_ranges),
        removed=removed_ranges,
    )


def sentence_bounds(text: bytes) -> list[int]:
    """Return the start offset of each sentence in a UTF-8 text, followed by the text's length."""
    content_start = len(text) - len(text.lstrip())
    bounds = [
        0,
        *[match.end() for match in _SENTENCE_END.finditer(text, content_start)],
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _hash_spans(texts: pa.Array, rule: SpanRule) -> pa.ListArray:
    spans_per_text = [
        _extract_spans(text, rule) for text in texts.cast(pa.binary()).to_pylist()
    ]
    columns = [np.concatenate(parts) for parts in zip(*spans_per_text)]
    span_counts = np.array([len(hashes) for hashes, _, _ in spans_per_text])
    spans = pa.StructArray.from_arrays(columns, ["span_hash", "start", "end"])
    return pa.ListArray.from_arrays(lengths_to_offsets(span_counts), spans)


def _extract_spans(
    text: bytes, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bounds = sentence_bounds(text)
    sentences = [text[start:end].strip() for start, end in pairwise(bounds)]
    starts, stops = rule.spans(
        np.fromiter(map(len, sentences), np.int32, len(sentences))
    )
    sentence_digests = b"".join(map(xxhash.xxh3_64_digest, sentences))
    digest_slices = [
        sentence_digests[start:stop]
        for start, stop in zip((starts * 8).tolist(), (stops * 8).tolist())
    ]
    offsets = np.array(bounds, np.int32)
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, digest_slices)), np.int64),
        offsets[starts],
        offsets[stops],
    )


def _remove_byte_ranges(text: Column, removed_ranges: Column) -> Column:
    def join_retained_ranges(text_bytes: Column) -> Column:
        def decode_range(gap: Column) -> Column:
            return F.substring(
                text_bytes, gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string")

        return F.array_join(
            F.transform(
                complement_ranges(removed_ranges, F.length(text_bytes)), decode_range
            ),
            "",
        )

    return F.when(F.size(removed_ranges) == 0, text).otherwise(
        let(text.cast("binary"), join_retained_ranges)
    )
