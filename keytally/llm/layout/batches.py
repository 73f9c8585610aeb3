"""Packs documents into padded batches, using length buckets that minimise padding."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.support.balance import build_key_order
from keytally.llm.support.rows import pack_row, id_order, row_no, unpack_row
from keytally.operators.ordered import row_number
from keytally.scratch import materialize


def pack_batches(
    docs: DataFrame,
    token_count: Column,
    max_length: int = 4096,
    num_buckets: int = 16,
    max_batch_tokens: int = 65_536,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per sequence, with its document's ``keep`` columns and its batch assignment.

    Documents whose ``token_count`` exceeds ``max_length`` are split into several sequences, each with an
    index ``part``, an offset ``token_start`` and a length ``n_tokens``. Up to ``num_buckets`` buckets are
    chosen from the length histogram (at most ``max_length`` rows) to minimise padding. Each sequence is
    padded to the ``padded_length`` of its ``bucket``. Within a bucket, sequences are ordered pseudo-randomly
    by ``seed`` and ``doc_id`` and packed into batches of up to ``max_batch_tokens``, including padding; only
    the last batch may be partial. ``batch_id`` is contiguous from 0, as is ``batch_slot`` within each batch.

    A document whose ``token_count`` is null or below 1 produces one row with zero tokens and a null bucket
    and batch. Long documents are never truncated. Rows with null or duplicate ids, including duplicate rows,
    get separate slots in input order. Output columns overwrite input columns of the same name. Empty input
    produces an empty result.
    """
    if num_buckets < 1 or not 1 <= max_length <= max_batch_tokens:
        raise ValueError(
            "buckets must be at least 1, and max_length from 1 to batch_tokens"
        )
    total_tokens = F.greatest(token_count.cast("bigint"), F.lit(0)).alias("total")
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    parts = docs.select(pack_row(docs, keep), id_order(), total_tokens).select(
        "*", F.posexplode(starts).alias("part", "start")
    )
    length = F.least(F.col("total") - F.col("start"), F.lit(max_length)).alias("length")
    random_sort_key = F.xxhash64(F.lit(seed), "id_order", "part").alias("draw")
    sequences = materialize(
        parts.select("row", "part", "start", length, random_sort_key, row_no())
    )

    histogram = dict(sequences.filter("length > 0").groupBy("length").count().collect())
    boundaries = optimal_bucket_boundaries(histogram, num_buckets) or [max_length]
    batch_sizes = [max_batch_tokens // boundary for boundary in boundaries]
    bucket_counts = [0] * len(boundaries)
    for seq_length, count in histogram.items():
        bucket_counts[bisect_left(boundaries, seq_length)] += count
    batch_id_offsets = list(
        accumulate(
            (
                -(-count // batch_size)
                for count, batch_size in zip(bucket_counts, batch_sizes)
            ),
            initial=0,
        )
    )

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("length"))
    )
    bucketed = sequences.withColumn("bucket", F.when(F.col("length") > 0, bucket))
    numbered = build_key_order(bucketed, ["bucket"], ["draw", "row_no"]).annotate(
        bucketed, number=row_number()
    )
    bucket_lookups = {
        "padded_length": boundaries,
        "batch_rows": batch_sizes,
        "first_batch": batch_id_offsets,
    }
    return unpack_row(
        numbered.withColumns(
            {
                name: F.get(F.lit(values), "bucket")
                for name, values in bucket_lookups.items()
            }
        ),
        part=F.col("part"),
        token_start=F.col("start"),
        n_tokens=F.col("length"),
        bucket=F.col("bucket"),
        padded_length=F.col("padded_length"),
        batch_id=F.expr("first_batch + (number - 1) DIV batch_rows"),
        batch_slot=F.expr("CAST((number - 1) % batch_rows AS int)"),
    )


def optimal_bucket_boundaries(
    histogram: Mapping[int, int], num_buckets: int
) -> list[int]:
    """Return up to ``num_buckets`` padded lengths that minimise padding for a sequence length histogram.

    Uses dynamic programming, adding one bucket per iteration. ``cost[n]`` is the minimum token count,
    including padding, for the ``n`` shortest lengths with the current number of buckets.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cumulative_counts = np.cumsum(
        [0, *[histogram[length] for length in lengths[1:]]], dtype=np.int64
    )
    cost = lengths * cumulative_counts
    backpointers = [np.zeros(len(lengths), np.int64)]
    for _ in range(min(num_buckets, len(histogram)) - 1):
        cost, starts = _add_bucket(cost, lengths, cumulative_counts)
        backpointers.append(starts)
    boundaries, end = [], len(histogram)
    while end:
        boundaries.append(int(lengths[end]))
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    cost: np.ndarray, lengths: np.ndarray, cumulative_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum costs with one more bucket, and the last bucket's start index for each.

    Uses divide and conquer: the optimal start is non-decreasing in the end index, so solving the
    midpoint narrows the search range for both halves.
    """
    new_cost = cost.copy()
    starts = np.zeros(len(cost), np.int64)
    stack = [(1, len(cost) - 1, 0, len(cost) - 2)]
    while stack:
        low, high, min_start, max_start = stack.pop()
        if low <= high:
            end = (low + high) // 2
            candidates = slice(min_start, min(max_start, end - 1) + 1)
            candidate_costs = cost[candidates] + lengths[end] * (
                cumulative_counts[end] - cumulative_counts[candidates]
            )
            best_start = min_start + int(candidate_costs.argmin())
            new_cost[end], starts[end] = candidate_costs.min(), best_start
            stack += [
                (low, end - 1, min_start, best_start),
                (end + 1, high, best_start, max_start),
            ]
    return new_cost, starts
