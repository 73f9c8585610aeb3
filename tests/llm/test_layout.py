"""Tests that shards are balanced and that batch packing is optimal and complete."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keytally.llm.layout.batches import optimal_bucket_boundaries, pack_batches
from keytally.llm.layout.shards import assign_shards, bin_pack_vectors, write_shards
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    sort_nulls_last,
    documents,
    edge_case_rows,
)


def padded_total(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def test_bin_packing_matches_item_demand_to_remaining_capacity():
    capacity = np.array([[1.0, 1.0, 0.1], [1.0, 0.1, 1.0], [0.05, 9.0, 9.0]])
    bins, remaining = bin_pack_vectors(
        np.array([[0.1, 0.0, 0.5], [0.1, 0.5, 0.0]]), capacity
    )
    assert bins.tolist() == [1, 0] and np.allclose(
        remaining[:2], [[0.9, 0.5, 0.1], [0.9, 0.1, 0.5]]
    )


def test_shards_balance_bytes_tokens_and_rows_and_colocate_duplicates(spark):
    rng = random.Random(1)
    words = ["x" * size + " " for size in (1, 5, 30)]
    texts = [
        f"{i} " + rng.choice(words) * int(rng.lognormvariate(3, 1)) for i in range(4000)
    ]
    rows = list(enumerate(texts + texts[:200] + texts[:1] * 90))
    sharded_df = assign_shards(documents(spark, rows), shards=8)

    loads = np.zeros((8, 3))
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for doc_id, text, size, shard, slot in collect_sorted_rows(
        sharded_df, "doc_id", "text", "size", "shard", "slot"
    ):
        assert (doc_id, text) == rows[doc_id]
        loads[shard] += size, len(text.split()), 1
        shards_by_text[text].add(shard)
        slots_by_shard[shard].append(slot)
    assert (
        np.abs(loads / loads.mean(axis=0) - 1).max(axis=0) < [0.01, 0.05, 0.1]
    ).all()
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    ) and loads[:, 2].sum() == len(rows)


def test_splits_duplicate_group_larger_than_a_shard(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(2000)] + [
        (7, "hot copy")
    ] * 1000
    sizes = collect_sorted_rows(
        assign_shards(documents(spark, rows), shards=10).groupBy("shard").sum("size"),
        "sum(size)",
    )
    assert len(sizes) == 10 and sizes[-1][0] < 1.03 * sizes[0][0]


def test_writes_all_edge_case_rows_with_unique_slots(spark, tmp_path):
    rows = edge_case_rows()
    sharded_df = assign_shards(
        documents(spark, rows).selectExpr("*", "'old' AS slot"),
        40,
        tokens=F.length("text"),
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [(*row, len((row[1] or "").encode()) + 16) for row in rows]
    assert collect_sorted_rows(written_df, "doc_id", "text", "size") == sort_nulls_last(
        expected
    )
    assert len(set(collect_sorted_rows(written_df, "shard", "slot"))) == len(rows)
    assert_extra_columns_preserved(written_df)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    boundaries, (*shorter_lengths, max_length) = optimal_bucket_boundaries(
        histogram, buckets
    ), sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    assert len(boundaries) <= buckets
    assert padded_total(histogram, boundaries) == min(
        padded_total(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_batches_include_all_tokens_within_token_budget(spark):
    rng = random.Random(2)
    sizes = [
        *[int(rng.lognormvariate(3, 1)) + 1 for _ in range(900)],
        *[7] * 600,
        64,
        65,
        128,
        5000,
    ]
    rows = [*enumerate(sizes), (0, sizes[0]), (None, 3), (-1, 0), (-2, None)]
    docs_df = make_df(spark, rows, "doc_id bigint, length int").selectExpr(
        "*", "'own' AS draw", "'old' AS bucket"
    )
    packed = pack_batches(
        docs_df, F.col("length"), 64, 4, 256, keep=["doc_id", "draw", "bucket"]
    ).collect()

    chunks = [
        (doc_id, start, min(64, (size or 0) - start))
        for doc_id, size in rows
        for start in range(0, size or 1, 64)
    ]
    assert Counter(
        (row.doc_id, row.token_start, row.n_tokens) for row in packed
    ) == Counter(chunks)
    assert {row.doc_id for row in packed if row.batch_id is None} == {-1, -2}
    assert {row.draw for row in packed} == {"own"}

    boundaries = optimal_bucket_boundaries(
        Counter(size for *_, size in chunks if size), 4
    )
    batches = defaultdict(list)
    for row in packed:
        if row.n_tokens:
            assert (
                row.padded_length
                == boundaries[row.bucket]
                == min(bound for bound in boundaries if bound >= row.n_tokens)
            )
            batches[row.batch_id, row.padded_length].append(row.batch_slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    free_slots = [
        (length, 256 // length - len(slots)) for (_, length), slots in batches.items()
    ]
    assert (
        min(count for _, count in free_slots) == 0
        and max(Counter(length for length, count in free_slots if count).values()) == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    assert pack_batches(documents(spark, []), F.length("text")).collect() == []
