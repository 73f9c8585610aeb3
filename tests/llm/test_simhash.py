"""Test Golay keys, SimHash fingerprints and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from keytally.llm.dedup import golay
from keytally.llm.dedup.groups import (
    build_bucket_blocks,
    self_join_blocks,
    local_connected_components,
)
from keytally.llm.dedup.simhash import link_similar_fingerprints, group_by_simhash
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    sort_nulls_last,
    documents,
    min_component_ids,
    edge_case_rows,
    random_prose,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def test_golay_decode_distributes_words_evenly_across_codewords():
    assert set(np.bincount(golay.decode(np.arange(2**23, dtype=np.int32)))) == {2**11}


def test_words_one_bit_apart_share_a_nearby_codeword_index():
    words = np.random.default_rng(0).integers(0, 2**23, 300, dtype=np.int32)
    original_indices = golay.nearby_codeword_indices(words).to_pylist()
    assert {len(indices) for indices in original_indices} == {1, 6}
    for bit in range(23):
        flipped_indices = golay.nearby_codeword_indices(words ^ (1 << bit)).to_pylist()
        assert all(
            set(original) & set(flipped)
            for original, flipped in zip(original_indices, flipped_indices)
        )


def test_block_self_join_bounds_tile_size_and_covers_each_pair_once(spark):
    members_df = make_df(
        spark,
        [(0, member) for member in range(60)] + [(1, 0), (1, 1), (2, 5)],
        "bucket int, member int",
    )
    pair_counts = Counter()
    for tile, left, right in self_join_blocks(
        build_bucket_blocks(members_df, block_rows=8)
    ).collect():
        assert len(left) + len(right or []) < 30
        pairs = [(a, b) for a in left for b in right or left if right or a < b]
        pair_counts.update((tile.bucket, *sorted(pair)) for pair in pairs)
    assert pair_counts == Counter(
        [(1, 0, 1), *[(0, a, b) for b in range(60) for a in range(b)]]
    )


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_fingerprint_linking_has_no_false_negatives_or_positives(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_bits(number: int, n_bits: int) -> int:
        return number ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    bases = [rng.getrandbits(64) for _ in range(400)]
    cluster = [flip_bits(bases[0], rng.randint(1, 4)) for _ in range(150)]
    fingerprints = list(
        {
            *bases,
            *cluster,
            *[
                flip_bits(base, max_distance + rng.choice([0, 0, 0, 1]))
                for base in bases
            ],
        }
    )
    nodes = [signed(fingerprint) for fingerprint in fingerprints]
    edges_df = link_similar_fingerprints(
        make_df(spark, [(node,) for node in nodes], "node bigint"),
        max_distance,
        block_rows=16,
    )

    roots = dict(
        zip(
            *local_connected_components(
                *[column.to_numpy() for column in edges_df.toArrow().columns]
            )
        )
    )
    expected = min_component_ids(
        nodes,
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance,
    )
    assert [roots.get(node, node) for node in nodes] == expected


def test_groups_match_brute_force_and_keep_one_row_per_group(spark):
    rng = random.Random(4)
    originals = [random_prose(rng, 300) for _ in range(12)]
    near_duplicates = [
        f"{text} {'more ' * n_extra}" for text in originals for n_extra in (1, 2, 3)
    ]
    rows = [
        *enumerate(
            [*near_duplicates, *originals, *[originals[0].replace("k", "K")] * 250]
        ),
        *edge_case_rows(),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]

    def is_linked(i: int, j: int) -> bool:
        return (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3

    components = min_component_ids(ids, is_linked)
    assert len(set(components)) < len(set(fingerprints))

    result = group_by_simhash(documents(spark, rows).selectExpr("*", "0 AS kept"))
    actual = collect_sorted_rows(
        result, "doc_id", "fingerprint", "component_id", "kept"
    )
    assert [row[:3] for row in actual] == sort_nulls_last(
        zip(ids, map(signed, fingerprints), components)
    )
    root_indices = set(min_component_ids(list(range(len(rows))), is_linked))
    assert Counter(doc_id for doc_id, *_, kept in actual if kept) == Counter(
        components[i] for i in root_indices
    )
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []
