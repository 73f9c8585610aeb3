"""Tests binary-code similarity estimates and checks embedding grouping against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from keytally.llm.dedup.binary_codes import Quantizer, bucket_keys, sample_key_positions
from keytally.llm.dedup.embeddings import SearchConfig, group_by_embedding
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import sort_nulls_last, min_component_ids

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
def test_cosine_estimates_are_unbiased_and_within_bounds(cosine):
    rng = np.random.default_rng(0)
    quantizer = Quantizer.random(64, seed=1)
    vectors = normalize_rows(rng.standard_normal((2000, 64)))
    left_codes = quantizer.encode(vectors)
    right_codes = quantizer.encode(make_vectors_at_cosine(rng, vectors, cosine))
    assert np.diag(left_codes.estimate(right_codes)).mean() == pytest.approx(
        cosine, abs=0.007
    )
    assert np.diag(left_codes.may_reach(right_codes, cosine, 4.5)).all()
    assert np.triu(left_codes.may_reach(right_codes, 0.9, 4.5), 1).mean() < 1e-4


def test_lsh_tables_match_target_miss_rate():
    rng = np.random.default_rng(0)
    quantizer = Quantizer.random(64, seed=1)
    vectors = normalize_rows(rng.standard_normal((5000, 64)))
    positions = sample_key_positions(
        quantizer.sign_count, key_bits=16, cosine=0.9, miss_rate=0.02, seed=1
    )
    left_keys, right_keys = (
        bucket_keys(quantizer.encode(side).signs, positions)
        for side in (vectors, make_vectors_at_cosine(rng, vectors, 0.9))
    )
    assert 0.005 < 1 - (left_keys == right_keys).any(axis=1).mean() < 0.025


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.standard_normal((300, 48)))
    near_threshold = make_vectors_at_cosine(
        rng, base_vectors[:200], rng.uniform(0.88, 0.93, (200, 1))
    )
    second_hop = make_vectors_at_cosine(rng, near_threshold[:50], 0.91)
    dense_cluster = make_vectors_at_cosine(
        rng, base_vectors[[0] * 120], rng.uniform(0.93, 1, (120, 1))
    )
    matrix = np.vstack(
        [
            base_vectors,
            near_threshold * 7,
            second_hop,
            dense_cluster,
            base_vectors[[1] * 250],
        ]
    )
    is_linked = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9
    ids = rng.permutation(len(matrix)).tolist()
    components = min_component_ids(ids, lambda i, j: is_linked[i, j])

    vectors_df = make_df(spark, list(zip(ids, matrix.tolist())), SCHEMA)
    actual = collect_sorted_rows(
        group_by_embedding(
            vectors_df,
            search=SearchConfig(bucket_rows=32, block_rows=48),
            keep=["vec_id"],
        )
    )
    expected_kept = [vec_id == component for vec_id, component in zip(ids, components)]
    assert actual == sorted(
        zip(ids, (is_linked.sum(axis=1) - 1).tolist(), components, expected_kept)
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ] * 2
    similar_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (20, [1e300, 1e300]),
        (None, [1.0, 1.1]),
    ]
    dissimilar_rows = [(30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0]), (None, [5.0])]
    vectors_df = make_df(
        spark, [*enumerate(invalid_vectors), *similar_rows, *dissimilar_rows], SCHEMA
    )
    result_df = group_by_embedding(
        vectors_df.selectExpr(
            "*", "'own' AS vector", "'own' AS row", "'old' AS n_links"
        )
    )

    actual = collect_sorted_rows(
        result_df, "vec_id", "n_links", "component_id", "kept", "vector", "row"
    )
    singletons = [
        (vec_id, 0, vec_id) for vec_id in [*range(len(invalid_vectors)), 30, 31, None]
    ]
    assert [row[:3] for row in actual] == sort_nulls_last(
        [*singletons, *[(vec_id, 3, 20) for vec_id, _ in similar_rows]]
    )
    assert Counter(row[2] for row in actual if row[3]) == Counter(
        {row[2] for row in actual}
    )
    assert {row[4:] for row in actual} == {("own", "own")}


def test_empty_input_returns_no_rows(spark):
    assert group_by_embedding(make_df(spark, [], SCHEMA)).collect() == []
