"""Group embeddings by cosine similarity, using binary codes to select candidate pairs for exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.dedup.binary_codes import (
    CODE_FIELDS,
    Codes,
    Quantizer,
    bucket_keys,
    sample_key_positions,
)
from keytally.llm.dedup.groups import (
    build_bucket_blocks,
    self_join_blocks,
    local_connected_components,
    assign_component_leaders,
)
from keytally.llm.support.arrays import split_bytes, concat_bytes, limit_arrow_batches
from keytally.llm.support.balance import salted_join
from keytally.llm.support.rows import pack_row, id_order, row_no, unpack_row
from keytally.scratch import materialize, release


@dataclass(frozen=True)
class SearchConfig:
    """Recall and cost settings for the similarity search. Recall is higher for pairs further above the threshold."""

    # Probability that a pair exactly at the threshold shares no bucket. Independent of the table size.
    miss_rate: float = 1e-4
    # Pairs whose estimate is at most this many standard errors below the threshold are still verified.
    deviations: float = 4.5
    # Target mean bucket size, which determines the number of bits per key.
    bucket_rows: int = 512
    # Larger buckets are compared in tiles of this many vectors per side.
    block_rows: int = 1024
    seed: int = 0


def group_by_embedding(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    search: SearchConfig = SearchConfig(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Group near-duplicate rows by the cosine similarity of their ``embedding`` column.

    Each distinct vector is quantized to a binary code and bucketed by subsets of its bits (LSH). Only
    codes are compared within a bucket. Full vectors are fetched for pairs whose confidence bound reaches
    ``min_cosine``, and a pair is linked if its double-precision cosine similarity also reaches it.

    Returns the ``keep`` columns (default: all) of every row plus three result columns, which replace any
    of the same name: ``n_links`` counts the other rows linked directly, ``component_id`` is the lowest
    ``vec_id`` in the connected component, and ``kept`` flags the one row per component with that id.
    Links are counted within tasks and never expanded to one row per pair.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other. Identical vectors are linked, including
    duplicate rows. A null ``vec_id`` sorts last, and ties on the lowest id are broken by input order.
    Empty input produces empty output.
    """
    if not 0 < min_cosine <= 1 or not 0 < search.miss_rate < 1:
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and miss_rate between 0 and 1"
        )
    limit_arrow_batches(vectors.sparkSession)
    sort_key = F.struct(
        id_order("vec_id"), row_no(), F.col("vec_id").alias("id")
    ).alias("place")
    rows = materialize(
        vectors.select(
            pack_row(vectors, keep),
            sort_key,
            _valid_vector_or_null(F.col("embedding")).alias("vector"),
        )
    )
    valid_rows = rows.filter("vector IS NOT NULL")
    distinct_vectors = valid_rows.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("place").alias("leader")
    )
    nodes = materialize(distinct_vectors.withColumn("node", F.col("leader.row_no")))

    edges = _find_similarity_edges(nodes, min_cosine, search)
    with_link_counts = nodes.join(
        edges.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
    )
    with_link_counts = with_link_counts.selectExpr(
        "node", "vector", "leader", "coalesce(linked, 0) + copies - 1 AS n_links"
    )
    with_leaders = assign_component_leaders(
        with_link_counts, edges.selectExpr("node AS source", "root AS target")
    )
    release(nodes, edges)

    invalid_rows = rows.filter("vector IS NULL").withColumns(
        {"leader": F.col("place"), "n_links": F.lit(0)}
    )
    grouped = salted_join(valid_rows, with_leaders.drop("node"), "vector").unionByName(
        invalid_rows
    )
    return unpack_row(
        grouped,
        n_links=F.col("n_links"),
        component_id=F.col("leader.id"),
        kept=F.expr("place = leader"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def _find_similarity_edges(
    nodes: DataFrame, min_cosine: float, search: SearchConfig
) -> DataFrame:
    """Return the number of ``linked`` rows and the local component ``root`` for each ``node`` and tile."""
    node_count, dimensions = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    quantizer = Quantizer.random(dimensions or 1, search.seed)
    key_bits = max(1, (node_count // search.bucket_rows).bit_length())
    positions = sample_key_positions(
        quantizer.sign_count, key_bits, min_cosine, search.miss_rate, search.seed
    )

    encode = partial(_encode_batches, quantizer=quantizer, positions=positions)
    schema = f"node bigint, dimensions int, keys array<bigint>, {CODE_FIELDS}"
    index = materialize(nodes.select("node", "vector").mapInArrow(encode, schema))
    entries = index.select(
        "*", F.posexplode("keys").alias("table_no", "key")
    ).selectExpr(
        "struct(table_no, key, dimensions) AS bucket",
        "struct(node, signs, factor, sketch, step) AS member",
    )
    blocks = build_bucket_blocks(entries, search.block_rows)
    tiles = self_join_blocks(blocks)

    screen = partial(
        _screen_tiles,
        positions=positions,
        min_cosine=min_cosine,
        deviations=search.deviations,
    )
    schema = f"tile {tiles.schema['tile'].dataType.simpleString()}, seat int, node bigint, partners binary"
    # Materialize because a task retried on another machine might round a borderline estimate differently.
    candidates = materialize(tiles.mapInArrow(screen, schema))
    members = F.sort_array(
        F.collect_list(F.struct("seat", "node", "copies", "partners", "vector"))
    )
    tile_members = (
        candidates.join(nodes, "node")
        .groupBy("tile")
        .agg(members.alias("members"))
        .select("members")
    )
    verify = partial(_verify_tiles, min_cosine=min_cosine)
    edges = materialize(
        tile_members.mapInArrow(verify, "node bigint, linked bigint, root bigint")
    )
    release(index, blocks, candidates)
    return edges


def _encode_batches(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer, positions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = _to_scaled_matrix(batch["vector"])
        codes = quantizer.encode(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
        keys = bucket_keys(codes.signs, positions)
        key_lists = pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * len(positions), keys.ravel()
        )
        columns = {
            "node": batch["node"],
            "dimensions": batch["vector"].value_lengths(),
            "keys": key_lists,
        }
        yield pa.record_batch(columns | codes.to_arrow())


def _screen_tiles(
    batches: Iterator[pa.RecordBatch],
    positions: np.ndarray,
    min_cosine: float,
    deviations: float,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per candidate vector and tile, with a bitmask of the ``seat`` indices to compare it with."""
    for batch in batches:
        candidate_batches = []
        for tile, left, right in zip(*batch.columns):
            earlier_tables = positions[: tile["bucket"]["table_no"].as_py()]
            nodes, candidate_mask = _find_candidate_pairs(
                left.values, right.values, earlier_tables, min_cosine, deviations
            )
            if len(nodes):
                packed_mask = np.packbits(candidate_mask, axis=1)
                local_indices = np.arange(len(nodes) + 1, dtype=np.int32)
                columns = [
                    pa.repeat(tile, len(nodes)),
                    local_indices[:-1],
                    nodes,
                    split_bytes(packed_mask, local_indices * packed_mask.shape[1]),
                ]
                candidate_batches.append(
                    pa.record_batch(columns, ["tile", "seat", "node", "partners"])
                )
        if candidate_batches:
            yield pa.concat_batches(candidate_batches)


def _find_candidate_pairs(
    left: pa.StructArray,
    right: pa.StructArray | None,
    earlier_tables: np.ndarray,
    min_cosine: float,
    deviations: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate nodes and their adjacency matrix, skipping pairs that collide in an earlier hash table."""
    is_diagonal = right is None
    right = left if right is None else right
    left_codes = Codes.from_arrow(left)
    right_codes = left_codes if is_diagonal else Codes.from_arrow(right)
    is_candidate = left_codes.may_reach(right_codes, min_cosine, deviations)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if is_diagonal else is_candidate
    )
    for table in earlier_tables[:, None]:
        if not len(rows):
            break
        is_new = (
            bucket_keys(left_codes.signs, table)[rows, 0]
            != bucket_keys(right_codes.signs, table)[columns, 0]
        )
        rows, columns = rows[is_new], columns[is_new]
    endpoints = np.concatenate(
        [left.field("node").to_numpy()[rows], right.field("node").to_numpy()[columns]]
    )
    nodes, local_indices = np.unique(endpoints, return_inverse=True)
    candidate_mask = np.zeros((len(nodes), len(nodes)), bool)
    candidate_mask[local_indices[: len(rows)], local_indices[len(rows) :]] = True
    return nodes, candidate_mask


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_results = [
            _verify_candidates(members.values, min_cosine)
            for members in batch["members"]
        ]
        yield pa.record_batch(
            [np.concatenate(parts) for parts in zip(*tile_results)],
            ["node", "linked", "root"],
        )


def _verify_candidates(
    members: pa.StructArray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes = members.field("node").to_numpy()
    row_counts = members.field("copies").to_numpy()
    packed_mask = concat_bytes(members.field("partners"))[0].reshape(len(nodes), -1)
    matrix = _to_scaled_matrix(members.field("vector"))
    norms = np.linalg.norm(matrix, axis=1)
    is_similar = matrix @ matrix.T / np.outer(norms, norms) >= min_cosine
    is_edge = is_similar & np.unpackbits(packed_mask, axis=1, count=len(nodes)).view(
        bool
    )
    local_indices, roots = local_connected_components(*np.nonzero(is_edge))
    return (
        nodes[local_indices],
        ((is_edge | is_edge.T) @ row_counts)[local_indices],
        nodes[roots],
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each row by a power of 2 to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
