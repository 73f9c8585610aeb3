"""Group near-duplicate documents by SimHash Hamming distance, using Golay-code keys to find candidates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.dedup.golay import nearby_codeword_indices
from keytally.llm.dedup.groups import (
    build_bucket_blocks,
    self_join_blocks,
    local_connected_components,
    assign_component_leaders,
)
from keytally.llm.support.arrays import limit_arrow_batches
from keytally.llm.support.balance import salted_join
from keytally.llm.support.rows import (
    pack_row,
    id_order,
    row_no,
    text_or_empty,
    unpack_row,
)
from keytally.scratch import materialize, release

HASH_SEED = 42
_SHINGLES_PER_STEP = 50_000
# Bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Match modes for a segment in a hash table. The first two values equal the number of differing bits tolerated.
_EXACT, _FUZZY, _IGNORED = range(3)
MAX_DISTANCE = _IGNORED * len(_SEGMENTS) - 1


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keep: Sequence[str] | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) of every row with its ``fingerprint`` and near-duplicate group.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, with no false
    negatives. ``component_id`` is the lowest ``doc_id`` in the connected component, and ``kept`` flags the
    one row per component with that id. Fingerprints are deduplicated before the search, and oversized
    buckets are compared in tiles of ``block_rows`` fingerprints per side.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated. A null ``doc_id`` sorts last, so ``component_id`` is null only if every id in the component
    is null. Ties on the lowest id, including duplicate rows, are broken by input order. The three result
    columns replace any of the same name. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be at least 1, and max_distance from 0 to {MAX_DISTANCE}"
        )
    limit_arrow_batches(docs.sparkSession)
    node = fingerprint(text_or_empty(), shingle_words).alias("node")
    sort_key = F.struct(id_order(), row_no(), F.col("doc_id").alias("id")).alias(
        "place"
    )
    rows = materialize(docs.select(pack_row(docs, keep), sort_key, node))
    nodes = materialize(rows.groupBy("node").agg(F.min("place").alias("leader")))
    edges = link_similar_fingerprints(nodes, max_distance, block_rows)
    grouped = salted_join(rows, assign_component_leaders(nodes, edges), "node")
    release(nodes, edges)
    return unpack_row(
        grouped,
        fingerprint=F.col("node"),
        component_id=F.col("leader.id"),
        kept=F.expr("place = leader"),
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as the bitwise majority of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by a space. Repeated
    shingles count once per occurrence. A text with fewer words forms one shingle. Tied bits are set to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), ">i8").astype(np.int64))

    return F.arrow_udf(fingerprint_batch, "bigint")(text)


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, block_rows: int = 1024
) -> DataFrame:
    """Return edges (``source``, ``target``) between the distinct fingerprints in ``node``.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    blocks = build_bucket_blocks(_bucket_entries(nodes, max_distance), block_rows)
    verify = partial(_verify_tiles, max_distance=max_distance)
    edges = materialize(
        self_join_blocks(blocks)
        .drop("tile")
        .mapInArrow(verify, "source bigint, target bigint")
    )
    release(blocks)
    return edges


def plan_hash_tables(max_distance: int) -> list[tuple[int, ...]]:
    """Return each hash table's segment match modes, covering every distribution of differing bits.

    For example, three differing bits either fall one per segment, or leave one segment identical and
    another at most one bit apart.
    """
    distributions = [
        counts
        for counts in product(range(max_distance + 1), repeat=len(_SEGMENTS))
        if sum(counts) == max_distance
    ]
    tables = {
        tuple(min(errors, _IGNORED) for errors in counts) for counts in distributions
    }

    def is_covered(table: tuple[int, ...]) -> bool:
        return any(
            all(mode <= other_mode for mode, other_mode in zip(table, other))
            for other in tables - {table}
        )

    return sorted(table for table in tables if not is_covered(table))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while hashes := b"".join(islice(digests, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return np.packbits(bit_votes > 0).tobytes()


def _bucket_entries(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one bucket per combination of its segment keys (about 50 at distance 3)."""
    key_columns = {}
    for segment_no, (bit_offset, width) in enumerate(_SEGMENTS):
        segment = (
            F.shiftrightunsigned("node", bit_offset)
            .bitwiseAND(2**width - 1)
            .cast("int")
        )
        golay_keys_udf = F.arrow_udf(
            lambda words, width=width: nearby_codeword_indices(words.to_numpy(), width),
            "array<int>",
        )
        keys_by_mode = {
            _EXACT: F.array(segment),
            _FUZZY: golay_keys_udf(segment),
            _IGNORED: F.array(F.lit(0)),
        }
        key_columns |= {
            f"keys_{segment_no}_{mode}": column for mode, column in keys_by_mode.items()
        }
    part_columns = [f"part_{segment_no}" for segment_no in range(len(_SEGMENTS))]
    tables = [
        F.struct(
            F.lit(table_no).alias("table_no"),
            *[
                F.col(f"keys_{segment_no}_{mode}").alias(part_columns[segment_no])
                for segment_no, mode in enumerate(table)
            ],
        )
        for table_no, table in enumerate(plan_hash_tables(max_distance))
    ]
    entries = nodes.withColumns(key_columns).select("node", F.inline(F.array(*tables)))
    for part_column in part_columns:
        entries = entries.withColumn(part_column, F.explode(part_column))
    return entries.select(
        F.xxhash64("table_no", *part_columns).alias("bucket"),
        F.col("node").alias("member"),
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_similar_pairs(left.values, right.values, max_distance)
            for left, right in zip(*batch.columns)
        ]
        sources, targets = (np.concatenate(endpoints) for endpoints in zip(*edges))
        yield pa.record_batch(
            list(local_connected_components(sources, targets)), ["source", "target"]
        )


def _find_similar_pairs(
    left: pa.Array, right: pa.Array | None, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    left_hashes = left.to_numpy()
    right_hashes = (left if right is None else right).to_numpy()
    rows, columns = np.nonzero(
        np.bitwise_count((left_hashes[:, None] ^ right_hashes).view(np.uint64))
        <= max_distance
    )
    is_dense = len(rows) > 4 * (len(left_hashes) + len(right_hashes))
    return (
        local_connected_components(left_hashes[rows], right_hashes[columns])
        if is_dense
        else (left_hashes[rows], right_hashes[columns])
    )
