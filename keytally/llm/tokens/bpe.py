"""Byte-level BPE that encodes each distinct word in the corpus once and decodes with a lookup table.

Texts are split into pre-tokens ("words"), one block of documents at a time. Each block is dictionary-encoded:
its *layout* stores the dictionary index (*slot*) of the word at each position. A block requests the encoding
of each distinct word once, so even the most frequent word is shuffled only once per block. Requests are
partitioned by word and encoded, and the responses are joined back to the layouts. Words and ids are
compressed for the shuffle, in one row per block and shuffle partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keytally.llm.support.arrays import (
    split_bytes,
    gather_and_flatten,
    id_bytes,
    unpack_token_ids,
    concat_bytes,
    limit_arrow_batches,
    lengths_to_offsets,
    rebatch_by_text_bytes,
)
from keytally.llm.support.rows import pack_row, text_or_empty, unpack_row
from keytally.llm.tokens.vocabulary import Vocabulary

BLOCK_BYTES = 8 * 2**20
# A message holds the words or id lists for a subset of a block's slots: delta-encoded slots, sizes and content.
_MESSAGE_SCHEMA = "block binary, slots binary, sizes binary, content binary"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns with the token ``ids`` of its ``text``, without special tokens.

    ``id_bytes`` holds the same ids as little-endian 32-bit integers. The ``keep`` columns are shuffled, so
    omit the text unless you need it. ``docs`` is read twice, and the job fails if its partitions
    differ between the reads. Each task holds the distinct words of one shuffle partition in memory.

    Null and empty texts produce empty ``ids``. A long text is never split, so it enlarges its block. Every
    row, including duplicates, gets its own output row. Output columns overwrite input columns of the same
    name. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sort so that each task's blocks are deterministic across both reads and task retries.
    texts = docs.select(pack_row(docs, keep), text_or_empty()).sortWithinPartitions(
        F.xxhash64("text"), F.to_json("row")
    )
    row_field = texts.schema["row"]

    build_requests = partial(
        _build_encode_requests,
        vocabulary=vocabulary,
        block_bytes=block_bytes,
        partitions=partitions,
    )
    requests = texts.mapInArrow(
        build_requests, f"{_MESSAGE_SCHEMA}, partition int"
    ).repartitionById(partitions, "partition")
    responses = requests.mapInArrow(
        partial(_encode_requested_words, vocabulary=vocabulary), _MESSAGE_SCHEMA
    )

    build_layouts = partial(
        _build_block_layouts, vocabulary=vocabulary, block_bytes=block_bytes
    )
    layout_schema = StructType.fromDDL(
        "block binary, words int, sizes binary, slots binary"
    )
    layouts = texts.mapInArrow(
        build_layouts, layout_schema.add("rows", ArrayType(row_field.dataType))
    )

    output_schema = StructType(
        [row_field, *StructType.fromDDL("ids array<int>, id_bytes binary")]
    )
    encoded = (
        layouts.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(_reassemble_block, output_schema)
    )
    return unpack_row(encoded, ids=F.col("ids"), id_bytes=F.col("id_bytes"))


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return each row's ``keep`` columns (default: all) with the bytes ``decoded`` from its ``ids``.

    The token table is bounded in size, so it is sent to every task as an array indexed by id. This avoids
    exploding or shuffling the ids, and no Python runs on executors. Null or empty ``ids`` decode to empty
    bytes, and individual null or unknown ids are skipped. Rows are decoded independently.
    ``decoded`` overwrites an input column of the same name.
    """
    # Cast tokens to strings so they can be concatenated. Spark tolerates the invalid UTF-8 of partial characters.
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("id", F.col("token").cast("string").alias("token")))
    )["token"]
    token_lookup = (
        token_table(encoded.sparkSession, vocabulary).agg(sorted_tokens).scalar()
    )
    joined = encoded.select(
        pack_row(encoded, keep), "ids", token_lookup.alias("tokens")
    )
    tokens = F.transform(
        F.coalesce("ids", F.array()), lambda token_id: F.get("tokens", token_id)
    )
    return unpack_row(joined, decoded=F.array_join(tokens, "").cast("binary"))


def token_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per ``id`` from 0 to the maximum, with its ``token`` bytes (null for unused ids)."""
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    ids = range(max(id_to_token) + 1)
    tokens = pa.array(map(id_to_token.get, ids), pa.binary())
    return spark.createDataFrame(
        pa.table({"id": pa.array(ids, pa.int32()), "token": tokens})
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) with ``n_tokens``, counted as in ``encode`` but without a shuffle."""
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(pack_row(docs, keep), text_or_empty())

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode_word = vocabulary.word_encoder()
        for block in rebatch_by_text_bytes(batches, BLOCK_BYTES):
            words, layout = vocabulary.pre_tokens(block["text"])
            tokens_per_word = (
                np.fromiter(
                    map(len, map(encode_word, words.to_pylist())), np.int32, len(words)
                )
                // 4
            )
            doc_offsets = lengths_to_offsets(tokens_per_word[layout.values.to_numpy()])[
                layout.offsets.to_numpy()
            ]
            yield pa.record_batch(
                {"row": block["row"], "n_tokens": np.diff(doc_offsets).astype(np.int64)}
            )

    token_counts = texts.mapInArrow(
        count_partition_tokens,
        StructType([texts.schema["row"]]).add("n_tokens", "long"),
    )
    return unpack_row(token_counts, n_tokens=F.col("n_tokens"))


def _pretokenize_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, block_bytes: int
) -> Iterator[tuple[bytes, pa.Array, pa.StringArray, pa.ListArray]]:
    """Yield each block's id, rows, words and layout. Frequent words get the lowest slots to improve compression."""
    for block_index, block in enumerate(rebatch_by_text_bytes(batches, block_bytes)):
        hasher = xxhash.xxh3_128(
            f"{TaskContext.get().partitionId()} {block_index} ".encode()
        )
        for buffer in concat_bytes(block["text"]):
            hasher.update(buffer)
        words, layout = vocabulary.pre_tokens(block["text"])
        frequency_order = np.argsort(
            -np.bincount(layout.values.to_numpy()), kind="stable"
        )
        slots = pa.array(np.argsort(frequency_order), pa.int32()).take(layout.values)
        yield hasher.digest(), block["row"], words.take(
            frequency_order
        ), pa.ListArray.from_arrays(layout.offsets, slots)


def _build_encode_requests(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    block_bytes: int,
    partitions: int,
) -> Iterator[pa.RecordBatch]:
    for block_id, _, words, _ in _pretokenize_blocks(batches, vocabulary, block_bytes):
        if not len(words):
            continue
        partition_ids = (
            np.fromiter(
                map(xxhash.xxh32_intdigest, words.cast(pa.binary()).to_pylist()),
                np.int64,
            )
            % partitions
        )
        partition_order = np.argsort(partition_ids, kind="stable")
        messages = []
        for slots in np.split(
            partition_order, np.flatnonzero(np.diff(partition_ids[partition_order])) + 1
        ):
            data, offsets = concat_bytes(words.take(slots))
            packed = {
                "slots": _compress_int32(np.diff(slots, prepend=0)),
                "sizes": _compress_int32(np.diff(offsets)),
            }
            partition_id = np.int32(partition_ids[slots[0]])
            messages.append(
                {
                    "block": block_id,
                    **packed,
                    "content": _compress(data),
                    "partition": partition_id,
                }
            )
        yield pa.RecordBatch.from_pylist(messages)


def _encode_requested_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each word on first request and cache the result. All requests for a word reach the same task."""
    encode_word, cache = vocabulary.word_encoder(), {}
    for batch in batches:
        messages = batch.drop_columns("partition").to_pylist()
        for message in messages:
            words = split_bytes(
                zstandard.decompress(message["content"]),
                lengths_to_offsets(_decompress_int32(message["sizes"])),
            ).to_pylist()
            cache.update(
                {
                    word: encode_word(word.decode())
                    for word in words
                    if word not in cache
                }
            )
            ids = unpack_token_ids([cache[word] for word in words])
            message.update(
                sizes=_compress_int32(ids.value_lengths().to_numpy()),
                content=_compress_int32(ids.values.to_numpy()),
            )
        yield pa.RecordBatch.from_pylist(messages)


def _build_block_layouts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block_id, rows, words, layout in _pretokenize_blocks(
        batches, vocabulary, block_bytes
    ):
        yield pa.record_batch(
            {
                "block": [block_id],
                "words": pa.array([len(words)], pa.int32()),
                "sizes": [_compress_int32(layout.value_lengths().to_numpy())],
                "slots": [_compress_int32(layout.values.to_numpy())],
                "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
            }
        )


def _reassemble_block(layouts: pa.Table, answers: pa.Table) -> pa.Table:
    """Assemble each document's token ids from the block's layout and encoded words."""

    def decompress_column(name: str) -> list[np.ndarray]:
        return [
            np.zeros(0, np.int32),
            *map(_decompress_int32, answers[name].to_pylist()),
        ]

    slots = np.concatenate([np.cumsum(deltas) for deltas in decompress_column("slots")])
    if layouts["words"].to_pylist() != [len(slots)]:
        raise RuntimeError(
            "the documents differed between two reads; write them to a table before encoding"
        )
    encoded_words = pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(decompress_column("sizes"))),
        np.concatenate(decompress_column("content")),
    )
    words_per_doc, layout_slots = (
        _decompress_int32(layouts[name][0].as_py()) for name in ("sizes", "slots")
    )
    ids = gather_and_flatten(
        pa.ListArray.from_arrays(lengths_to_offsets(words_per_doc), layout_slots),
        encoded_words.take(np.argsort(slots)),
    )
    return pa.table(
        {"row": layouts["rows"][0].values, "ids": ids, "id_bytes": id_bytes(ids)}
    )


def _compress_int32(values: np.ndarray) -> bytes:
    """Compress 32-bit integers after a byte stream split, which groups their bytes by position."""
    return _compress(values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T)


def _decompress_int32(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.tobytes(),
        "<i4",
    )


def _compress(data: np.ndarray) -> bytes:
    return zstandard.compress(data.tobytes(), 1)
