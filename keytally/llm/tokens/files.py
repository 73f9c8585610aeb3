"""Token IDs stored in Parquet list columns, laid out for predicate pushdown and column pruning.

A corpus is a directory with two tables. ``tokens`` has one row per document, sorted by ``doc_id``,
with file-relative token offsets. ``manifest`` has one row per file with that file's global token
offset. The manifest is written last, so a corpus without one is incomplete.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from keytally.llm.support.arrays import (
    gather_and_flatten,
    unpack_token_ids,
    limit_arrow_batches,
    lengths_to_offsets,
    prefetch_batches,
    rebatch_by_text_bytes,
)
from keytally.llm.support.rows import pack_row, id_order, text_or_empty, unpack_row

# Caps the size of the manifest, which readers broadcast. Past this limit, files get larger instead.
MAX_FILES = 200_000
_TOKEN_COLUMNS = (
    "file_no int, file_start bigint, file_end bigint, n_tokens bigint, ids array<int>"
)
_BLOCK_BYTES = 8 * 2**20
_PREFETCH_BYTES = 96 * 2**20
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
# A plain word consists of Latin letters with optional trailing punctuation.
_PUNCTUATION = '.,;:!?")#*$%&'
_PLAIN_WORD = f"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[{_PUNCTUATION}]*)$"


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout settings for token IDs. Every page gets an entry in the column and offset indexes."""

    # "dictionary" bit-packs IDs to the width the row group's vocabulary needs; "delta" stores differences.
    id_encoding: str = "dictionary"
    # Target amount of input text per file.
    file_text_bytes: int = 64 * 2**20
    row_group_bytes: int = 16 * 2**20
    # A page is the smallest unit a reader decodes. It is flushed when either limit is reached.
    page_bytes: int = 256 * 2**10
    page_rows: int = 512
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"id_encoding must be 'dictionary' or 'delta', not {self.id_encoding!r}"
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        monotonic_columns = ("doc_id", "file_start", "file_end")
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
            **{
                f"parquet.enable.dictionary#{name}": False for name in monotonic_columns
            },
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document sizes vary widely, so the writer must check its buffer sizes frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenCorpus:
    """A tokenized corpus stored in the directory ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str | Path,
        end_id: int,
        metadata_columns: Sequence[str] = (),
        layout: FileLayout = FileLayout(),
        by_word: bool = False,
    ) -> TokenCorpus:
        """Tokenize each ``text`` without special tokens, append ``end_id``, and write to a new ``path``.

        ``doc_id`` and ``metadata_columns`` are stored alongside the token IDs. Set ``by_word`` if the tokenizer
        drops whitespace and never merges across it: each task then caches the encoding of each word.

        Null and empty texts produce only ``end_id``, and long texts are stored untruncated in one row. A null
        ``doc_id`` sorts last, and ties are broken by a hash of the text. Duplicate rows are preserved.
        Corpus columns overwrite metadata columns of the same name. Empty input produces an empty corpus.
        """
        spark = docs.sparkSession
        limit_arrow_batches(spark)
        packed_row = pack_row(docs, list(dict.fromkeys(["doc_id", *metadata_columns])))
        texts_df = docs.select(
            packed_row,
            id_order(),
            F.xxhash64("text").alias("text_hash"),
            text_or_empty(),
        )
        total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        num_files = min(math.ceil(total_bytes / layout.file_text_bytes), MAX_FILES)
        sort_columns = ["id_order", "text_hash"]
        sorted_df = texts_df.repartitionByRange(
            num_files, *sort_columns
        ).sortWithinPartitions(*sort_columns)

        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        tokenize = partial(
            _tokenize_file, definition=definition, end_id=end_id, by_word=by_word
        )
        token_schema = StructType.fromDDL(_TOKEN_COLUMNS)
        encoded_df = sorted_df.select("row", "text").mapInArrow(
            tokenize, StructType([texts_df.schema["row"], *token_schema])
        )
        tokens_df = unpack_row(
            encoded_df, **{name: F.col(name) for name in token_schema.names}
        )
        tokens_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

        corpus = cls(spark, path)
        file_counts_df = (
            corpus._tokens()
            .groupBy("file_no")
            .agg(F.sum("n_tokens").alias("file_tokens"))
        )
        first_token = F.sum("file_tokens").over(Window.orderBy("file_no")) - F.col(
            "file_tokens"
        )
        file_counts_df.withColumn("first_token", first_token).write.parquet(
            f"{path}/manifest"
        )
        return corpus

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, metadata, ``n_tokens``, ``ids`` and ``start`` (global token offset).

        Filters on ``doc_id`` skip row groups and pages, and ``ids`` is read only if it is selected.
        """
        return self._with_start(self._tokens())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the documents overlapping the global token range ``[start, stop)``, sliced to that range."""
        overlapping_files_df = self._manifest().filter(
            f"first_token < {stop:d} AND first_token + file_tokens > {start:d}"
        )
        file_struct = F.struct("file_no", "first_token")
        first_file, last_file = overlapping_files_df.agg(
            F.min(file_struct), F.max(file_struct)
        ).first()
        if first_file is None or start >= stop:
            return self.documents().limit(0)
        # Compare against literals so the predicates are pushed down to the Parquet indexes.
        tokens_df = self._tokens().filter(
            f"file_no BETWEEN {first_file.file_no} AND {last_file.file_no}"
            f" AND (file_no > {first_file.file_no} OR file_end > {start - first_file.first_token})"
            f" AND (file_no < {last_file.file_no} OR file_start < {stop - last_file.first_token})"
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return self._with_start(tokens_df).withColumns(
            {"ids": ids, "start": slice_start, "n_tokens": slice_length}
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/tokens")

    def _manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/manifest")

    def _with_start(self, tokens_df: DataFrame) -> DataFrame:
        file_offsets_df = F.broadcast(
            self._manifest().selectExpr("file_no", "first_token AS start")
        )
        joined_df = (
            tokens_df.drop("start")
            .join(file_offsets_df, "file_no")
            .withColumn("start", F.expr("start + file_start"))
        )
        return joined_df.drop("file_no", "file_start", "file_end")


def _tokenize_file(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, by_word: bool
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _make_word_encoder(tokenizer) if by_word else _make_text_encoder(tokenizer)
    tokens_written = 0
    for batch in rebatch_by_text_bytes(
        prefetch_batches(batches, _PREFETCH_BYTES), _BLOCK_BYTES
    ):
        ids = encode(batch["text"])
        token_counts = ids.value_lengths().to_numpy().astype(np.int64) + 1
        end_offsets = tokens_written + np.cumsum(token_counts)
        tokens_written = end_offsets[-1]
        terminated_ids = np.insert(
            ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "file_no": np.full(
                    batch.num_rows, TaskContext.get().partitionId(), np.int32
                ),
                "file_start": end_offsets - token_counts,
                "file_end": end_offsets,
                "n_tokens": token_counts,
                "ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(token_counts), terminated_ids
                ),
            }
        )


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    def encode(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return encode


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    normalize = _make_word_normalizer(tokenizer)
    cache: dict[str, bytes] = {}

    def encode_words(words: list[str]) -> list[bytes]:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        packed_ids = np.array(encoding.ids, "<u4").tobytes()
        byte_offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return [packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def encode(texts: pa.Array) -> pa.ListArray:
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        raw_words, raw_indices = _dictionary_encode_words(texts)
        normalized_words, normalized_indices = _dictionary_encode_words(
            normalize(raw_words)
        )
        distinct_words = normalized_words.to_pylist()
        packed_ids = list(map(cache.get, distinct_words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, encode_words([distinct_words[index] for index in indices])
            ):
                packed_ids[index] = cache[distinct_words[index]] = ids
        return gather_and_flatten(
            raw_indices,
            gather_and_flatten(normalized_indices, unpack_token_ids(packed_ids)),
        )

    return encode


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.StringArray, pa.ListArray]:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    return words.dictionary, pa.ListArray.from_arrays(word_lists.offsets, words.indices)


def _make_word_normalizer(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a normalizer that maps ``Word,`` to ``word ,`` where the tokenizer would, leaving fewer words to encode."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not tokenizer.pre_tokenizer or any(
        token.strip(_PUNCTUATION).isalpha() or token[0] in _PUNCTUATION
        for token in added_tokens
    ):
        return lambda words: words
    splits_punctuation = all(
        len(tokenizer.pre_tokenizer.pre_tokenize_str(f"a{char}")) == 2
        for char in _PUNCTUATION
    )
    lowercases = tokenizer.normalizer and tokenizer.normalizer.normalize_str("A") == "a"

    def normalize(words: pa.Array) -> pa.Array:
        parts = pc.extract_regex(words, _PLAIN_WORD)
        letters = pc.struct_field(parts, "letters")
        punctuation = pc.struct_field(parts, "marks")
        separator = " " if splits_punctuation else ""
        normalized = pc.binary_join_element_wise(
            pc.ascii_lower(letters) if lowercases else letters, punctuation, separator
        )
        return pc.coalesce(normalized, words)

    return normalize
