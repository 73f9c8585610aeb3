"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.dedup.embeddings import group_by_embedding
from keytally.llm.dedup.lines import remove_repeated_lines
from keytally.llm.dedup.sentences import remove_repeated_spans
from keytally.llm.dedup.simhash import group_by_simhash
from keytally.llm.layout.batches import pack_batches
from keytally.llm.layout.shards import assign_shards
from keytally.llm.quality.rules import score_quality
from keytally.llm.support.arrays import id_bytes
from keytally.llm.support.rows import text_or_empty
from keytally.llm.tokens import bpe
from keytally.llm.tokens.files import TokenCorpus
from keytally.llm.tokens.vocabulary import Vocabulary, resolve_tokenizer_path
from keytally.scratch import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SHARDS = 40

# DuckDB equivalent of the counts and base filter result that ``quality_votes`` returns.
QUALITY_BASE_COUNTS_SQL = (
    Path(__file__).with_name("quality_base_counts.sql").read_text(encoding="utf-8")
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, which must have ``doc_id`` and ``text`` columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back to get each document's offset, length and checksum."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    corpus = TokenCorpus.write(
        docs,
        new_scratch_path(spark, "tokens"),
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    checksum = F.arrow_udf(_checksums, "bigint")("ids")
    return corpus.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and report each document's removed line ranges."""
    return _with_removed_total(
        remove_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text")),
        "lines",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by bytes."""
    assignments = assign_shards(
        read_documents(spark, data_dir), SHARDS, keep=["doc_id", "text"]
    )
    return assignments.select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signal counts, rule votes, quality probability and filter result."""
    scored, _ = score_quality(read_documents(spark, data_dir), keep=["doc_id"])
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability", "votes"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS_FILE))
    digests = {
        "n_tokens": F.size("ids").cast("bigint"),
        "ids_sha256": F.sha2("id_bytes", 256),
    }
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary).withColumns(
        digests
    )
    decoded = bpe.decode(encoded, vocabulary, keep=["doc_id", *digests])
    return decoded.select(
        "doc_id", *digests, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every sequence in the corpus to a padded training batch."""
    return training_batches(read_documents(spark, data_dir))


def training_batches(docs: DataFrame) -> DataFrame:
    """Pack documents into batches by byte-level BPE token count, plus one end-of-document token each."""
    token_counts = bpe.count_tokens(
        docs, Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS_FILE)), keep=["doc_id"]
    )
    return pack_batches(token_counts, F.col("n_tokens") + 1)


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus, and report each document's removed byte ranges."""
    return _with_removed_total(
        remove_repeated_spans(read_documents(spark, data_dir).select("doc_id", "text")),
        "bytes",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its duplicate group and whether it is retained."""
    return group_by_embedding(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"),
        min_cosine=0.9,
        keep=["vec_id"],
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = group_by_simhash(
        read_documents(spark, data_dir),
        shingle_words=3,
        max_distance=3,
        keep=["doc_id"],
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _checksums(ids: pa.Array) -> pa.Array:
    return pa.array(map(zlib.crc32, id_bytes(ids).to_pylist()), pa.int64())


def _with_removed_total(deduplicated: DataFrame, unit: str) -> DataFrame:
    total = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.withColumn(f"removed_{unit}", total)
