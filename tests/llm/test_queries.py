"""Validate corpus queries on the input tables against SQL, reference tokenizers and held-out labels."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from keytally.llm import queries
from keytally.llm.tokens.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    resolve_tokenizer_path,
)
from tests.builders import collect_as_dict, collect_sorted_rows
from tests.compare import assert_matches_sql
from tests.llm.corpora import min_component_ids
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_files(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    )
    ids = [
        encoded.ids + [1]
        for encoded in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(pack_ids(tokens)))
        for doc_id, start, tokens in zip(texts, starts, ids)
    ]
    assert collect_sorted_rows(queries.token_files(spark, data_dir)) == expected


def test_bpe_round_trip_and_length_buckets(spark, data_dir, texts):
    ranks = Vocabulary.load(resolve_tokenizer_path(queries.BYTE_RANKS_FILE)).ranks
    encode = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    expected = {
        doc_id: (
            len(ids := encode(text)),
            *[
                hashlib.sha256(data).hexdigest()
                for data in (pack_ids(ids), text.encode())
            ],
        )
        for doc_id, text in texts.items()
    }
    assert collect_as_dict(queries.bpe_round_trip(spark, data_dir)) == expected
    token_counts = collect_as_dict(
        queries.length_buckets(spark, data_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert token_counts == {
        doc_id: n_tokens + 1 for doc_id, (n_tokens, *_) in expected.items()
    }


def test_balanced_shards(spark, data_dir, texts):
    rows = queries.balanced_shards(spark, data_dir).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert sorted(shard_sizes) == list(range(40)) and max(
        shard_sizes.values()
    ) < 1.03 * min(shard_sizes.values())


def test_quality_votes_match_sql_and_held_out_labels(spark, data_dir):
    scored_df = queries.quality_votes(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("kept", "quality_probability", "votes"),
        queries.QUALITY_BASE_COUNTS_SQL,
        data_dir,
    )
    labelled_df = scored_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_simhash_dedup(spark, data_dir, texts):
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    components = min_component_ids(
        list(texts), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    actual = collect_sorted_rows(
        queries.simhash_dedup(spark, data_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == list(
        zip(texts, [f"{fingerprint:016x}" for fingerprint in fingerprints], components)
    )


def test_sentence_span_dedup_empties_duplicates_and_reconciles_byte_counts(
    spark, data_dir, texts
):
    seen = set()
    result = queries.sentence_span_dedup(spark, data_dir)
    for doc_id, text, removed_bytes in collect_sorted_rows(
        result, "doc_id", "text", "removed_bytes"
    ):
        assert len(text.encode()) + removed_bytes == len(texts[doc_id].encode())
        assert text == "" or texts[doc_id] not in seen or len(text) < 210
        seen.add(texts[doc_id])
