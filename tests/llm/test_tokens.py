"""Test BPE against tiktoken, and validate token files against the tokenizer and their Parquet metadata."""

from __future__ import annotations

import random
import struct
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keytally.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from keytally.llm.tokens import bpe
from keytally.llm.tokens.files import FileLayout, TokenCorpus
from keytally.llm.tokens.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    resolve_tokenizer_path,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    sort_nulls_last,
    documents,
    sort_in_corpus_order,
    edge_case_rows,
    random_prose,
)

SMALL_FILE_OPTIONS = {
    "file_text_bytes": 150_000,
    "row_group_bytes": 8_000,
    "page_bytes": 1_000,
    "page_rows": 4,
}
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t  　'stlé1.€あ") | st.characters(codec="utf-8"), max_size=25
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def plain_encode(vocabulary):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encode_word(vocabulary):
    return vocabulary.word_encoder()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        *[(doc_id, random_prose(rng)) for doc_id in rng.sample(range(-50, 500), 200)],
        *edge_case_rows(),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_tokenization_matches_tiktoken_for_arbitrary_text(
    vocabulary, plain_encode, encode_word, texts
):
    words, word_indices = vocabulary.pre_tokens(pa.array(["skipped", *texts]).slice(1))
    for text, indices in zip(texts, word_indices.to_pylist(), strict=True):
        ids = plain_encode(text)
        assert b"".join(encode_word(words[i].as_py()) for i in indices) == struct.pack(
            f"<{len(ids)}I", *ids
        )


@pytest.mark.parametrize("block_bytes", [1, 20_000])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, plain_encode, rows, block_bytes
):
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS ids")
    encoded_df = bpe.encode(
        docs_df, vocabulary, ["doc_id", "text", "row", "block", "ids"], block_bytes
    )
    actual = collect_sorted_rows(
        bpe.decode(encoded_df, vocabulary),
        "doc_id",
        "text",
        "ids",
        "decoded",
        "row",
        "block",
    )
    assert actual == sort_nulls_last(
        (*row, plain_encode(row[1]), (row[1] or "").encode(), "row", "block")
        for row in rows
    )


def test_each_distinct_word_is_encoded_once(spark, vocabulary, rows):
    calls = spark.sparkContext.accumulator(0)

    class CountingVocabulary(Vocabulary):
        def word_encoder(self):
            return lambda word: calls.add(1) or bytes(4)

    bpe.encode(
        documents(spark, rows),
        CountingVocabulary({}, vocabulary.pattern),
        block_bytes=5_000,
    ).collect()
    assert calls.value == len(
        vocabulary.pre_tokens(pa.array([text or "" for _, text in rows]))[0]
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    hello_id = vocabulary.ranks[b"hello"]
    rows = [(1, None), (2, []), (3, [None, hello_id, -1, 10**6]), (None, [hello_id])]
    encoded_df = make_df(spark, rows, "n int, ids array<int>")
    assert collect_sorted_rows(bpe.decode(encoded_df, vocabulary, ["n"])) == [
        (1, b""),
        (2, b""),
        (3, b"hello"),
        (None, b"hello"),
    ]


def test_token_counts_match_encoded_lengths(spark, vocabulary, plain_encode, rows):
    token_counts = collect_sorted_rows(
        bpe.count_tokens(documents(spark, rows), vocabulary), "doc_id", "n_tokens"
    )
    assert token_counts == sort_nulls_last(
        (doc_id, len(plain_encode(text))) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("id_encoding", "stored_as", "by_word"),
    [("dictionary", "RLE_DICTIONARY", True), ("delta", "DELTA_BINARY_PACKED", False)],
)
def test_token_files_store_ids_in_order_and_support_range_reads(
    spark, tmp_path, rows, id_encoding, stored_as, by_word
):
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    docs_df = documents(spark, rows).selectExpr("*", "'old' AS start", "'old' AS ids")
    layout = FileLayout(id_encoding, **SMALL_FILE_OPTIONS)
    corpus = TokenCorpus.write(
        docs_df,
        str(tmp_path),
        path,
        1,
        ["row", "lang", "start", "ids"],
        layout,
        by_word,
    )

    tokenizer = Tokenizer.from_file(str(path))
    ordered_rows = sort_in_corpus_order(spark, rows)
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in ordered_rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (start, row[0], len(tokens), tokens, "row")
        for start, row, tokens in zip(starts, ordered_rows, ids)
    ]
    assert (
        collect_sorted_rows(
            corpus.documents(), "start", "doc_id", "n_tokens", "ids", "row"
        )
        == expected
    )

    all_tokens = [token for tokens in ids for token in tokens]
    for start, stop in [
        (700, 701),
        (5, len(all_tokens) - 5),
        (len(all_tokens), len(all_tokens) + 9),
    ]:
        slices = collect_sorted_rows(corpus.token_range(start, stop), "start", "ids")
        assert [
            token for _, token_slice in slices for token in token_slice
        ] == all_tokens[start:stop]

    footers = [
        pq.read_metadata(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert 1 < len(footers) < len(row_groups)
    chunks = {
        chunk.path_in_schema: chunk
        for chunk in map(row_groups[0].column, range(row_groups[0].num_columns))
    }
    assert (
        stored_as in chunks["ids.list.element"].encodings
        and "DELTA_BINARY_PACKED" in chunks["doc_id"].encodings
    )
    assert (
        chunks["doc_id"].has_column_index
        and chunks["ids.list.element"].has_offset_index
    )
    max_values = [
        group.column(0).statistics.max
        for group in row_groups
        if group.column(0).statistics.has_min_max
    ]
    assert max_values == sorted(max_values)


def test_metadata_read_pushes_down_filter_and_prunes_ids_column(
    spark, tmp_path, rows, capsys
):
    corpus = TokenCorpus.write(
        documents(spark, rows[:9]),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        1,
    )
    corpus.documents().filter("doc_id = 7").select("start", "n_tokens").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan


def test_empty_input_returns_no_rows(spark, tmp_path, vocabulary):
    empty_df = documents(spark, [])
    assert bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary).collect() == []
    corpus = TokenCorpus.write(
        empty_df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1
    )
    assert corpus.documents().collect() == corpus.token_range(0, 9).collect() == []
