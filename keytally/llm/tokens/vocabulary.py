"""Byte-level BPE vocabulary and pre-tokenization."""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from keytally.llm.support.arrays import split_bytes, gather_and_flatten, concat_bytes

# Matches contractions; runs of letters, digits or symbols, each with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is shipped to every executor, so its size is capped.
MAX_FILE_BYTES = 64 * 2**20

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3)
_CHUNKS_PER_STEP = 20_000


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which are also the token IDs, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Executors do not need access to the file."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        entries = [
            line.split() for line in Path(path).read_bytes().splitlines() if line
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            _tiktoken_compatible_pattern(),
        )

    def word_encoder(self) -> Callable[[str], bytes]:
        """Return a function that BPE-encodes one pre-token and packs its IDs as little-endian 32-bit integers."""
        encoder = tiktoken.Encoding(
            "word", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={}
        )
        return lambda word: np.array(encoder.encode_ordinary(word), "<u4").tobytes()

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.StringArray, pa.ListArray]:
        """Return the distinct pre-tokens in ``texts``, and each text as a list of indices into them.

        A pre-token never crosses the boundary before a word's leading space. Splitting there first is cheap,
        and the regex then only has to run on the distinct chunks.
        """
        data, text_offsets = concat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & np.isin(
            np.arange(256), _WHITESPACE_LEAD_BYTES, invert=True
        )[data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = split_bytes(data, chunk_offsets).dictionary_encode()

        pre_tokenize = regex.compile(self.pattern, regex.V1).findall
        distinct_chunks = chunks.dictionary.cast(pa.string())
        batches = [
            pa.array(
                map(
                    pre_tokenize,
                    distinct_chunks.slice(start, _CHUNKS_PER_STEP).to_pylist(),
                ),
                pa.list_(pa.string()),
            )
            for start in range(0, len(distinct_chunks) + 1, _CHUNKS_PER_STEP)
        ]
        word_lists = pa.concat_arrays(batches)
        words = word_lists.values.dictionary_encode()
        chunk_indices = pa.ListArray.from_arrays(
            np.searchsorted(chunk_offsets, text_offsets), chunks.indices
        )
        return words.dictionary, gather_and_flatten(
            chunk_indices, pa.ListArray.from_arrays(word_lists.offsets, words.indices)
        )


def _tiktoken_compatible_pattern() -> str:
    """Return ``SPLIT_PATTERN`` with its letter and digit classes restricted to tiktoken's Unicode tables."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    newer_chars = [
        char
        for char in regex.findall(r"[\p{L}\p{N}]", all_chars)
        if unicodedata.category(char) == "Cn"
    ]
    unsupported = [ord(char) for char in newer_chars if not probe.encode_ordinary(char)]
    if not unsupported:
        return SPLIT_PATTERN
    runs = [
        [codepoint for _, codepoint in run]
        for _, run in groupby(enumerate(unsupported), lambda item: item[1] - item[0])
    ]
    excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # The leading bounding range short-circuits the check for older characters after one comparison.
    return regex.sub(
        r"\\p\{[LN]\}",
        rf"[\g<0>--[{chr(unsupported[0])}-{chr(unsupported[-1])}&&[{excluded_ranges}]]]",
        SPLIT_PATTERN,
    )
