"""Tests suffix array construction and line deduplication against brute-force implementations."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from keytally.llm.dedup.lines import remove_repeated_lines
from keytally.llm.dedup.suffix_array import build_suffix_array
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    sort_nulls_last,
    documents,
    sort_in_corpus_order,
    edge_case_rows,
    random_sentence,
)


def brute_force_deduplicate_lines(
    sorted_rows: list[tuple], min_lines: int, min_chars: int
) -> dict[tuple, str | None]:
    suffixes, results = [], {}
    for doc_id, text in dict.fromkeys(sorted_rows):
        all_lines = (text or "").split("\n")
        line_indices = [i for i, line in enumerate(all_lines) if line.encode().strip()]
        lines, removed_indices = [all_lines[i] for i in line_indices], set()
        for start in range(len(lines)):
            suffix = lines[start:]
            sizes = range(min_lines, len(suffix) + 1)
            prefix_length = next(
                (size for size in sizes if sum(map(len, suffix[:size])) >= min_chars),
                None,
            )
            first_match = prefix_length and next(
                (
                    other
                    for other in suffixes
                    if other[:prefix_length] == suffix[:prefix_length]
                ),
                None,
            )
            if first_match:
                removed_indices.update(
                    range(
                        line_indices[start],
                        line_indices[
                            start + len(commonprefix([suffix, first_match])) - 1
                        ]
                        + 1,
                    )
                )
            suffixes.append(suffix)
        results[doc_id, text] = text and "\n".join(
            line for i, line in enumerate(all_lines) if i not in removed_indices
        )
    return results


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = random.Random(1)
    sequences = [rng.choices([0, 0, 0, 1, 2], k=rng.randint(1, 14)) for _ in range(50)]
    sequences += [
        [0] * 15,
        [0, 1] * 7,
        *sequences[:8],
        *[sequence[2:] + [1] for sequence in sequences[:8]],
    ]
    suffixes = {
        100 * i + start: sequence[start:]
        for i, sequence in enumerate(sequences)
        for start in range(len(sequence))
    }
    symbols = [
        (position, suffix[0], len(suffix)) for position, suffix in suffixes.items()
    ]

    result_df = build_suffix_array(
        make_df(spark, symbols, "place bigint, symbol bigint, length bigint")
    )
    _, positions, lcps = zip(*collect_sorted_rows(result_df, "rank", "place", "lcp"))
    ranked = [suffixes[position] for position in positions]
    assert ranked == sorted(suffixes.values()) and sorted(positions) == sorted(suffixes)
    assert list(lcps) == [
        len(commonprefix([previous, suffix]))
        for previous, suffix in zip([[], *ranked], ranked)
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 1), (1, 50), (3, 1)])
def test_removes_later_occurrences_of_duplicate_line_runs(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "No.",
        "Yes.",
        *[random_sentence(rng, num_words) for num_words in (3, 4, 12, 12)],
    ]
    texts = [
        "\n".join(
            rng.choice([*line_pool, *line_pool[-1:] * 4, random_sentence(rng)])
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(200)
    ]
    rows = [
        *enumerate(texts + texts[:20]),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        *edge_case_rows(),
    ]
    expected = brute_force_deduplicate_lines(
        sort_in_corpus_order(spark, rows), min_lines, min_chars
    )

    result_df = remove_repeated_lines(documents(spark, rows), min_lines, min_chars)
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_nulls_last(
        (row[0], expected[row]) for row in rows
    )
    assert 50 < sum(expected[row] != row[1] for row in rows) < len(rows)
    assert_extra_columns_preserved(result_df)


def test_reports_run_as_one_span_and_removes_short_duplicate_lines(spark):
    long_line = "a line that is long enough to count as a repeat all by itself"
    rows = [
        (1, f"{long_line}\nEnd."),
        (2, f"own\n{long_line}\n\nEnd.\nmore"),
        (3, "End."),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string").selectExpr(
        "*", "'clash' AS Removed"
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == ["doc_id", "text", "removed"]
    assert collect_sorted_rows(result_df) == [
        (*rows[0], []),
        (2, "own\nmore", [{"start": 1, "end": 4}]),
        (3, "", [{"start": 0, "end": 1}]),
    ]


def test_keeps_short_footer_only_in_first_document(spark):
    # The footer is synthetic test data.
    footer = "Thanks for reading our letter."
    rows = [(doc_id, f"head {doc_id}\n{footer}\ntail {doc_id}") for doc_id in range(40)]
    result_df = remove_repeated_lines(documents(spark, rows))
    rows_without_footer = [
        (doc_id, f"head {doc_id}\ntail {doc_id}") for doc_id in range(1, 40)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        *rows_without_footer,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
