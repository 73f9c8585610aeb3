"""Test sentence span deduplication against a brute-force reference."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from keytally.llm.dedup.sentences import (
    SpanRule,
    remove_repeated_spans,
    sentence_bounds,
)
from tests.builders import collect_as_dict, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    sort_nulls_last,
    documents,
    sort_in_corpus_order,
    edge_case_rows,
    random_prose,
    random_sentence,
)


def split_into_sentences(text: str) -> list[bytes]:
    data = text.encode()
    return [data[start:end] for start, end in pairwise(sentence_bounds(data))]


def brute_force_deduplicate_sentences(
    ordered_rows: list[tuple], rule: SpanRule
) -> dict[tuple, str | None]:
    """Deduplicate by checking every span of up to 20 sentences, not just the shortest qualifying spans."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        sentences, removed_indices = split_into_sentences(text or ""), set()
        for start in range(len(sentences)):
            for stop in range(start + 1, min(start + 20, len(sentences)) + 1):
                span = tuple(sentence.strip() for sentence in sentences[start:stop])
                size = sum(map(len, span))
                if span in seen and (
                    size >= rule.long_bytes
                    or len(span) >= rule.sentences
                    and size >= rule.min_bytes
                ):
                    removed_indices.update(range(start, stop))
                seen.add(span)
        deduplicated = b"".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        results[doc_id, text] = text and deduplicated.decode()
    return results


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    sentences = [
        "\n Pi is 3.14 at a.b/c?d. ",
        'He said "No!"  ',
        "heading\n\n",
        "Well... ",
        "文。",
        "open end",
    ]
    assert split_into_sentences("".join(sentences)) == [
        sentence.encode() for sentence in sentences
    ]
    assert split_into_sentences("") == [] and split_into_sentences(" \n") == [b" \n"]


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(min_bytes=100), SpanRule(2, 1, 10**6)]
)
def test_removes_duplicate_spans_after_first_occurrence(spark, rule):
    rng = random.Random(2)
    pool = [random_sentence(rng, n_words) for n_words in (1, 1, 2, 5, 9, 14, 40)]
    separators = [" ", "\n", "  "]
    texts = [
        "".join(
            rng.choice([*pool, random_sentence(rng)]) + rng.choice(separators)
            for _ in range(rng.randint(1, 12))
        )
        for _ in range(150)
    ]
    rows = [
        *enumerate(texts + texts[:9]),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        *edge_case_rows(),
    ]
    expected = brute_force_deduplicate_sentences(
        sort_in_corpus_order(spark, rows), rule
    )

    result = remove_repeated_spans(documents(spark, rows), rule)
    assert collect_sorted_rows(result, "doc_id", "text") == sort_nulls_last(
        (row[0], expected[row]) for row in rows
    )
    assert 30 < sum(expected[row] != row[1] for row in rows) < len(rows)
    assert_extra_columns_preserved(result)


def test_removes_long_duplicates_regardless_of_punctuation_and_preserves_unique_text(
    spark,
):
    rng = random.Random(3)
    passages = [
        " ".join(random_sentence(rng, n_words) for _ in range(54 // n_words))
        for n_words in (54, 27, 9, 2)
    ]
    unique_parts = [(random_prose(rng), random_prose(rng)) for _ in range(12)]
    texts = [
        f"{head}\n{passages[i % 4]}\n{tail}"
        for i, (head, tail) in enumerate(unique_parts)
    ]
    result = collect_as_dict(
        remove_repeated_spans(documents(spark, list(enumerate(texts)))),
        "doc_id",
        "text",
        "removed",
    )
    assert [text for text, _ in result.values()] == texts[:4] + [
        f"{head}\n{tail}" for head, tail in unique_parts[4:]
    ]
    (removed_range,) = result[5][1]
    assert (
        texts[5].encode()[removed_range["start"] : removed_range["end"]].decode()
        == f"{passages[1]}\n"
    )


def test_removes_three_short_sentences_when_duplicate_starts_and_ends_mid_sentence(
    spark,
):
    rng = random.Random(5)
    prefix = random_sentence(rng, 25)
    suffix = random_sentence(rng, 25).removesuffix(".")
    middle = " ".join(random_sentence(rng, 2) for _ in range(3))
    texts = [
        f"{unique_word} {prefix} {middle} {suffix} {unique_word}."
        for unique_word in ("One", "Two")
    ]
    result = remove_repeated_spans(documents(spark, list(enumerate(texts))))
    assert len(middle.encode()) < 100
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (0, texts[0]),
        (1, f"Two {prefix} {suffix} Two."),
    ]


def test_plan_uses_shuffled_hash_join_without_sort_or_broadcast(spark, capsys):
    remove_repeated_spans(
        documents(spark, list(enumerate([random_prose(random.Random(4))] * 2)))
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
