"""Tests text statistics against brute force, the label model against known accuracies, and keep/drop decisions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from keytally.llm.quality.label_model import ABSTAIN, BAD, GOOD, LabelModel
from keytally.llm.quality.rules import RULES, score_quality
from tests.builders import collect_as_dict, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    sort_nulls_last,
    documents,
    edge_case_rows,
    random_prose,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_letterless_words",
)


def reference_counts(text: str | None) -> tuple[int, ...]:
    text_bytes = (text or "").encode()
    words = [word.decode() for word in text_bytes.split()]
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(byte in b"#*$%&|<>" for byte in text_bytes),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        sum(not any(map(str.isalpha, word)) for word in words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    tokens = ["a", "a", "a", "b", "é|", "7"]
    texts = [
        "".join(rng.choice(tokens) + rng.choice("   \n\t") for _ in range(size))
        for size in range(80)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    scored_df, _ = score_quality(
        documents(spark, rows).selectExpr("*", "'old' AS n_words")
    )
    assert collect_sorted_rows(scored_df, "doc_id", *COUNT_COLUMNS) == sort_nulls_last(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert scored_df.filter(
        "kept IS NULL OR kept AND base_failed OR n_words = 0 AND NOT base_failed"
    ).isEmpty()
    assert_extra_columns_preserved(scored_df)


def test_label_model_recovers_true_accuracies_without_labels():
    rng = random.Random(2)
    accuracy_on_good = (0.99, 0.95, 0.7, 0.9, 0.98)
    accuracy_on_bad = (0.6, 0.9, 0.8, 0.3, 0.7)

    def sample_votes(label: int) -> tuple[int, ...]:
        accuracies = accuracy_on_good if label == GOOD else accuracy_on_bad
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.2
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        )

    model = LabelModel.fit(
        Counter(
            sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(40_000)
        ),
        rules=5,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert (
        model.probability((GOOD, GOOD, BAD, GOOD, GOOD))
        > 0.9
        > 0.1
        > model.probability((BAD, BAD, 0, 0, 0))
    )


def test_drops_low_quality_documents_and_tolerates_one_weak_bad_vote(spark):
    rng = random.Random(3)
    clean_texts = [random_prose(rng) for _ in range(60)] + [
        random_prose(rng).replace(".\n", "\n").rstrip(".") for _ in range(6)
    ]
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!!! "),
        lambda text: " ".join(word for word in text.split()[:12] for _ in range(3)),
    ]
    corrupted_texts = [
        corrupt(random_prose(rng)) for corrupt in corruptions for _ in range(4)
    ]
    scored_df, _ = score_quality(
        documents(spark, list(enumerate(clean_texts + corrupted_texts)))
    )
    decisions = collect_as_dict(scored_df, "doc_id", "kept", "votes")
    assert [kept for kept, _ in decisions.values()] == [True] * len(clean_texts) + [
        False
    ] * len(corrupted_texts)
    assert BAD in decisions[len(clean_texts) - 1][1]


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(4)
    scored_df, _ = score_quality(
        documents(spark, [(size, random_prose(rng, size)) for size in range(200)])
    )
    assert scored_df.filter("NOT kept").isEmpty()


def test_empty_input_returns_no_rows_and_prior_model(spark):
    scored_df, model = score_quality(documents(spark, []))
    assert scored_df.collect() == []
    assert model.accuracy_on_bad == pytest.approx(
        LabelModel.belief(len(RULES)).accuracy_on_bad
    )
