"""Computes text quality signals in a single column expression.

Words are delimited by ASCII whitespace. Lines are delimited by ``\\n``, and blank lines are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytally.llm.support.rows import let

WINDOW_WORDS = 5
_WORD = r"[^\x20\x09-\x0D]+"
# Characters common in markup, navigation menus and spam.
_SYMBOL = r"[#*$%&|<>]"
_NON_LETTER = r"[^\p{L}\p{M}\s]"
_CAPITAL = r"\p{Lu}"
_WORD_WITHOUT_LETTER = r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)"
_TERMINAL_PUNCTUATION = r"""[.!?。！？]["')\]]*\s*\z"""
_ENDING_CHARS = 8


def text_signals(text: Column) -> Column:
    """Return a struct of counts over the full ``text``. All counts are 0 for null or blank text.

    ``n_words``             words
    ``word_chars``          code points in words
    ``n_symbols``           characters among ``#*$%&|<>``
    ``n_dup_lines``         lines that duplicate an earlier line
    ``n_repeat_words``      words covered by repeated 5-grams, including the first occurrence
    ``n_lines``             lines
    ``n_stopped_lines``     lines ending in terminal punctuation
    ``n_distinct_words``    distinct words
    ``n_echo_words``        words equal to the previous word
    ``n_letterless_words``  words without a letter
    ``n_non_letters``       code points in words that are neither letters nor marks
    ``n_capitals``          upper-case letters
    """
    text = F.coalesce(text, F.lit(""))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_signals(words: Column, lines: Column) -> Column:
        punctuated_lines = F.filter(
            lines,
            lambda line: F.right(line, F.lit(_ENDING_CHARS)).rlike(
                _TERMINAL_PUNCTUATION
            ),
        )
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(_SYMBOL),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS,
                let(_word_ngrams(words), _count_repeated_ngram_words),
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_stopped_lines": F.size(punctuated_lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_echo_words": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
            "n_letterless_words": count_matches(_WORD_WITHOUT_LETTER),
            "n_non_letters": count_matches(_NON_LETTER),
            "n_capitals": count_matches(_CAPITAL),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in signals.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_signals(words, lines)),
    )


def _word_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        ),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams in ``windows``. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, index - 1)["words"],
                F.get(sorted_ngrams, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed_ngrams = F.transform(
        windows,
        lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )
