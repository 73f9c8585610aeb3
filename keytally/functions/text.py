"""Word tokenization and delimited field extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters, written as regex character classes without the enclosing brackets.
ASCII_WORD = "a-z0-9_"
UNICODE_WORD = r"\p{L}\p{M}\p{Nd}_"


def tokenize(
    text: Column | str, word_chars: str = ASCII_WORD, drop_empty: bool = False
) -> Column:
    """Lowercase the text and return an array of its maximal runs of ``word_chars``, or null for null input.

    As with splitting on separators, the first token is empty when the text is empty or when a
    separator precedes its first word. That token is kept unless ``drop_empty`` is set. Text that
    consists only of separators has no tokens.
    """
    pattern = f"[{word_chars}]+"
    if not drop_empty:
        pattern += rf"|\A(?=\z|[^{word_chars}]++[{word_chars}])"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def delimited_field(line: Column | str, index: int, delimiter: str = ",") -> Column:
    """Return the field at zero-based ``index`` without unquoting or trimming, or null if out of range."""
    prefix = F.substring_index(line, delimiter, index + 1)
    field = F.substring_index(prefix, delimiter, -1)
    return (
        F.when(prefix != F.substring_index(line, delimiter, index), field)
        if index
        else field
    )
