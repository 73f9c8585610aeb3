"""Tokenization of text lines into words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import utc_day
from keytally.functions.text import ASCII_WORD, tokenize


def words(
    lines: DataFrame, word_chars: str = ASCII_WORD, drop_empty: bool = True
) -> DataFrame:
    """Explode lines into one row per ``word`` occurrence, with the line's ``log_day``."""
    dated_lines = lines.select(utc_day("log_time").alias("log_day"), "msg_value")
    return dated_lines.select(
        "log_day",
        F.explode(tokenize("msg_value", word_chars, drop_empty)).alias("word"),
    )


def daily_counts(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` per ``log_day``."""
    return (
        words(lines).groupBy("log_day", "word").agg(F.count("*").alias("occurrences"))
    )
