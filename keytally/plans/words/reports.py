"""Batch reports on word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.text import UNICODE_WORD, tokenize
from keytally.operators.aggregates import top_n_per_group
from keytally.plans.words.records import daily_counts


def top_words_by_day(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequent words per day, with their share of the day's total word count."""
    counts = daily_counts(lines)
    totals = counts.groupBy("log_day").agg(F.sum("occurrences").alias("day_total"))
    top_words = top_n_per_group(
        counts, ["log_day"], [F.desc("occurrences"), "word"], top_n
    )
    return top_words.join(totals, "log_day").selectExpr(
        "log_day", "rank_no", "word", "occurrences", "occurrences / day_total AS share"
    )


def surging_words(
    lines: DataFrame, min_occurrences: int = 5, min_growth: float = 3.0
) -> DataFrame:
    """Return words whose daily count reaches ``min_occurrences`` and ``min_growth * (previous day's count + 1)``.

    Days that follow a day with no text have no baseline and are excluded.
    """
    # Both uses of the counts read the same columns under the same filter, so Spark computes them once.
    counts = daily_counts(lines).filter("log_day IS NOT NULL")
    previous_day_window = (
        Window.partitionBy("word").orderBy(F.unix_date("log_day")).rangeBetween(-1, -1)
    )
    with_growth = counts.withColumn(
        "previous_occurrences",
        F.coalesce(F.sum("occurrences").over(previous_day_window), F.lit(0)),
    ).withColumn("growth", F.col("occurrences") / (F.col("previous_occurrences") + 1))
    surges = with_growth.filter(
        (F.col("occurrences") >= min_occurrences) & (F.col("growth") >= min_growth)
    )
    days_with_text = (
        counts.groupBy("log_day")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 0")
    )
    join_condition = F.date_sub("log_day", 1) == F.col("day")
    return surges.join(
        days_with_text.select(F.col("log_day").alias("day")),
        join_condition,
        "left_semi",
    )


def words_by_language(
    documents: DataFrame, word_chars: str = UNICODE_WORD, drop_empty: bool = True
) -> DataFrame:
    """Compute each word's total count and document frequency per language.

    Words are deduplicated within each document for the document frequency, so no document IDs are shuffled.
    """
    tokens = documents.select(
        "lang", tokenize("text", word_chars, drop_empty).alias("tokens")
    )
    word_arrays = tokens.selectExpr(
        "lang", "stack(2, false, tokens, true, array_distinct(tokens)) AS (once, words)"
    )
    return (
        word_arrays.select("lang", "once", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .agg(
            F.count_if(~F.col("once")).alias("occurrences"),
            F.count_if("once").alias("doc_count"),
        )
    )
