"""Queries over ``text_lines`` and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.operators.records import TIME_ORDER
from keytally.operators.sketches import CountMin
from keytally.plans.words import jobs, reports, subjects
from keytally.plans.words.records import words
from keytally.scratch import materialize, new_scratch_path
from keytally.sources.batches import BatchTable
from keytally.sources.catalog import table
from keytally.streaming.aggregates import with_published_count
from keytally.streaming.application import Application


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's all-time streaming count, alongside the last published count.

    The view and the output topic are written separately, so returning both verifies that consumers see
    counts consistent with the job's state.
    """
    app = Application.fresh(spark, "word-count")
    output = app.topic("word_counts", value_type="binary")
    jobs.count_words(app, table(spark, data_dir, "text_lines").stream(), output)
    return with_published_count(app.view(jobs.WORD_COUNTS), output)


def word_count_coalesced_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count changelog produced by flushing once per day.

    Consumers receive one update per word per day, regardless of how often the word occurred.
    """
    app = Application.fresh(spark, "word-flushes")
    lines = table(spark, data_dir, "text_lines").stream_in_order(TIME_ORDER)
    return jobs.flush_counts_daily(app, lines, input_ends=True).read()


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stream's most frequent words using fixed-size state.

    Use this when the vocabulary is too large to count exactly. Every word with at least 0.2% of all
    occurrences is included.
    """
    app = Application.fresh(spark, "frequent-words")
    jobs.track_frequent_words(app, table(spark, data_dir, "text_lines").stream())
    return jobs.frequent_words(app)


def approx_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's frequency from a persisted, fixed-size Count-Min sketch.

    The sketch is small enough to distribute to any service that needs lookups, and it never underestimates.
    """
    vocabulary = materialize(
        words(table(spark, data_dir, "text_lines").read()).groupBy("word").count()
    )
    count_min = CountMin()
    sketch_table = BatchTable(
        spark, new_scratch_path(spark, "word-sketch"), CountMin.SCHEMA
    )
    sketch_table.append(count_min.build(vocabulary, "word"))
    sketch = sketch_table.read_last()
    return count_min.estimate(sketch, vocabulary, "word").withColumn(
        "total_words", count_min.total(sketch)
    )


def daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per day.

    Shares are relative to the day's total word count, so days with different volumes are comparable.
    """
    return reports.top_words_by_day(table(spark, data_dir, "text_lines").read())


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose count spikes day over day.

    Spikes indicate new events that all-time counts are slow to reflect.
    """
    return reports.surging_words(table(spark, data_dir, "text_lines").read())


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language in the stored documents, using Unicode-aware tokenization.

    Document frequency distinguishes widely used words from those repeated within a single document.
    """
    return reports.words_by_language(table(spark, data_dir, "documents").read_spread())


def line_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the text lines into subjects and return the top words for each.

    Useful for initial exploration of an unlabelled text stream.
    """
    lines = table(spark, data_dir, "text_lines").read_spread()
    return subjects.top_words_by_subject(subjects.assign_subjects(lines))
