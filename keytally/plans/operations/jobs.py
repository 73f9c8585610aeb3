"""Jobs that span multiple topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.instants import utc_day
from keytally.operators.records import POSITION_COLUMNS, repartition_for_write
from keytally.plans.bank.jobs import keep_balances
from keytally.plans.operations.reports import find_rejected_records
from keytally.plans.pages.jobs import count_page_views
from keytally.plans.payments.jobs import keep_statistics
from keytally.plans.votes.jobs import count_favorite_colors
from keytally.plans.words.jobs import count_words
from keytally.sources.batches import BatchTable
from keytally.sources.catalog import union_sources
from keytally.sources.topics import Topic, record_schema
from keytally.streaming.application import Application

ARCHIVE_SCHEMA = record_schema(headers="source string, log_day date")
DEAD_LETTER_SCHEMA = "source string, partition_no int, log_offset bigint, msg_key string, msg_value string, reason string"
# Maps each application's output topic to its value type.
OUTPUT_TOPICS = {
    "word_counts": "binary",
    "color_counts": "binary",
    "balance_updates": "string",
    "statistics_updates": "string",
    "page_counts": "binary",
}


def run_applications(
    app: Application, streams: Mapping[str, DataFrame], outputs: Mapping[str, Topic]
) -> None:
    """Start the five applications on the named input streams, each with its own state subdirectory."""
    count_words(app.part("word-count"), streams["text_lines"], outputs["word_counts"])
    count_favorite_colors(
        app.part("favorite-color"), streams["color_votes"], outputs["color_counts"]
    )
    keep_balances(
        app.part("bank-balance"),
        streams["bank_transactions"],
        outputs["balance_updates"],
    )
    keep_statistics(
        app.part("transaction-stats"),
        streams["payment_transactions"],
        outputs["statistics_updates"],
    )
    count_page_views(
        app.part("page-views"), streams["page_views"], [outputs["page_counts"]]
    )


def archive_topics(
    app: Application, streams: Mapping[str, DataFrame], path: str
) -> None:
    """Append all raw records from the named streams to an archive partitioned by source and day."""
    records = union_sources(streams).withColumn("log_day", utc_day("log_time"))
    app.append_files(
        "archive",
        repartition_for_write(records, "source", "log_day"),
        path,
        layout=["source", "log_day"],
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived records. Filters on ``source`` or ``log_day`` use partition pruning."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def collect_dead_letters(
    spark: SparkSession, topics: Mapping[str, DataFrame], path: str
) -> DataFrame:
    """Append rejected records not yet in the dead-letter table at ``path``, and return the full table."""
    dead_letters = BatchTable(
        spark, path, DEAD_LETTER_SCHEMA, layout=["source", "reason"]
    )
    dead_letters.append_missing(
        find_rejected_records(topics), ["source", *POSITION_COLUMNS]
    )
    return dead_letters.read()


def copy_new_records(
    app: Application, records: DataFrame, run_no: int = 1
) -> DataFrame:
    """Copy the records that ``app`` has not yet consumed. Return all copies so far, each with its ``run_no``."""
    output = app.topic("copies", headers="run_no int")
    app.append_files("copy", records.withColumn("run_no", F.lit(run_no)), output.path)
    return output.read()
