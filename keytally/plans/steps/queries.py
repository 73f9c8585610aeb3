"""Each query applies one step of an application to a whole topic.

They answer questions such as "which lines does the colour filter drop?" or "how is this amount
parsed?", and double as short examples of the building blocks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.functions import payloads, text
from keytally.functions.counts import decode_count
from keytally.functions.instants import format_instant, parse_instant
from keytally.operators.aggregates import aggregate, count
from keytally.operators.records import (
    LOG_ORDER,
    POSITION_COLUMNS,
    SOURCE_HEADERS,
    source_position_columns,
    evaluate_once,
    explode_values,
    drop_null_keys,
    map_records,
    with_source_position,
)
from keytally.plans.bank import records as bank
from keytally.plans.operations.jobs import copy_new_records
from keytally.plans.pages import records as page
from keytally.plans.payments import records as payment
from keytally.plans.payments.reports import statistics
from keytally.plans.periods import CUTOVER_TIME
from keytally.plans.votes import records as vote
from keytally.plans.words.jobs import count_words
from keytally.sources.catalog import union_sources, table
from keytally.streaming.application import Application
from keytally.streaming.replay import split_at_time

_RECORD_COLUMNS = (*POSITION_COLUMNS, "msg_key", "msg_value")


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text topic as a new streaming consumer, starting from the earliest offset."""
    app = Application.fresh(spark, "text-consumer")
    return copy_new_records(app, table(spark, data_dir, "text_lines").stream()).drop(
        "run_no"
    )


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the theme stream to a new topic and return the records with their source positions."""
    app = Application.fresh(spark, "theme-mirror")
    mirror = app.topic("user_themes", headers=SOURCE_HEADERS)
    records = with_source_position(
        table(spark, data_dir, "user_themes").stream_in_order(LOG_ORDER)
    )
    app.run(
        "mirror",
        records,
        lambda batch, origin: mirror.publish(batch, origin, LOG_ORDER),
        cache=True,
    )
    return mirror.read().select(
        *source_position_columns(), "log_time", "msg_key", "msg_value"
    )


def changelog_coalesced(
    spark: SparkSession, data_dir: str, cutover_time: datetime = CUTOVER_TIME
) -> DataFrame:
    """Return the word count changelog after two flushes, each emitting at most one update per word."""
    app = Application.fresh(spark, "word-updates")
    input_topic = app.topic("text_lines")
    output_topic = app.topic("word_counts", value_type="binary")
    for batch in split_at_time(
        _read_table(spark, data_dir, "text_lines"), cutover_time
    ):
        input_topic.append(batch)
        count_words(app, input_topic.stream(), output_topic)
    return output_topic.read().select(
        F.col("msg_key").alias("word"),
        F.row_number()
        .over(Window.partitionBy("msg_key").orderBy("log_offset"))
        .alias("update_no"),
        decode_count("msg_value").alias("occurrences"),
    )


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both transaction topics into one typed table, using each application's amount parser."""
    decoded = {
        "bank_transactions": bank.decode(
            _read_table(spark, data_dir, "bank_transactions"), need_key=False
        ),
        "payment_transactions": payment.decode(
            _read_table(spark, data_dir, "payment_transactions"), need_key=False
        ),
    }
    columns = [
        *POSITION_COLUMNS,
        "msg_key",
        F.col("amount").cast("double"),
        "event_time",
    ]
    return union_sources(
        {
            name: df.filter("reason IS NULL").select(columns)
            for name, df in decoded.items()
        }
    )


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote lines that contain a comma."""
    return vote.filter_delimited_lines(
        _read_table(spark, data_dir, "color_votes")
    ).select(*_RECORD_COLUMNS)


def select_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the comma-delimited vote lines by user."""
    return map_records(
        filter_contains(spark, data_dir), key=text.delimited_field("msg_value", 0)
    )


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each rekeyed vote's value with its colour, without validating the colour."""
    return map_records(
        select_key(spark, data_dir), value=text.delimited_field("msg_value", 1)
    )


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the votes for an allowed colour, keyed by user."""
    return vote.key_votes_by_user(_read_table(spark, data_dir, "color_votes")).select(
        *_RECORD_COLUMNS
    )


def delimited_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first two fields of every vote line. Missing fields are null."""
    fields = [
        text.delimited_field("msg_value", index).alias(name)
        for index, name in enumerate(("user_id", "color"))
    ]
    return _read_table(spark, data_dir, "color_votes").select(
        *POSITION_COLUMNS, *fields
    )


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views whose duration exceeds the threshold."""
    return page.long_views(_read_table(spark, data_dir, "page_views")).drop("log_time")


def map_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the views that exceed the duration threshold by page, with a placeholder value."""
    return page.key_by_page(
        page.long_views(_read_table(spark, data_dir, "page_views"))
    ).select(*_RECORD_COLUMNS)


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every text line to lowercase."""
    return map_records(
        _read_table(spark, data_dir, "text_lines"), value=F.lower("msg_value")
    ).select(*_RECORD_COLUMNS)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text line's token count and its tokens joined by single spaces."""
    lines = _read_table(spark, data_dir, "text_lines").withColumn(
        "tokens", text.tokenize("msg_value")
    )
    return lines.selectExpr(
        *POSITION_COLUMNS,
        "array_size(tokens) AS token_count",
        "array_join(tokens, ' ') AS tokens",
    )


def flat_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each text line into one record per token, preserving the line's key."""
    tokens = explode_values(
        _read_table(spark, data_dir, "text_lines"), text.tokenize("msg_value")
    )
    return tokens.select(*_RECORD_COLUMNS, "value_no")


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of every JSON object in the bank topic, parsing the amount as both int and double."""
    amount = F.col("fields.amount")
    return _read_bank_fields(spark, data_dir).select(
        *POSITION_COLUMNS,
        F.col("fields.name").alias("name_text"),
        F.when(amount.isNotNull(), payloads.as_int(amount)).alias("amount_int"),
        F.when(amount.isNotNull(), payloads.as_double(amount)).alias("amount_double"),
        F.col("fields.time").alias("time_text"),
    )


def iso_to_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each bank payload's timestamp to epoch milliseconds, or null if it is invalid."""
    timestamps = _read_bank_fields(spark, data_dir).select(
        *POSITION_COLUMNS, F.col("fields.time").alias("time_text")
    )
    return timestamps.withColumn(
        "epoch_millis", F.unix_millis(parse_instant(F.col("time_text")))
    )


def epoch_millis_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank record's log time as epoch milliseconds and in the ISO 8601 format used by payloads."""
    millis_df = _read_table(spark, data_dir, "bank_transactions").selectExpr(
        *POSITION_COLUMNS, "unix_millis(log_time) AS epoch_millis"
    )
    return millis_df.withColumn(
        "time_text", format_instant(F.timestamp_millis("epoch_millis"))
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-view records per user, excluding records with a null key or value."""
    records = drop_null_keys(_read_table(spark, data_dir, "page_views")).filter(
        "msg_value IS NOT NULL"
    )
    return aggregate(records, ["msg_key"], {"records": count()})


def aggregate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance application's result in one batch pass."""
    postings = bank.postings(_read_table(spark, data_dir, "bank_transactions"))
    return aggregate(postings, ["account"], bank.balance_measures())


def sum_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts per account, truncating each to an integer first."""
    return aggregate_by_key(spark, data_dir).select("account", "balance")


def latest_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event time per account, with the Unix epoch as a lower bound."""
    return aggregate_by_key(spark, data_dir).select("account", "latest_time")


def sum_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts per transaction ID."""
    return _compute_statistic(spark, data_dir, "sum_amount")


def avg_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount per transaction ID."""
    return _compute_statistic(spark, data_dir, "avg_amount")


def max_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum amount per transaction ID, seeded with 0."""
    return _compute_statistic(spark, data_dir, "max_amount")


def min_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum amount per transaction ID, seeded with 0."""
    return _compute_statistic(spark, data_dir, "min_amount")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table(spark, data_dir, name).read()


def _read_bank_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = payloads.parse_json_fields("msg_value", bank.TRANSACTION_FIELDS)
    return evaluate_once(
        _read_table(spark, data_dir, "bank_transactions"), "fields", fields
    ).filter("fields IS NOT NULL")


def _compute_statistic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return statistics(_read_table(spark, data_dir, "payment_transactions")).select(
        "transaction_id", name
    )
