"""Queries over the input topics of all five applications."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.counts import decode_count
from keytally.operators.records import LOG_ORDER, as_table
from keytally.plans.operations import jobs, reports
from keytally.plans.periods import CUTOVER_TIME
from keytally.scratch import new_scratch_path
from keytally.sources.catalog import APPLICATION_TOPICS, union_sources, table
from keytally.streaming.application import Application
from keytally.streaming.replay import split_at_time


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five topics into an archive and summarize its contents.

    Topic retention is limited, so the archive keeps the raw records for replay. Use the summary to check
    that it is complete.
    """
    app = Application.fresh(spark, "archive")
    jobs.archive_topics(app, _read_streams(spark, data_dir), f"{app.folder}/archive")
    return reports.summarize_archive(jobs.read_archive(spark, f"{app.folder}/archive"))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table: every record that an application rejects, with the reason.

    Raw values, partitions and offsets are kept, so a faulty producer can be traced and its records resent.
    """
    return jobs.collect_dead_letters(
        spark, _read_topics(spark, data_dir), new_scratch_path(spark, "dead-letters")
    )


def strict_decode_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset in each transaction partition where a strict consumer would fail on a malformed payload.

    Check this before enabling strict mode: one bad record blocks all subsequent records.
    """
    return reports.find_strict_decode_stops(
        _read_topics(spark, data_dir, ("bank_transactions", "payment_transactions"))
    )


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offset gaps, key cardinality and hottest key, for sizing a job's state."""
    return reports.partition_health(union_sources(_read_topics(spark, data_dir)))


def lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of record lateness per topic, for choosing a grace period."""
    return reports.lateness_distribution(union_sources(_read_topics(spark, data_dir)))


def split_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts, IDs and users whose records span multiple partitions of a keyed topic."""
    keyed_topics = (
        "bank_transactions",
        "payment_transactions",
        "page_views",
        "user_themes",
    )
    return reports.find_split_keys(
        union_sources(_read_topics(spark, data_dir, keyed_topics))
    )


def state_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new state keys per application and day. Keys never expire, so this determines storage needs."""
    return reports.state_growth(_read_topics(spark, data_dir))


def replay_and_resume(
    spark: SparkSession, data_dir: str, cutover_time: datetime = CUTOVER_TIME
) -> DataFrame:
    """Return the offset ranges that four consumer runs read from each partition of a growing payment topic.

    Runs 1 and 2 each read a new batch, run 3 finds no new records, and run 4 replays as a new consumer.
    """
    payments = table(spark, data_dir, "payment_transactions").read()
    app = Application.fresh(spark, "replay")
    topic = app.topic("payments")
    consumer = app.part("consumer")
    for run_no, batch_df in enumerate(split_at_time(payments, cutover_time), start=1):
        topic.append(batch_df)
        jobs.copy_new_records(consumer, topic.stream(), run_no)
    resumed = jobs.copy_new_records(consumer, topic.stream(), run_no=3)
    replayed = jobs.copy_new_records(app.part("new-consumer"), topic.stream(), run_no=4)

    run_partitions = (
        payments.select("partition_no")
        .distinct()
        .withColumn("run_no", F.explode(F.lit([1, 2, 3, 4])))
    )
    consumed = resumed.union(replayed).unionByName(
        run_partitions, allowMissingColumns=True
    )
    return consumed.groupBy("run_no", "partition_no").agg(
        *reports.offset_range_aggregates()
    )


def live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five applications concurrently with a fixed flush interval until they have caught up.

    This is the ``run-all`` command over folder topics. Returns the latest value per key in each output
    topic: a ``count`` and, for balances and statistics, the ``total`` of the amounts.
    """
    streams = _read_streams(spark, data_dir)
    for name in ("bank_transactions", "payment_transactions"):
        streams[name] = table(spark, data_dir, name).stream_in_order(LOG_ORDER)
    with Application.fresh(spark, "live-run", flush_interval="500 milliseconds") as app:
        outputs = {
            name: app.topic(name, value_type=value_type)
            for name, value_type in jobs.OUTPUT_TOPICS.items()
        }
        jobs.run_applications(app, streams, outputs)
        app.catch_up()

    update = F.from_json("msg_value", "count bigint, balance double, sum double")
    columns_by_type = {
        "binary": [
            decode_count("msg_value").alias("count"),
            F.lit(None).cast("double").alias("total"),
        ],
        "string": [
            update["count"].alias("count"),
            F.coalesce(update["balance"], update["sum"]).alias("total"),
        ],
    }
    latest_by_topic = {
        name: as_table(outputs[name].read()).select(
            "msg_key", *columns_by_type[value_type]
        )
        for name, value_type in jobs.OUTPUT_TOPICS.items()
    }
    return union_sources(latest_by_topic).withColumnRenamed("source", "output_topic")


def _read_topics(
    spark: SparkSession, data_dir: str, names: Sequence[str] = APPLICATION_TOPICS
) -> dict[str, DataFrame]:
    return {name: table(spark, data_dir, name).read() for name in names}


def _read_streams(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: table(spark, data_dir, name).stream() for name in APPLICATION_TOPICS}
