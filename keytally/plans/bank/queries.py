"""Queries over ``bank_transactions`` and ``bank_outbox``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.instants import parse_instant
from keytally.operators.records import (
    LOG_ORDER,
    POSITION_COLUMNS,
    TIME_ORDER,
    as_table,
    source_position_columns,
    drop_null_keys,
)
from keytally.plans.bank import alerts, clusters, jobs, reports
from keytally.plans.bank.records import CAUSE_HEADERS, decode_updates, repair_times
from keytally.plans.periods import CUTOVER_TIME
from keytally.scratch import materialize, new_scratch_path
from keytally.sources.catalog import table
from keytally.sources.tables import ParquetTable
from keytally.streaming.application import Application
from keytally.streaming.ingest import SEND_ID_HEADER, UPDATE_HEADERS, drop_redeliveries
from keytally.streaming.quarantine import get_quarantine_table
from keytally.streaming.replay import simulate_crash_recovery, split_at_time


def bank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's streamed posting count, balance and latest time, joined to its last update.

    Every posting is counted exactly once, and the last published JSON matches the stored row.
    """
    app = Application.fresh(spark, "bank-balance")
    output = app.topic("balance_updates")
    jobs.keep_balances(
        app,
        _transactions_table(spark, data_dir).stream_in_order(LOG_ORDER),
        output,
        any_order=True,
    )
    latest_updates = as_table(output.read()).selectExpr(
        "msg_key AS account", "msg_value"
    )
    return app.view(jobs.BALANCES).read().join(latest_updates, "account", "left")


def changelog_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published balance update with the partition and offset of its source posting."""
    app = Application.fresh(spark, "bank-updates")
    output = app.topic("balance_updates", headers=CAUSE_HEADERS)
    jobs.keep_balances(
        app, _transactions_table(spark, data_dir).stream_in_order(LOG_ORDER), output
    )
    return output.read().select(*source_position_columns(), "msg_key", "msg_value")


def bank_balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the balance output topic in batch and return the running totals after each posting.

    Use it to restore a lost output topic, or to seed a new consumer, without running the stream.
    """
    output = Application.fresh(spark, "bank-rebuild").topic(
        "balance_updates", headers=CAUSE_HEADERS
    )
    jobs.rebuild_updates(_transactions_table(spark, data_dir).read(), output)
    return decode_updates(output.read()).select(
        *source_position_columns(),
        "account",
        "amount",
        "posting_count",
        "balance",
        parse_instant(F.col("latest_time")).alias("latest_time"),
    )


def exactly_once_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the output topic per account after a simulated crash and restart of the balance job.

    If no updates were lost or duplicated, the three counts are equal for every account.
    """
    app = Application.fresh(spark, "bank-recovery")
    records = _transactions_table(spark, data_dir).read()
    simulate_crash_recovery(
        app,
        records,
        lambda run_app, stream: jobs.keep_balances(
            run_app, stream, run_app.topic("balance_updates")
        ),
    )
    return (
        decode_updates(app.topic("balance_updates").read())
        .groupBy("account")
        .agg(
            F.count("*").alias("updates"),
            F.count_distinct("posting_count").alias("distinct_counts"),
            F.max("posting_count").alias("highest_count"),
            F.max_by("balance", "posting_count").alias("balance"),
        )
    )


def exactly_once_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated balance updates that a consumer reads from an at-least-once topic.

    The balance job crashes and resends one batch, as it would to a broker. The consumer identifies duplicates
    by their headers. ``deliveries`` is the number of copies of each update in the topic.
    """
    app = Application.fresh(spark, "bank-delivery")
    sent_topic = app.topic(
        "balance_updates", headers=UPDATE_HEADERS, keeps_repeats=True
    )
    received_topic = app.topic("received", headers=UPDATE_HEADERS)
    records = _transactions_table(spark, data_dir).read()
    simulate_crash_recovery(
        app.part("sender"),
        records,
        lambda run_app, stream: jobs.keep_balances(run_app, stream, sent_topic),
    )
    app.part("reader").append_files(
        "drop_repeats", drop_redeliveries(sent_topic.stream()), received_topic.path
    )
    delivery_counts = (
        sent_topic.read()
        .groupBy(*source_position_columns())
        .agg(F.count("*").alias("deliveries"))
    )
    updates = decode_updates(received_topic.read()).select(
        *source_position_columns(), "account", "posting_count", "balance"
    )
    return updates.join(delivery_counts, list(POSITION_COLUMNS))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance before and after replaying quarantined records with misformatted timestamps.

    This recovers postings rejected for a producer's formatting error without rereading the topic.
    """
    app = Application.fresh(spark, "bank-replay")
    balances = app.view(jobs.BALANCES)
    jobs.load_balances(app, _transactions_table(spark, data_dir).read(), "history")
    old_balances = balances.read().selectExpr("account", "balance AS old_balance")
    recovered_counts = (
        jobs.replay_quarantine(app, repair_times)
        .groupBy("account")
        .agg(F.count("*").alias("recovered"))
    )
    rejected_by_account = drop_null_keys(get_quarantine_table(app).read()).groupBy(
        F.col("msg_key").alias("account")
    )
    comparison = (
        balances.read()
        .join(old_balances, "account", "left")
        .join(recovered_counts, "account", "left")
    )
    all_accounts = comparison.join(
        rejected_by_account.agg(F.count("*").alias("still_rejected")), "account", "full"
    ).fillna(0)
    return all_accounts.select(
        "account",
        "old_balance",
        "recovered",
        "posting_count",
        "balance",
        "latest_time",
        "still_rejected",
    )


def publish_bank_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each bank outbox message once and return the resulting records.

    Publishing a retry as a second record would apply the transaction twice.
    """
    topic = Application.fresh(spark, "bank-sender").topic(
        "bank_transactions", headers=SEND_ID_HEADER
    )
    jobs.publish_transactions(table(spark, data_dir, "bank_outbox").read(), topic)
    return topic.read().select("send_id", "msg_key", "msg_value")


def bank_outbox_to_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: outbox, input topic, balance application, output topic read as a table.

    This shows that the producer, application and consumer agree on keys and payloads.
    """
    app = Application.fresh(spark, "bank-chain")
    transactions = app.topic("bank_transactions", headers=SEND_ID_HEADER)
    output = app.topic("balance_updates")
    jobs.publish_transactions(
        table(spark, data_dir, "bank_outbox").read(), transactions
    )
    jobs.keep_balances(app, transactions.stream(), output)
    return decode_updates(as_table(output.read())).select(
        "account", "posting_count", "balance", "latest_time"
    )


def decode_bank_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into a typed table that flags whether each payload's name matches its key.

    Analysts can query columns instead of JSON. Records that cannot be decoded are quarantined.
    """
    app = Application.fresh(spark, "bank-decode")
    return jobs.write_typed_transactions(
        app, _transactions_table(spark, data_dir).read()
    ).read()


def balance_incremental_merge(
    spark: SparkSession, data_dir: str, cutover_time: datetime = CUTOVER_TIME
) -> DataFrame:
    """Return the stored balances before and after merging the records since ``cutover_time``.

    This suits a nightly load, whose cost should scale with the new records rather than the full history.
    """
    balances = Application.fresh(spark, "bank-merge").view(jobs.BALANCES)
    history, new_records = split_at_time(
        _transactions_table(spark, data_dir).read(), cutover_time
    )
    jobs.merge_balances(balances, history, "history")
    old_balances = balances.read().selectExpr(
        "account", "posting_count AS old_count", "balance AS old_balance"
    )
    jobs.merge_balances(balances, new_records, "later")
    comparison = (
        balances.read()
        .join(old_balances, "account", "left")
        .fillna({"old_count": 0, "old_balance": 0})
    )
    action = (
        F.when(F.col("old_count") == 0, "inserted")
        .when(F.col("old_count") == F.col("posting_count"), "untouched")
        .otherwise("updated")
    )
    return comparison.select(
        "account",
        "old_count",
        "old_balance",
        "posting_count",
        "balance",
        "latest_time",
        action.alias("action"),
    )


def custom_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance when postings that would overdraw it are declined.

    Whether a posting is accepted depends on all earlier decisions, so no built-in aggregate can compute
    this.
    """
    return reports.balances_without_overdraft(
        _transactions_table(spark, data_dir).read()
    )


def unusual_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streamed postings more than four standard deviations from their account's prior mean.

    Each account has its own baseline, which requires at least ten postings that are not all equal.
    """
    app = Application.fresh(spark, "amount-alerts")
    return alerts.flag_unusual_amounts(
        app, _transactions_table(spark, data_dir).stream_in_order(LOG_ORDER)
    ).read()


def idle_account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of account inactivity longer than a day, with the balance during each period.

    Alerts are emitted without waiting for the account's next posting; ``resumed_at`` is null until it arrives.
    """
    app = Application.fresh(spark, "idle-alerts")
    alerts.flag_idle_accounts(
        app, _transactions_table(spark, data_dir).stream_in_order(TIME_ORDER)
    )
    return app.view(alerts.IDLE_ALERTS).read()


def account_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of each account's amounts.

    They provide a per-account baseline for setting limits and alert thresholds.
    """
    return reports.amount_profiles(_transactions_table(spark, data_dir).read())


def daily_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statements per account, assigning late transactions to their event date.

    A backdated posting changes every later opening balance, so each run recomputes all days.
    """
    return jobs.write_statements(
        _transactions_table(spark, data_dir).read(),
        new_scratch_path(spark, "statements"),
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which an account's running balance stays negative.

    The final balance alone does not show how often or by how much an account was overdrawn.
    """
    return reports.overdrafts(_transactions_table(spark, data_dir).read())


def balance_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts whose running balance would overflow a 32-bit integer.

    Run it before migrating from a 32-bit system to see which balances will differ and by how much.
    """
    return reports.overflowing_balances(_transactions_table(spark, data_dir).read())


def duplicate_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate transactions.

    Identical payloads may be legitimate, so they still count towards balances and are listed here for
    manual review.
    """
    return reports.find_duplicate_payloads(_transactions_table(spark, data_dir).read())


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by the names on their transactions and compute each group's total balance.

    One holder may own several accounts, and the group balance is the total exposure to that holder.
    """
    return reports.account_groups(_transactions_table(spark, data_dir).read())


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a four-cluster model and return each account with its features and assigned cluster.

    The model is saved so that new accounts can be assigned to the same clusters.
    """
    features = materialize(
        clusters.account_features(_transactions_table(spark, data_dir).read())
    )
    model_path = new_scratch_path(spark, "account-clusters")
    clusters.train_cluster_model(features, model_path)
    return clusters.assign_clusters(features, model_path)


def _transactions_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    return table(spark, data_dir, "bank_transactions")
