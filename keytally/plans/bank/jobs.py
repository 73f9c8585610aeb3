"""Bank transaction producer, streaming balance application and the equivalent batch jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from keytally.operators.records import (
    LOG_ORDER,
    POSITION_COLUMNS,
    drop_null_keys,
    with_source_topic,
)
from keytally.plans.bank import records as bank
from keytally.plans.bank import reports
from keytally.plans.transactions import fail_on_fatal
from keytally.scratch import cached, materialize, release
from keytally.sources.batches import BatchTable
from keytally.sources.topics import FolderTopic, Topic
from keytally.sources.views import KeyedView, ViewSpec
from keytally.streaming.aggregates import compute_updated_totals, per_record_updates
from keytally.streaming.application import Application
from keytally.streaming.ingest import publish_once
from keytally.streaming.quarantine import (
    get_quarantine_table,
    set_aside,
    clear_valid_raw_values,
    usable_records,
)
from keytally.streaming.state import run_with_state

BALANCES = ViewSpec(
    "balances",
    "account string",
    "posting_count bigint, balance bigint, latest_time timestamp",
)

TYPED_SCHEMA = (
    "partition_no int, log_offset bigint, account string, holder_name string, amount int, "
    "event_time timestamp, name_matches boolean"
)
RECOVERED_SCHEMA = "partition_no int, log_offset bigint, account string, amount int, event_time timestamp"
STATEMENT_SCHEMA = (
    "account string, posting_day date, posting_count bigint, deposits bigint, withdrawals bigint, "
    "opening_balance bigint, closing_balance bigint"
)


def publish_transactions(outbox: DataFrame, topic: Topic) -> None:
    """Publish each outbox message once, as JSON keyed by account."""
    publish_once(outbox, bank.encode_sends, topic)


def keep_balances(
    app: Application,
    records: DataFrame,
    output: Topic,
    strict: bool = False,
    any_order: bool = False,
) -> None:
    """Maintain the ``BALANCES`` view and publish one update per posting.

    Invalid records are quarantined. With ``strict``, a malformed payload fails the job instead. A posting
    that arrives out of log order also fails the job; set ``any_order`` to allow it when only totals matter.
    """
    balances = app.view(BALANCES)
    quarantine = get_quarantine_table(app)

    def process_batch(
        batch_df: DataFrame, state_df: DataFrame, batch_name: str
    ) -> None:
        postings = set_aside(batch_df, quarantine, batch_name).drop("msg_key")
        with per_record_updates(
            balances, postings, state_df, bank.balance_measures(), batch_name, any_order
        ) as updates:
            output.publish(bank.encode_updates(updates), batch_name, LOG_ORDER)

    decoded = bank.decode(with_source_topic(records)).drop("holder_name")
    validated = fail_on_fatal(decoded) if strict else decoded
    run_with_state(
        app,
        balances,
        clear_valid_raw_values(validated),
        process_batch,
        asked=bank.with_account(drop_null_keys(records)),
    )


def merge_balances(balances: KeyedView, records: DataFrame, batch_name: str) -> bool:
    """Merge a batch of records into the stored balances. Return False if ``batch_name`` was already applied."""
    with cached(
        bank.postings(records).select("account", "amount", "event_time")
    ) as postings:
        return _upsert_balances(balances, postings, batch_name)


def load_balances(app: Application, records: DataFrame, batch_name: str) -> None:
    """Idempotently merge a batch into the application's ``BALANCES`` and quarantine invalid records."""
    with usable_records(
        bank.decode(records), get_quarantine_table(app), batch_name
    ) as postings:
        _upsert_balances(app.view(BALANCES), postings, batch_name)


def replay_quarantine(
    app: Application, repair: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``repair`` on the quarantined records and apply the resulting valid postings to the balances.

    Applied records are removed from quarantine. They are staged first, and each staged batch is applied under
    its own name, so retries are idempotent. Returns all postings recovered so far. The stream must have
    stopped cleanly, because a replayed micro-batch would not see these updates.
    """
    balances = app.view(BALANCES)
    quarantine = get_quarantine_table(app)
    recovered = app.table("recovered", RECOVERED_SCHEMA)
    recovered.append_missing(bank.postings(repair(quarantine.read())), POSITION_COLUMNS)
    for batch_no in range(recovered.count()):
        _upsert_balances(
            balances, recovered.read_numbered([batch_no]), f"recovered-{batch_no}"
        )
    quarantine.replace(
        quarantine.read().join(recovered.read(), list(POSITION_COLUMNS), "left_anti")
    )
    return recovered.read()


def rebuild_updates(records: DataFrame, output: FolderTopic) -> None:
    """Backfill a new topic with the updates that the balance application would publish for ``records``.

    Rerunning with the same records is a no-op; rerunning with different records raises ``FileExistsError``.
    """
    batch_name = output.sole_origin(records)
    updates = materialize(reports.running_balances(records))
    output.publish(bank.encode_updates(updates), batch_name, LOG_ORDER)
    release(updates)


def write_typed_transactions(app: Application, records: DataFrame) -> BatchTable:
    """Idempotently append valid payloads to a typed table and quarantine the rest. Return the table."""
    typed_table = app.table("bank_transactions", TYPED_SCHEMA)
    with usable_records(
        bank.decode(records, need_key=False), get_quarantine_table(app)
    ) as valid_df:
        typed_table.append_missing(
            valid_df.selectExpr(
                "*", "coalesce(account = holder_name, false) AS name_matches"
            ),
            POSITION_COLUMNS,
        )
    return typed_table


def write_statements(records: DataFrame, path: str) -> DataFrame:
    """Write and return the daily statements, partitioned by day, overwriting any previous output."""
    statements = BatchTable(
        records.sparkSession, path, STATEMENT_SCHEMA, layout=["posting_day"]
    )
    statements.replace(
        reports.daily_statements(records).hint("rebalance", "posting_day")
    )
    return statements.read()


def _upsert_balances(balances: KeyedView, postings: DataFrame, batch_name: str) -> bool:
    if balances.holds(batch_name):
        return False
    state_df = balances.before(batch_name, postings.select("account"))
    return balances.upsert(
        compute_updated_totals(
            postings, state_df, balances.keys, bank.balance_measures()
        ),
        batch_name,
    )
