"""Tests for keyed state: per-batch state lookups and out-of-order record handling."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from keytally.operators.aggregates import count
from keytally.operators.records import LOG_ORDER
from keytally.plans.bank import alerts
from keytally.plans.bank import jobs as bank
from keytally.plans.pages import audience, windows
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import compute_updated_totals
from keytally.streaming.state import run_with_state
from tests.builders import (
    append_records,
    collect_as_dict,
    posting,
    record,
    collect_sorted_rows,
    make_topic_df,
    view,
)


def test_state_rows_read_per_batch_do_not_grow_with_state_size(app):
    source_topic = app.topic("in")
    counts_view = app.view(ViewSpec("counts", "msg_key string", "records bigint"))
    state_row_counts = []

    def update_counts(batch_df, state_df, origin):
        state_row_counts.append(state_df.count())
        counts_view.upsert(
            compute_updated_totals(
                batch_df, state_df, ["msg_key"], {"records": count()}
            ),
            origin,
        )

    for num_keys in (20, 5, 2000):
        run_with_state(
            app,
            counts_view,
            append_records(
                source_topic, [record(str(key), "") for key in range(num_keys)]
            ),
            update_counts,
        )
    # Corrupt the view's files to verify that the next batch loads its state without reading them.
    for file in Path(app.folder).glob("views/counts/*/*/*.parquet"):
        file.write_bytes(b"unreadable")
    run_with_state(
        app,
        counts_view,
        append_records(source_topic, [record(str(key), "") for key in range(5)]),
        update_counts,
    )

    assert state_row_counts == [0, 5, 20, 5]
    latest_batch_df = app.spark.read.parquet(f"{app.folder}/views/counts/batch=3")
    assert collect_as_dict(latest_batch_df, "msg_key", "records") == {
        str(key): 4 for key in range(5)
    }


def test_state_is_consistent_across_view_merges_and_deletes(app):
    source_topic = app.topic("in")
    values_view = app.view(
        ViewSpec("values", "msg_key string", "msg_value string", merge_every=2)
    )
    observed_states = []

    def update_values(batch_df, state_df, origin):
        observed_states.append(
            collect_as_dict(
                state_df.join(batch_df, "msg_key", "left_semi"), "msg_key", "msg_value"
            )
        )
        values_view.upsert(batch_df, origin, deleted=batch_df["msg_value"].isNull())

    for changes in ({"a": "1", "b": "1"}, {"a": None}, {"a": "3", "b": "3"}):
        run_with_state(
            app,
            values_view,
            append_records(
                source_topic, [record(*change) for change in changes.items()]
            ),
            update_values,
        )
    assert observed_states == [{}, {"a": "1"}, {"b": "1"}]


@pytest.mark.parametrize(
    ("job", "make"),
    [
        (
            lambda app, stream_df: bank.keep_balances(app, stream_df, app.topic("out")),
            posting,
        ),
        (alerts.flag_idle_accounts, posting),
        (audience.keep_habits, view),
        (windows.count_with_grace, view),
    ],
    ids=["balances", "idle alerts", "fold", "grace"],
)
def test_out_of_order_record_fails_job(app, job, make):
    source_topic = app.topic("in")
    job(app, append_records(source_topic, [make("a", "1", seconds=9, offset=9)]))
    with pytest.raises(StreamingQueryException, match="came after a later one"):
        job(app, append_records(source_topic, [make("a", "1", seconds=1, offset=1)]))


def test_balances_accept_out_of_order_records_when_any_order_is_set(app):
    source_topic = app.topic("in")
    for offset in (9, 1):
        stream_df = append_records(source_topic, [posting("a", offset, offset=offset)])
        bank.keep_balances(app, stream_df, app.topic("out"), any_order=True)
    assert collect_sorted_rows(
        app.view(bank.BALANCES).read(), "posting_count", "balance"
    ) == [(2, 10)]


def test_consumer_reads_split_hot_key_in_order(spark, app, small_pieces):
    source_topic = app.topic("in")
    output_topic = app.topic("out")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        source_topic.publish(
            make_topic_df(spark, [posting("hot", amount) for amount in range(60)]),
            order=LOG_ORDER,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    bank.keep_balances(app, source_topic.stream(batch_limit=1), output_topic)
    assert app.view(bank.BALANCES).version() > 1
    balances = [
        json.loads(value)["balance"]
        for _, value in collect_sorted_rows(
            output_topic.read(), "log_offset", "msg_value"
        )
    ]
    assert balances == [sum(range(amount + 1)) for amount in range(60)]
