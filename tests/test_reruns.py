"""Idempotency tests: rerunning a batch job must not duplicate its output."""

from __future__ import annotations

import pytest

from keytally.plans.bank import jobs as bank
from keytally.plans.bank.records import repair_times
from keytally.plans.operations.jobs import collect_dead_letters
from keytally.plans.pages.jobs import republish_by_page
from keytally.plans.payments.jobs import write_typed_payments
from keytally.plans.tables import jobs as tables
from keytally.streaming.quarantine import get_quarantine_table
from tests.builders import (
    DAY,
    collect_as_dict,
    posting,
    record,
    collect_sorted_rows,
    make_topic_df,
    view,
)


def test_merge_balances_applies_each_batch_once(spark, app):
    balances_view = app.view(bank.BALANCES)
    batch_df = make_topic_df(spark, [posting("a", 5)])
    merge_results = [
        bank.merge_balances(balances_view, batch_df, origin)
        for origin in ("monday", "tuesday", "monday")
    ]
    assert merge_results == [True, True, False]
    assert collect_sorted_rows(
        balances_view.read(), "account", "posting_count", "balance"
    ) == [("a", 2, 10)]


def test_merge_ignores_stale_and_duplicate_changes(spark, app):
    latest_view = app.view(tables.LATEST_VALUES)
    tables.merge_changes(
        latest_view,
        make_topic_df(spark, [record("a", None, offset=5), record("b", "x", offset=6)]),
        "load",
    )
    snapshot_df = latest_view.read()
    changes_df = make_topic_df(
        spark, [record("a", "stale", offset=4), record("b", "y", offset=7)]
    )
    for origin in ("changes", "changes-again"):
        tables.merge_changes(latest_view, changes_df, origin)
        assert collect_as_dict(latest_view.read(), "msg_key", "msg_value") == {
            "a": None,
            "b": "y",
        }
    assert collect_as_dict(snapshot_df, "msg_key", "msg_value") == {"a": None, "b": "x"}


def test_compaction_retains_recent_tombstones_and_is_idempotent(spark, app):
    records = [
        *(
            record("a", "old"),
            record("a", "", DAY),
            record("a", "elsewhere", partition=1),
            record(None, "x"),
        ),
        *(record("recent", None), record("gone", "x"), record("gone", None, -0.001)),
    ]
    compacted_topic, recompacted_topic = (
        app.topic(name, by_partition=True) for name in ("once", "twice")
    )
    for _ in range(2):
        tables.compact(make_topic_df(spark, records), compacted_topic)
    assert collect_sorted_rows(compacted_topic.read(), "log_offset", "msg_value") == [
        (1, ""),
        (2, "elsewhere"),
        (4, None),
    ]
    tables.compact(compacted_topic.read(), recompacted_topic)
    assert collect_sorted_rows(recompacted_topic.read()) == collect_sorted_rows(
        compacted_topic.read()
    )


def test_statements_are_recomputed_after_backdated_posting(spark, tmp_path):
    records = [
        posting("a", 10),
        posting("a", -(2**31), time="2024-03-09T23:59:59.999Z"),
    ]
    bank.write_statements(make_topic_df(spark, records[:1]), str(tmp_path))
    statements_df = bank.write_statements(make_topic_df(spark, records), str(tmp_path))
    assert [row[2:] for row in collect_sorted_rows(statements_df)] == [
        (1, 0, 2**31, 0, -(2**31)),
        (1, 10, 0, -(2**31), 10 - 2**31),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), *statements_df.columns
    ) == collect_sorted_rows(statements_df)


def test_direct_parquet_read_returns_only_latest_history(spark, tmp_path):
    records = [record("a", value) for value in "xyz"]
    for num_records in (1, 2, 3):
        tables.write_history(make_topic_df(spark, records[:num_records]), str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "version_no", "msg_value"
    ) == [(1, "x"), (2, "y"), (3, "z")]


@pytest.mark.parametrize("write", [bank.write_typed_transactions, write_typed_payments])
def test_typed_table_ingests_only_new_records(spark, app, write):
    records = [posting("a", 1), record("a", "{"), posting("a", 2), record("a", "}")]
    write(app, make_topic_df(spark, records[:2]))
    assert collect_sorted_rows(
        write(app, make_topic_df(spark, records)).read(), "log_offset"
    ) == [(0,), (2,)]
    assert collect_sorted_rows(get_quarantine_table(app).read(), "log_offset") == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize(
    "write", [tables.compact, bank.rebuild_updates, republish_by_page]
)
def test_derived_topic_rerun_fails_when_source_has_new_records(spark, app, write):
    records = [posting("a", 1), view("a", "/"), posting("b", 2)]
    write(make_topic_df(spark, records[:2]), app.topic("out"))
    with pytest.raises(FileExistsError):
        write(make_topic_df(spark, records), app.topic("out"))


def test_repaired_records_are_applied_once_and_removed_from_quarantine(spark, app):
    timestamps = [
        "2024-03-10T00:00:00Z",
        "2024-03-10 00:00:00",
        "2024-03-10T00:00:00+01:00",
        "2024-03-10",
    ]
    records = [
        posting("a", 10**exponent, time=timestamp)
        for exponent, timestamp in enumerate(timestamps)
    ]
    records.append(posting(None, 5, time=timestamps[1]))
    for _ in range(2):
        bank.load_balances(app, make_topic_df(spark, records), "history")
        assert collect_sorted_rows(
            bank.replay_quarantine(app, repair_times), "amount"
        ) == [(10,), (100,)]
    assert collect_sorted_rows(
        app.view(bank.BALANCES).read(), "posting_count", "balance"
    ) == [(3, 111)]
    assert collect_sorted_rows(get_quarantine_table(app).read(), "log_offset") == [
        (3,),
        (4,),
    ]


def test_dead_letters_are_collected_once(spark, tmp_path):
    records = [record(None, text) for text in ("a", "a,blue", "a,,red", None)]
    collect_dead_letters(
        spark, {"color_votes": make_topic_df(spark, records[:2])}, str(tmp_path)
    )
    dead_letters_df = collect_dead_letters(
        spark, {"color_votes": make_topic_df(spark, records)}, str(tmp_path)
    )
    assert collect_as_dict(dead_letters_df, "log_offset", "reason") == {
        0: "no_comma",
        2: "no_color",
        3: "null_value",
    }
