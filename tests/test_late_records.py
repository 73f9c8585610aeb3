"""Test streaming job output between batches and the handling of late-arriving records."""

from __future__ import annotations

import pytest

from keytally.plans.bank import alerts
from keytally.plans.pages import audience, windows
from keytally.plans.tables import jobs as tables
from keytally.plans.users import jobs as users
from keytally.plans.words import jobs as words
from keytally.streaming.ingest import deduplicate_stream
from keytally.streaming.quarantine import get_quarantine_table
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    time_at,
    append_records,
    collect_as_dict,
    posting,
    record,
    collect_sorted_rows,
    view,
)


def test_late_view_merges_two_sessions(app):
    source = app.topic("in")
    sessions = app.view(audience.SESSIONS)
    initial_views = [
        view("a", "/", seconds=0),
        view("a", "/", 1, HOUR),
        view("a", "/", 1, HOUR + 30 * MINUTE + 0.001),
    ]
    audience.keep_sessions(
        app, append_records(source, [*initial_views, view(None, "/")])
    )
    assert sessions.read().count() == 3
    audience.keep_sessions(
        app,
        append_records(
            source, [view("a", "/", seconds=30 * MINUTE), view("a", "/", 1, -5)]
        ),
    )
    last_view_time = time_at(HOUR + 30 * MINUTE + 0.001)
    assert collect_sorted_rows(sessions.read()) == [
        ("a", time_at(-5), time_at(HOUR), 4, 2),
        ("a", last_view_time, last_view_time, 1, 0),
    ]


def test_late_views_update_leaderboard_for_past_hour(app):
    source = app.topic("in")
    first_batch = [view("u", page) for page in "aabbc"] + [view("u", "z", seconds=DAY)]
    windows.keep_hourly_leaders(app, append_records(source, first_batch), size=2)
    windows.keep_hourly_leaders(
        app, append_records(source, [view("u", "c")] * 2), size=2
    )
    leaderboard = collect_sorted_rows(app.view(windows.LEADERBOARD).read())
    assert leaderboard == [
        (time_at(0), 1, "c", 3),
        (time_at(0), 2, "a", 2),
        (time_at(DAY), 1, "z", 1),
    ]


@pytest.mark.parametrize(("watermark", "counted"), [(None, 2), ("1 hour", 1)])
def test_old_windows_stay_open_unless_a_watermark_is_set(app, watermark, counted):
    source = app.topic("in")
    for event_times in ([0, MINUTE, DAY], [DAY], [59.999]):
        views = [view("u", "/", seconds=event_time) for event_time in event_times]
        windows.count_per_window(
            app, append_records(source, views), watermark=watermark
        )
    counts = collect_as_dict(
        app.view(windows.WINDOW_COUNTS).read(), "window_start", "views"
    )
    assert counts == {time_at(0): counted, time_at(MINUTE): 1, time_at(DAY): 2}


def test_any_record_advances_stream_time_for_its_partition(app):
    source = app.topic("in")
    heartbeats = [
        record(None, None, seconds=11 * MINUTE),
        record(None, None, seconds=11 * MINUTE - 0.001, partition=1),
    ]
    windows.count_with_grace(app, append_records(source, [view("u", "/"), *heartbeats]))
    late_records = windows.count_with_grace(
        app,
        append_records(source, [view("u", "/", 99, 59), view("u", "/", partition=1)]),
    )
    assert collect_sorted_rows(app.view(windows.GRACE_COUNTS).read()) == [
        (time_at(0), "/", 2, 1)
    ]
    assert collect_sorted_rows(late_records.read(), "partition_no", "log_offset") == [
        (0, 3)
    ]


def test_idle_alert_opens_on_other_account_activity_and_closes_on_own_activity(app):
    source = app.topic("in")
    idle_alerts = app.view(alerts.IDLE_ALERTS)
    alerts.flag_idle_accounts(
        app,
        append_records(
            source, [posting("quiet", 5), posting("quiet", 2), posting("busy", 1, DAY)]
        ),
    )
    assert collect_sorted_rows(idle_alerts.read()) == []
    alerts.flag_idle_accounts(
        app, append_records(source, [posting("busy", 1, DAY + 1)])
    )
    assert collect_sorted_rows(idle_alerts.read()) == [("quiet", time_at(0), None, 7)]
    alerts.flag_idle_accounts(
        app, append_records(source, [posting("quiet", 100, DAY + 2)])
    )
    assert collect_sorted_rows(idle_alerts.read()) == [
        ("quiet", time_at(0), time_at(DAY + 2), 7)
    ]


def test_outlier_z_scores_are_exact_for_large_amounts(app):
    base = 2**31 - 100
    history = {
        "steady": [base] * 10,
        "on_the_line": [base - 1, base + 1] * 5,
        "young": [1, 2] * 4 + [1],
    }
    history["beyond"] = history["on_the_line"]
    new_amounts = {
        "steady": 5,
        "on_the_line": base + 4,
        "young": 9999,
        "beyond": base - 5,
    }
    source = app.topic("in")
    prior_postings = [
        posting(account, amount)
        for account, amounts in history.items()
        for amount in amounts
    ]
    alerts.flag_unusual_amounts(app, append_records(source, prior_postings))
    outliers = alerts.flag_unusual_amounts(
        app, append_records(source, [posting(*item) for item in new_amounts.items()])
    )
    assert collect_sorted_rows(
        outliers.read(), "account", "earlier_count", "z_score"
    ) == [("beyond", 10, -5.0)]


def test_late_view_retracts_unmatched_posting(app):
    bank_topic = app.topic("bank")
    views_topic = app.topic("views")
    joined = app.view(users.VIEWS_BEFORE_POSTINGS)
    out_of_window_view = view("a", "/early", seconds=-5 * MINUTE - 0.001)
    users.join_postings_with_views(
        app,
        append_records(bank_topic, [posting("a", 1)]),
        append_records(views_topic, [out_of_window_view]),
    )
    assert collect_sorted_rows(joined.read(), "amount", "page") == [(1, None)]
    late_views = [
        view("a", "/edge", seconds=-5 * MINUTE),
        view("a", "/same"),
        view("a", "/after", seconds=0.001),
    ]
    users.join_postings_with_views(
        app,
        append_records(bank_topic, [posting("a", 2, -1)]),
        append_records(views_topic, late_views),
    )
    assert collect_sorted_rows(joined.read(), "amount", "page") == [
        (1, "/edge"),
        (1, "/same"),
        (2, "/early"),
        (2, "/edge"),
    ]


def test_daily_flush_emits_once_and_counts_late_lines_in_open_day(spark, app):
    source = app.topic("in")
    flush_log = words.flush_counts_daily(
        app, append_records(source, [record(None, "a"), record(None, "a a", DAY)])
    )
    assert collect_sorted_rows(flush_log.read()) == [(time_at(0).date(), "a", 1, 1)]
    words.flush_counts_daily(
        app,
        append_records(source, [record(None, "a"), record(None, "b", DAY)]),
        input_ends=True,
    )
    stored_rows = collect_sorted_rows(
        spark.read.parquet(flush_log.path).drop("batch", "origin")
    )
    assert stored_rows == [
        (time_at(0).date(), "a", 1, 1),
        (time_at(DAY).date(), "a", 3, 4),
        (time_at(DAY).date(), "b", 1, 1),
    ]


def test_count_consumer_prints_changes_and_ignores_stale_or_malformed_values(app):
    def make_count_record(key, count, offset):
        return record(
            key,
            None if count is None else count.to_bytes(8, "big", signed=True),
            offset=offset,
        )

    source = app.topic("in", value_type="binary")
    first_batch = [
        make_count_record("a", 9, 5),
        make_count_record("a", 9, 5),
        make_count_record("b", 1, 6),
        make_count_record("c", None, 7),
    ]
    tables.consume_counts(app, append_records(source, first_batch))
    second_batch = [
        make_count_record("a", -2, 8),
        make_count_record("b", None, 9),
        make_count_record("c", 4, 1),
        record("a", b"\x01", offset=10),
    ]
    output = tables.consume_counts(app, append_records(source, second_batch))
    assert collect_sorted_rows(output.read()) == [
        ("a=-2",),
        ("a=9",),
        ("b=1",),
        ("b=null",),
    ]
    assert collect_as_dict(
        app.view(tables.LATEST_COUNTS).read(), "msg_key", "count"
    ) == {"a": -2, "b": None, "c": None}
    assert collect_sorted_rows(
        get_quarantine_table(app, "binary").read(), "msg_value", "reason"
    ) == [(b"\x01", "wrong_length")]


@pytest.mark.parametrize("retention", [None, "1 day"])
def test_deduplication_drops_retries_after_restart_and_keeps_late_records(
    app, retention
):
    source, sink = app.topic("in"), app.topic("sends")
    first_batch = [
        record("1", "same", DAY),
        record("1", "same", DAY),
        record("2", "same", DAY),
    ]
    for batch in (first_batch, [*first_batch, record("3", "old", -400 * DAY)]):
        app.append_files(
            "ingest",
            deduplicate_stream(append_records(source, batch), "msg_key", retention),
            sink.path,
        )
    assert collect_as_dict(sink.read(), "msg_key", "msg_value") == {
        "1": "same",
        "2": "same",
        "3": "old",
    }
