"""Example-based tests for the five applications and the producers. Each job invocation acts as a restart."""

from __future__ import annotations

import json
import math
import threading

import pytest
from pyspark.errors import StreamingQueryException

from keytally.functions.counts import decode_count
from keytally.plans.bank import jobs as bank
from keytally.plans.pages import jobs as pages
from keytally.plans.payments import jobs as payments
from keytally.plans.votes import jobs as votes
from keytally.plans.words import jobs as words
from keytally.sources.catalog import SCHEMAS
from keytally.sources.topics import FolderTopic
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import maintain_view
from keytally.streaming.application import Application
from keytally.streaming.ingest import SEND_ID_HEADER
from keytally.streaming.quarantine import get_quarantine_table
from keytally.streaming.replay import replay_in_batches, run_with_crash_and_restart
from tests.builders import (
    EPOCH,
    time_at,
    append_records,
    make_df,
    collect_as_dict,
    posting,
    record,
    collect_sorted_rows,
    make_topic_df,
    view,
)


def lines(*texts) -> list[tuple]:
    return [record(None, text) for text in texts]


def updates_by_key(topic, value_col="msg_value") -> dict[str, list]:
    by_key = {}
    for key, _, value in collect_sorted_rows(
        topic.read(), "msg_key", "log_offset", value_col
    ):
        by_key.setdefault(key, []).append(value)
    return by_key


def counts_by_key(topic) -> dict[str, list[int]]:
    return updates_by_key(topic, decode_count("msg_value"))


def test_word_counts_are_published_only_when_they_change(app):
    source = app.topic("in")
    output = app.topic("out", value_type="binary")
    words.count_words(
        app, append_records(source, lines("Hello, World!", " hi", "!!!", None)), output
    )
    words.count_words(
        app, append_records(source, lines("hello hello", "", "café")), output
    )
    assert counts_by_key(output) == {
        "hello": [1, 3],
        "world": [1],
        "": [1, 2],
        "hi": [1],
        "caf": [1],
    }
    assert collect_as_dict(app.view(words.WORD_COUNTS).read()) == {
        "hello": 3,
        "world": 1,
        "": 2,
        "hi": 1,
        "caf": 1,
    }


def test_retracts_superseded_votes_and_ignores_stale_votes(app):
    source = app.topic("in")
    output = app.topic("out", value_type="binary")
    batches = [
        lines("ada,blue", "bo,green"),
        lines("ada,red", "cy,red", "bo,green"),
        [record(None, "ada,grey", seconds=-1)],
    ]
    for batch in batches:
        votes.count_favorite_colors(
            app, append_records(source, batch), output, ["green", "red", "blue", "grey"]
        )
    assert counts_by_key(output) == {
        "blue": [1, 0],
        "green": [1],
        "red": [2],
        "grey": [0],
    }


def test_malformed_and_disallowed_votes_are_ignored(app):
    texts = [
        "a,green",
        "a,red",
        "a,red",
        "a,blue",
        "b,yellow,x",
        "c,Red",
        "c, red",
        "none",
        "d,,red",
        ",red",
        "A,red",
    ]
    stream = append_records(app.topic("in"), lines(*texts, "a,", ",", None))
    votes.count_favorite_colors(app, stream, app.topic("out", value_type="binary"))
    assert collect_as_dict(app.view(votes.COLOR_COUNTS).read()) == {
        "green": 0,
        "red": 3,
        "yellow": 1,
    }


def test_publishes_running_balance_after_each_posting(app):
    source, output = app.topic("in"), app.topic("out")
    first_batch = [
        posting("ada", 10, time="2024-01-01T00:00:01Z"),
        posting("bo", 2.7, time="2024-01-01T00:00:01.123999Z"),
        posting("ada", 5, time="2024-01-01T00:00:00Z"),
        record("ada", "{"),
        posting("", 2**31 - 1, time="1969-12-31T23:59:59Z"),
    ]
    second_batch = [
        posting("ada", -2.7, time="2024-01-01T00:00:01.5Z", name="someone else"),
        posting("", True, time="1969-12-31T23:59:59Z"),
        posting(None, 99),
        posting("ada", 1, time="2024-01-01"),
        record("ada", "{}"),
        record("ada", None),
    ]
    for batch in (first_batch, second_batch):
        bank.keep_balances(app, append_records(source, batch), output)

    published = updates_by_key(output)
    assert published["ada"] == [
        '{"count":1,"balance":10,"time":"2024-01-01T00:00:01Z"}',
        '{"count":2,"balance":15,"time":"2024-01-01T00:00:01Z"}',
        '{"count":3,"balance":13,"time":"2024-01-01T00:00:01.500Z"}',
    ]
    assert published["bo"] == [
        '{"count":1,"balance":2,"time":"2024-01-01T00:00:01.123Z"}'
    ]
    assert collect_as_dict(app.view(bank.BALANCES).read())[""] == (2, 2**31, EPOCH)
    rejected = collect_as_dict(
        get_quarantine_table(app).read(), "reason", "log_offset", "msg_value"
    )
    assert rejected.keys() == {
        "not_object",
        "null_key",
        "bad_time",
        "no_amount",
        "null_value",
    }
    assert rejected["not_object"] == (3, "{")


@pytest.mark.parametrize("job", [bank.keep_balances, payments.keep_statistics])
def test_strict_mode_error_identifies_malformed_record(app, job):
    source, output = app.topic("in"), app.topic("out")
    job(
        app,
        append_records(source, [posting("a", 1), posting(None, 1), record("a", None)]),
        output,
        strict=True,
    )
    with pytest.raises(
        StreamingQueryException, match="no_amount in test, partition 3, offset 77"
    ):
        job(
            app,
            append_records(
                source, [posting("a", 1), record(None, "{}", partition=3, offset=77)]
            ),
            output,
            strict=True,
        )
    assert output.read().count() == 1


@pytest.mark.parametrize(
    ("seed", "least_of_a", "most_of_b"), [(0.0, 0.0, 0.0), (None, 10.5, -2.0)]
)
def test_statistics_initialize_min_and_max_from_seed(app, seed, least_of_a, most_of_b):
    source, output = app.topic("in"), app.topic("out")
    for batch in (
        [posting("a", 10.5), posting("b", -4)],
        [posting("b", "-2"), posting("a", 20.5)],
    ):
        payments.keep_statistics(app, append_records(source, batch), output, seed)
    latest_stats = {
        key: json.loads(values[1]) for key, values in updates_by_key(output).items()
    }
    time = "2024-03-10T00:00:00Z"
    assert latest_stats["a"] == {
        "count": 2,
        "sum": 31.0,
        "avg": 15.5,
        "max": 20.5,
        "min": least_of_a,
        "time": time,
    }
    assert latest_stats["b"] == {
        "count": 2,
        "sum": -6.0,
        "avg": -3.0,
        "max": most_of_b,
        "min": -4.0,
        "time": time,
    }


def test_counts_only_page_views_above_duration_threshold(app):
    outputs = [app.topic(name, value_type="binary") for name in ("one", "two")]
    records = [
        *(view("a", "/", 1000), view("a", "/", "11"), view(None, "", 2**40)),
        *(
            view("a", "/short", 10),
            view("a", "/short", 10.9),
            view("a", "/short", None),
            view("a", "/short", True),
        ),
        *(view("a", None), record("a", "[]")),
    ]
    pages.count_page_views(app, append_records(app.topic("in"), records), outputs)
    assert collect_as_dict(app.view(pages.PAGE_COUNTS).read()) == {"/": 2, "": 1}
    assert [counts_by_key(output) for output in outputs] == [{"/": [2], "": [1]}] * 2
    assert collect_sorted_rows(
        get_quarantine_table(app).read(), "msg_value", "reason"
    ) == [("[]", "not_object")]


def test_crash_after_batch_does_not_lose_or_duplicate_updates(spark, app):
    stream = replay_in_batches(
        make_topic_df(spark, [posting("a", 1)] * 8).coalesce(1), batches=3
    )
    assert run_with_crash_and_restart(
        app, lambda run_app: bank.keep_balances(run_app, stream, run_app.topic("out"))
    )
    assert [
        json.loads(value)["balance"] for value in updates_by_key(app.topic("out"))["a"]
    ] == list(range(1, 9))


def test_crash_in_view_merge_batch_keeps_streaming_state_consistent(spark, app):
    spec = ViewSpec("records", "msg_key string", "count bigint", merge_every=2)
    stream = replay_in_batches(
        make_topic_df(spark, [record(key, "") for key in "aabacadaeab"]).coalesce(1),
        batches=4,
    )
    assert run_with_crash_and_restart(
        app,
        lambda run_app: maintain_view(run_app, spec, stream.groupBy("msg_key").count()),
    )
    assert app.view(spec).version() == 4
    assert collect_as_dict(app.view(spec).read()) == {
        "a": 6,
        "b": 2,
        "c": 1,
        "d": 1,
        "e": 1,
    }


def test_recovers_from_crash_between_view_commit_and_topic_publish(spark, app):
    class UnreachableTopic(FolderTopic):
        def publish(self, *_):
            raise OSError("the topic is unreachable")

    source, output = app.topic("in"), app.topic("out")
    bank.keep_balances(app, append_records(source, [posting("a", 1)]), output)
    with pytest.raises(StreamingQueryException, match="unreachable"):
        bank.keep_balances(
            app,
            append_records(source, [posting("a", 2)]),
            UnreachableTopic(spark, output.path),
        )
    bank.keep_balances(app, source.stream(), output)
    assert [json.loads(value)["balance"] for value in updates_by_key(output)["a"]] == [
        1,
        3,
    ]
    assert collect_sorted_rows(
        app.view(bank.BALANCES).read(), "posting_count", "balance"
    ) == [(2, 3)]


def test_running_application_stops_on_request_and_resumes(spark, tmp_path):
    with Application(
        spark, str(tmp_path), flush_interval="100 milliseconds"
    ) as running_app:
        source = running_app.topic("in")
        pages.count_page_views(running_app, source.stream())
        append_records(source, [view("a", "/")])
        running_app.catch_up()
        threading.Timer(0.2, running_app.request_stop).start()
        running_app.serve()
    assert not spark.streams.active
    resumed_app = Application(spark, str(tmp_path))
    pages.count_page_views(resumed_app, append_records(source, [view("b", "/")]))
    assert collect_as_dict(resumed_app.view(pages.PAGE_COUNTS).read()) == {"/": 2}


def test_query_failure_stops_other_queries_and_propagates(spark, tmp_path):
    with pytest.raises(StreamingQueryException, match="not_object"):
        with Application(
            spark, str(tmp_path), flush_interval="100 milliseconds"
        ) as running_app:
            pages.count_page_views(
                running_app.part("pages"), running_app.topic("views").stream()
            )
            malformed_stream = append_records(
                running_app.topic("bank"), [record("a", "{")]
            )
            bank.keep_balances(
                running_app.part("bank"),
                malformed_stream,
                running_app.topic("out"),
                strict=True,
            )
            running_app.serve()
    assert not spark.streams.active


def test_publish_is_idempotent_across_retries_and_reruns(spark, app):
    topic = app.topic("out", headers=SEND_ID_HEADER)
    outbox_rows = [
        (2, "ada", 42, time_at(0.0005)),
        (1, "ada", 42, time_at(0.0005)),
        (2, "ada", 42, time_at(0.0005)),
    ]
    bank.publish_transactions(
        make_df(spark, outbox_rows, SCHEMAS["bank_outbox"]), topic
    )
    bank.publish_transactions(
        make_df(
            spark, [*outbox_rows, (3, None, None, time_at(1.5))], SCHEMAS["bank_outbox"]
        ),
        topic,
    )
    assert updates_by_key(topic, "send_id") == {"ada": [1, 2], None: [3]}
    assert updates_by_key(topic) == {
        "ada": ['{"name":"ada","amount":42,"time":"2024-03-10T00:00:00Z"}'] * 2,
        None: ['{"name":null,"amount":null,"time":"2024-03-10T00:00:01.500Z"}'],
    }


def test_non_finite_amounts_are_serialized_as_null(spark, app):
    topic = app.topic("out", headers=SEND_ID_HEADER)
    amounts = [0.1 + 0.2, 1e-300, math.nan, math.inf, -math.inf, None]
    outbox_rows = [
        (send_id, "id", amount, time_at(0)) for send_id, amount in enumerate(amounts)
    ]
    payments.publish_payments(
        make_df(spark, outbox_rows, SCHEMAS["payment_outbox"]), topic
    )
    assert [json.loads(value)["amount"] for value in updates_by_key(topic)["id"]] == [
        *amounts[:2],
        *[None] * 4,
    ]


def test_publish_views_quarantines_null_users_and_republishes_retries(
    spark, app, tmp_path
):
    topic = app.topic("out", headers=SEND_ID_HEADER)
    outbox_rows = [
        (1, "", None, None, time_at(0)),
        (1, "", None, None, time_at(0)),
        (2, None, "/", 5, time_at(0)),
    ]
    pages.publish_views(
        make_df(spark, outbox_rows, SCHEMAS["view_outbox"]),
        topic,
        str(tmp_path / "aside"),
    )
    assert updates_by_key(topic) == {"": ['{"userId":"","page":null,"duration":0}'] * 2}
    assert updates_by_key(topic, "log_offset") == {"": [0, 1]}
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "aside")), "send_id"
    ) == [(2,)]
