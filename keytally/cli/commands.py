"""CLI subcommands and their options."""

from __future__ import annotations

import inspect
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keytally.functions.text import ASCII_WORD, UNICODE_WORD
from keytally.operators.records import LOG_ORDER, TIME_ORDER
from keytally.plans.bank import alerts
from keytally.plans.bank import jobs as bank
from keytally.plans.bank.records import repair_times
from keytally.plans.operations import jobs as operations
from keytally.plans.pages import audience, windows
from keytally.plans.pages import jobs as pages
from keytally.plans.pages.records import LONG_VIEW_THRESHOLD
from keytally.plans.payments import jobs as payments
from keytally.plans.registry import all_queries, all_views
from keytally.plans.tables import jobs as tables
from keytally.plans.users import jobs as users
from keytally.plans.votes import jobs as votes
from keytally.plans.votes.records import ALLOWED_COLORS
from keytally.plans.words import jobs as words
from keytally.session import build_session
from keytally.sources.catalog import (
    APPLICATION_TOPICS,
    SCHEMAS,
    open_output,
    open_topic,
)
from keytally.sources.tables import ParquetTable
from keytally.sources.topics import ORIGIN_HEADER, FolderTopic, Topic, record_schema
from keytally.sources.views import KeyedView
from keytally.streaming.application import Application
from keytally.streaming.ingest import (
    SEND_ID_HEADER,
    UPDATE_HEADERS,
    deduplicate_stream,
    drop_redeliveries,
)

# Streaming jobs that need only one input topic and a state directory.
STATEFUL_JOBS = {
    "word-flushes": words.flush_counts_daily,
    "frequent-words": words.track_frequent_words,
    "amount-alerts": alerts.flag_unusual_amounts,
    "idle-alerts": alerts.flag_idle_accounts,
    "overall-statistics": payments.keep_overall_statistics,
    "payment-windows": payments.keep_window_statistics,
    "typed-views": pages.write_typed_views,
    "page-window-counts": windows.count_per_window,
    "page-grace-counts": windows.count_with_grace,
    "hourly-leaders": windows.keep_hourly_leaders,
    "sessions": audience.keep_sessions,
    "viewing-habits": audience.keep_habits,
    "page-reach": audience.estimate_page_reach,
    "latest-values": tables.keep_table,
    "value-counts": tables.count_by_value,
}

# Headers that consumers use to detect redelivered records, keyed by output value type.
OUTPUT_HEADERS = {"string": UPDATE_HEADERS, "binary": ORIGIN_HEADER}

Option = tuple[str, dict]


class Command(NamedTuple):
    run: Callable[[Namespace], None]
    options: tuple[Option, ...]


COMMANDS: dict[str, Command] = {}


def option(name: str, help_text: str, **kwargs) -> Option:
    return name, {"help": help_text, **kwargs}


def command(name: str, *options: Option) -> Callable:
    """Register the decorated function as a subcommand that receives the parsed arguments."""

    def decorator(run: Callable[[Namespace], None]) -> Callable:
        COMMANDS[name] = Command(run, options)
        return run

    return decorator


def streaming_command(name: str, *options: Option) -> Callable:
    """Register a subcommand that starts an application's stages and runs until it finishes or is stopped."""

    def decorator(start_stages: Callable[[Application, Namespace], None]) -> Callable:
        @wraps(start_stages)
        def run(args: Namespace) -> None:
            with Application(
                _get_spark(), args.state, args.flush_interval
            ) as app, app.stopping_on_signals():
                start_stages(app, args)
                app.serve()

        return command(name, *options, STATE, FLUSH_INTERVAL, BATCH_LIMIT)(run)

    return decorator


def _topic_pattern(location: str) -> str:
    if "{}" not in location:
        raise ArgumentTypeError("must contain {} in place of the topic's name")
    return location


INPUT = option("--input", "the topic to read", required=True)
INPUTS = option(
    "--input",
    "the five input topics, with {} for their names",
    required=True,
    type=_topic_pattern,
)
OUTBOX = option("--input", "the outbox, a Parquet file or folder", required=True)
OUTPUT = option("--output", "the topic to publish to", required=True)
OUTPUT_FOLDER = option("--output", "the folder to write to", required=True)
STATE = option(
    "--state", "the application's folder of progress, views and tables", required=True
)
FLUSH_INTERVAL = option(
    "--flush-interval", "such as '10 seconds'; without it, stop at the end of the input"
)
BATCH_LIMIT = option(
    "--batch-limit", "most files, or broker records, per micro-batch", type=int
)
STRICT = option(
    "--strict",
    "fail on a broken payload instead of quarantining it",
    action="store_true",
)
ANY_ORDER = option(
    "--any-order",
    "count a record that arrives out of order instead of failing",
    action="store_true",
)
BINARY = option("--binary", "the topic holds binary counts", action="store_true")
THEMES = option("--themes", "the theme topic", required=True)
VIEW = option("view", "one of %(choices)s", choices=sorted(all_views()), metavar="view")
RESULT_OPTIONS = (
    option("--output", "write all rows to this new Parquet folder instead of printing"),
    option("--rows", "how many rows to print", type=int, default=20),
)


@streaming_command(
    "word-count",
    INPUT,
    OUTPUT,
    option("--unicode", "keep accented and non-Latin words whole", action="store_true"),
    option("--drop-empty", "do not count the empty token", action="store_true"),
)
def word_count(app: Application, args: Namespace) -> None:
    """Count the words in a topic of text lines."""
    word_chars = UNICODE_WORD if args.unicode else ASCII_WORD
    words.count_words(
        app,
        _stream(args),
        _open_output_topic(args, "binary"),
        word_chars,
        args.drop_empty,
    )


@streaming_command(
    "favorite-color",
    INPUT,
    OUTPUT,
    option("--colors", "those allowed", nargs="+", default=ALLOWED_COLORS),
)
def favorite_color(app: Application, args: Namespace) -> None:
    """Count users by their current favourite colour."""
    votes.count_favorite_colors(
        app, _stream(args), _open_output_topic(args, "binary"), args.colors
    )


@streaming_command("bank-balance", INPUT, OUTPUT, STRICT, ANY_ORDER)
def bank_balance(app: Application, args: Namespace) -> None:
    """Maintain a running balance for each account."""
    bank.keep_balances(
        app, _stream(args), _open_output_topic(args), args.strict, args.any_order
    )


@streaming_command(
    "transaction-stats",
    INPUT,
    OUTPUT,
    STRICT,
    ANY_ORDER,
    option(
        "--true-extremes",
        "do not start minimum and maximum from 0",
        action="store_true",
    ),
)
def transaction_stats(app: Application, args: Namespace) -> None:
    """Maintain running statistics per transaction id."""
    initial_min_max = None if args.true_extremes else 0.0
    payments.keep_statistics(
        app,
        _stream(args),
        _open_output_topic(args),
        initial_min_max,
        args.strict,
        args.any_order,
    )


@streaming_command(
    "page-views",
    INPUT,
    option("--output", "any number of topics to publish to", nargs="*", default=[]),
    option(
        "--threshold",
        "the duration that a view must exceed",
        type=int,
        default=LONG_VIEW_THRESHOLD,
    ),
)
def page_views(app: Application, args: Namespace) -> None:
    """Count the views of each page that exceed the duration threshold."""
    outputs = [
        open_output(app.spark, location, "binary", ORIGIN_HEADER)
        for location in args.output
    ]
    pages.count_page_views(app, _stream(args), outputs, args.threshold)


@streaming_command(
    "run-all",
    INPUTS,
    option(
        "--output",
        "the output topics, with {} for their names",
        required=True,
        type=_topic_pattern,
    ),
)
def run_all(app: Application, args: Namespace) -> None:
    """Run the five applications above."""
    outputs = {
        name: open_output(
            app.spark, args.output.format(name), value_type, OUTPUT_HEADERS[value_type]
        )
        for name, value_type in operations.OUTPUT_TOPICS.items()
    }
    operations.run_applications(app, _read_input_streams(args), outputs)


@streaming_command("consume-counts", INPUT)
def consume_counts(app: Application, args: Namespace) -> None:
    """Materialize a topic of binary counts as a table and write key=count lines to the state directory."""
    tables.consume_counts(app, _stream(args, "binary"))


@streaming_command(
    "keep",
    option("what", "one of %(choices)s", choices=STATEFUL_JOBS, metavar="what"),
    INPUT,
)
def keep(app: Application, args: Namespace) -> None:
    """Run a stateful job (windows, sessions, alerts, etc.) on one topic, storing results in the state directory."""
    STATEFUL_JOBS[args.what](app, _stream(args))


@streaming_command("add-themes", INPUT, THEMES)
def add_themes(app: Application, args: Namespace) -> None:
    """Enrich page views with each user's theme as of job startup and write them to the state directory."""
    users.add_themes(app, _stream(args), open_topic(app.spark, args.themes).read())


@streaming_command(
    "pair-postings", INPUT, option("--views", "the page-view topic", required=True)
)
def pair_postings(app: Application, args: Namespace) -> None:
    """Join each bank posting with the pages the account holder viewed shortly before it."""
    users.join_postings_with_views(
        app, _stream(args), open_topic(app.spark, args.views).stream(args.batch_limit)
    )


@streaming_command("theme-totals", INPUT, THEMES)
def theme_totals(app: Application, args: Namespace) -> None:
    """Maintain total balances from a bank topic, grouped by each user's current theme."""
    users.total_balances_by_theme(
        app, _stream(args), open_topic(app.spark, args.themes).stream(args.batch_limit)
    )


@streaming_command("drop-repeats", INPUT, OUTPUT_FOLDER, BINARY)
def drop_repeats(app: Application, args: Namespace) -> None:
    """Copy an application's output topic, dropping duplicates redelivered after a failure."""
    topic = open_topic(
        app.spark, args.input, _value_type(args), OUTPUT_HEADERS[_value_type(args)]
    )
    app.append_files(
        "drop_repeats", drop_redeliveries(topic.stream(args.batch_limit)), args.output
    )


@streaming_command("archive", INPUTS, OUTPUT_FOLDER)
def archive(app: Application, args: Namespace) -> None:
    """Archive the input topics, partitioned by topic and day."""
    operations.archive_topics(app, _read_input_streams(args), args.output)


@streaming_command(
    "ingest",
    option(
        "outbox",
        "which kind",
        choices=[name for name in SCHEMAS if name.endswith("_outbox")],
    ),
    OUTBOX,
    OUTPUT_FOLDER,
    option(
        "--retention",
        "how long to remember a send id, such as '7 days'; by default for ever",
    ),
)
def ingest(app: Application, args: Namespace) -> None:
    """Stream an outbox into a table, deduplicating by send id."""
    attempts_df = ParquetTable(app.spark, args.input, SCHEMAS[args.outbox]).stream(
        args.batch_limit
    )
    app.append_files(
        "ingest", deduplicate_stream(attempts_df, retention=args.retention), args.output
    )


@command("publish-bank", OUTBOX, OUTPUT)
def publish_bank(args: Namespace) -> None:
    """Publish a bank outbox, deduplicating by send id."""
    bank.publish_transactions(*_open_outbox_and_topic(args, "bank_outbox"))


@command("publish-payments", OUTBOX, OUTPUT)
def publish_payments(args: Namespace) -> None:
    """Publish a payment outbox, deduplicating by send id."""
    payments.publish_payments(*_open_outbox_and_topic(args, "payment_outbox"))


@command(
    "publish-views",
    OUTBOX,
    OUTPUT,
    option("--set-aside", "the folder for rows without a user", required=True),
    option(
        "--batch-name",
        "a rerun under the same name publishes nothing to a folder topic",
    ),
)
def publish_views(args: Namespace) -> None:
    """Publish every row of a page-view outbox."""
    pages.publish_views(
        *_open_outbox_and_topic(args, "view_outbox"), args.set_aside, args.batch_name
    )


@command("dead-letters", INPUTS, OUTPUT_FOLDER)
def dead_letters(args: Namespace) -> None:
    """Append records that the applications cannot process to a single dead-letter table."""
    topic_dfs = {name: topic.read() for name, topic in _open_input_topics(args).items()}
    operations.collect_dead_letters(_get_spark(), topic_dfs, args.output)


@command("replay-quarantine", STATE)
def replay_quarantine(args: Namespace) -> None:
    """Replay records quarantined for malformed timestamps. The balance application must be stopped."""
    bank.replay_quarantine(Application(_get_spark(), args.state), repair_times)


@command("compact", INPUT, OUTPUT_FOLDER, BINARY)
def compact(args: Namespace) -> None:
    """Write the latest record for each key to a new folder topic."""
    target = FolderTopic(
        _get_spark(), args.output, _value_type(args), by_partition=True
    )
    tables.compact(
        open_topic(_get_spark(), args.input, _value_type(args)).read(), target
    )


@command(
    "sort",
    INPUT,
    OUTPUT_FOLDER,
    BINARY,
    option("--by-time", "by time instead of offset", action="store_true"),
)
def sort(args: Namespace) -> None:
    """Copy a folder topic so that older files hold earlier records, as required by order-sensitive jobs."""
    source = ParquetTable(_get_spark(), args.input, record_schema(_value_type(args)))
    source.sort_into(args.output, TIME_ORDER if args.by_time else LOG_ORDER)


@command("show", VIEW, STATE, *RESULT_OPTIONS)
def show(args: Namespace) -> None:
    """Read an application's materialized view, even while the application is running."""
    _write_or_show(_open_view(args).read(), args)


@command(
    "superseded",
    VIEW,
    STATE,
    option("--keep-versions", "how many stay readable", type=int, default=100),
)
def superseded(args: Namespace) -> None:
    """List a view's obsolete directories without deleting them."""
    for path in _open_view(args).superseded_paths(args.keep_versions):
        print(path)


@command("list")
def list_queries(args: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


@command(
    "query",
    option("name", "as printed by 'list'", choices=all_queries(), metavar="name"),
    option("--data", "the folder that holds <input>.parquet", required=True),
    *RESULT_OPTIONS,
)
def query(args: Namespace) -> None:
    """Run a query against a directory of input tables."""
    _write_or_show(all_queries()[args.name](_get_spark(), args.data), args)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _stream(args: Namespace, value_type: str = "string") -> DataFrame:
    return open_topic(_get_spark(), args.input, value_type).stream(args.batch_limit)


def _open_input_topics(args: Namespace) -> dict[str, Topic]:
    return {
        name: open_topic(_get_spark(), args.input.format(name))
        for name in APPLICATION_TOPICS
    }


def _read_input_streams(args: Namespace) -> dict[str, DataFrame]:
    return {
        name: topic.stream(args.batch_limit)
        for name, topic in _open_input_topics(args).items()
    }


def _open_output_topic(args: Namespace, value_type: str = "string") -> Topic:
    return open_output(
        _get_spark(), args.output, value_type, OUTPUT_HEADERS[value_type]
    )


def _value_type(args: Namespace) -> str:
    return "binary" if args.binary else "string"


def _open_outbox_and_topic(
    args: Namespace, outbox_name: str
) -> tuple[DataFrame, Topic]:
    outbox_df = ParquetTable(_get_spark(), args.input, SCHEMAS[outbox_name]).read()
    return outbox_df, open_output(_get_spark(), args.output, headers=SEND_ID_HEADER)


def _open_view(args: Namespace) -> KeyedView:
    view = Application(_get_spark(), args.state).view(all_views()[args.view])
    if not view.version():
        raise SystemExit(f"{args.state} holds no view {args.view} yet")
    return view


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
