"""Streaming joins."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import add_duration, utc_day
from keytally.operators.joins import interval_join, lookup_join
from keytally.operators.records import (
    LOG_ORDER,
    POSITION_COLUMNS,
    as_table,
    repartition_for_write,
    drop_null_keys,
)
from keytally.operators.skew import HotKeys
from keytally.plans.bank.records import postings
from keytally.plans.pages.records import views
from keytally.scratch import cached, materialize
from keytally.sources.batches import BatchTable
from keytally.sources.views import ViewSpec
from keytally.streaming.aggregates import get_increments_table, maintain_sums
from keytally.streaming.application import Application
from keytally.streaming.state import run_with_state

THEMED_VIEW_SCHEMA = (
    "partition_no int, log_offset bigint, user_id string, page string, theme string"
)

# State for both sides of the stream-stream join. Postings set ``amount`` and page views set ``page``.
ACCOUNT_EVENT_SCHEMA = (
    "is_posting boolean, partition_no int, log_offset bigint, account string, log_time timestamp, amount int, "
    "page string, log_day date"
)
VIEWS_BEFORE_POSTINGS = ViewSpec(
    "views_before_postings",
    "posting_partition int, posting_offset bigint, view_partition int, view_offset bigint",
    "account string, amount int, page string",
)
# State for both sides of the table-table join. ``setting`` is the user's latest theme record, log position first.
THEMED_ACCOUNTS = ViewSpec(
    "themed_accounts",
    "account string",
    "setting struct<log_offset: bigint, partition_no: int, theme: string>, posting_count bigint, balance bigint",
)
THEME_TOTALS = ViewSpec(
    "theme_totals",
    "theme string",
    "accounts bigint, posting_count bigint, balance bigint",
)
_POSTING_KEYS = ["posting_partition", "posting_offset"]


def add_themes(
    app: Application, view_records: DataFrame, theme_records: DataFrame
) -> BatchTable:
    """Enrich each streamed page view with its user's theme as of this call and append it to the returned table."""
    enriched_table = app.table("themed_views", THEMED_VIEW_SCHEMA)
    themes = materialize(
        as_table(theme_records).selectExpr("msg_key AS user_id", "msg_value AS theme")
    )

    def enrich_batch(batch: DataFrame, origin: str) -> None:
        enriched_table.append(
            lookup_join(batch, themes, HotKeys.find(batch, ["user_id"])), origin
        )

    app.run(
        "themed_views",
        views(view_records).select(*POSITION_COLUMNS, "user_id", "page"),
        enrich_batch,
        cache=True,
    )
    return enriched_table


def join_postings_with_views(
    app: Application,
    bank_records: DataFrame,
    view_records: DataFrame,
    lookback: timedelta = timedelta(minutes=5),
) -> None:
    """Maintain ``VIEWS_BEFORE_POSTINGS`` by joining each posting to its user's page views within ``lookback``.

    An unmatched posting is written immediately with null view columns, and that row is retracted if
    a matching view arrives later. No watermark is needed and late records are never dropped. Each
    batch reads only the stored day partitions that overlap its join windows.
    """
    events_table = app.table("account_events", ACCOUNT_EVENT_SCHEMA, layout=["log_day"])
    output_view = app.view(VIEWS_BEFORE_POSTINGS)

    def join_events(
        posting_side: DataFrame, view_side: DataFrame, posted_before: bool
    ) -> DataFrame:
        joined = interval_join(
            _select_postings(posting_side),
            _select_views(view_side),
            "account",
            "posted_at",
            "viewed_at",
            lookback,
        )
        return joined.drop("posted_at", "viewed_at").withColumn(
            "posted_before", F.lit(posted_before)
        )

    def process_batch(batch: DataFrame, origin: str) -> None:
        if events_table.number_of(origin):
            day_range = F.sequence(
                *[
                    F.unix_date(utc_day(add_duration("log_time", delta)))
                    for delta in (-lookback, lookback)
                ]
            )
            (days,) = (
                batch.select(F.explode(day_range).alias("day"))
                .agg(F.collect_set("day"))
                .first()
            )
            history = events_table.read(before=origin).filter(
                F.unix_date("log_day").isin(days)
            )
            joined = join_events(batch, batch.unionByName(history), False).unionByName(
                join_events(history, batch, True)
            )
        else:
            joined = join_events(batch, batch, False)
        with cached(joined):
            matched = joined.select(*_POSTING_KEYS, "posted_before").distinct()
            unmatched = _select_postings(batch).join(
                matched, _POSTING_KEYS, "left_anti"
            )
            retractions = matched.filter("posted_before").withColumn(
                "withdrawn", F.lit(True)
            )
            changes = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True),
                [joined, unmatched, retractions],
            )
            output_view.upsert(changes, origin, deleted=F.isnotnull("withdrawn"))
        events_table.append(repartition_for_write(batch, "log_day"), origin)

    common_columns = [*POSITION_COLUMNS, "log_time"]
    combined_events = (
        postings(bank_records)
        .selectExpr(*common_columns, "true AS is_posting", "account", "amount")
        .unionByName(
            views(view_records).selectExpr(
                *common_columns, "false AS is_posting", "user_id AS account", "page"
            ),
            allowMissingColumns=True,
        )
    )
    account_events = combined_events.filter("account IS NOT NULL").withColumn(
        "log_day", utc_day("log_time")
    )
    app.run("views_before_postings", account_events, process_batch, cache=True)


def total_balances_by_theme(
    app: Application, bank_records: DataFrame, theme_records: DataFrame
) -> None:
    """Maintain account, posting and balance totals per current theme (including null) in ``THEME_TOTALS``.

    A change on either side retracts the account's old totals from its old theme and adds the new totals to
    its new theme. Arrival order does not matter. Themes with no remaining accounts keep totals of 0.
    """
    accounts_view = app.view(THEMED_ACCOUNTS)
    increments_table = get_increments_table(app, THEME_TOTALS)
    sum_exprs = [F.sum(name).alias(name) for name in ("posting_count", "balance")]

    def compute_deltas(state: DataFrame, sign: int) -> DataFrame:
        signed_exprs = [
            f"{sign} * {name} AS {name}" for name in ("posting_count", "balance")
        ]
        return state.filter("posting_count > 0").selectExpr(
            "setting.theme", f"{sign} AS accounts", *signed_exprs
        )

    def update_state(batch: DataFrame, state: DataFrame, origin: str) -> None:
        old_state = state.select(*batch.columns).join(
            batch.select("account").distinct(), "account"
        )
        with cached(
            batch.unionByName(old_state)
            .groupBy("account")
            .agg(F.max("setting").alias("setting"), *sum_exprs)
        ) as new_state:
            deltas = compute_deltas(new_state, 1).unionByName(
                compute_deltas(old_state, -1)
            )
            increments_table.append(
                deltas.groupBy("theme").agg(
                    F.sum("accounts").alias("accounts"), *sum_exprs
                ),
                origin,
            )
            accounts_view.upsert(new_state, origin)

    setting = F.struct(*LOG_ORDER, F.col("msg_value").alias("theme")).alias("setting")
    themes = drop_null_keys(theme_records).select(
        F.col("msg_key").alias("account"), setting
    )
    amounts = postings(bank_records).selectExpr(
        "account", "1L AS posting_count", "bigint(amount) AS balance"
    )
    lookup_keys = drop_null_keys(
        bank_records.select("msg_key").union(theme_records.select("msg_key"))
    ).toDF("account")
    run_with_state(
        app,
        accounts_view,
        amounts.unionByName(themes, allowMissingColumns=True),
        update_state,
        lookup_keys,
    )
    maintain_sums(app, THEME_TOTALS)


def _select_postings(events: DataFrame) -> DataFrame:
    return events.filter("is_posting").selectExpr(
        "partition_no AS posting_partition",
        "log_offset AS posting_offset",
        "log_time AS posted_at",
        "account",
        "amount",
    )


def _select_views(events: DataFrame) -> DataFrame:
    return events.filter("NOT is_posting").selectExpr(
        "partition_no AS view_partition",
        "log_offset AS view_offset",
        "log_time AS viewed_at",
        "account",
        "page",
    )
