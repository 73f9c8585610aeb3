"""Batch reports on accounts. Each takes the raw records of the bank topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.instants import utc_day
from keytally.functions.payloads import INT_MAX, INT_MIN
from keytally.operators.aggregates import running_aggregate
from keytally.operators.folds import Fold, fold_by_key
from keytally.operators.graphs import connected_components
from keytally.operators.joins import lookup_join
from keytally.operators.ordered import (
    KeyOrder,
    running_scan,
    running_count,
    running_sum,
)
from keytally.operators.records import LOG_ORDER, POSITION_COLUMNS, drop_null_keys
from keytally.operators.skew import HotKeys
from keytally.plans.bank.records import balance_measures, account_log_order, postings
from keytally.scratch import materialize, release


def running_balances(
    records: DataFrame, account_order: KeyOrder | None = None
) -> DataFrame:
    """Return each posting with its account's running count, balance and latest event time, in log order."""
    account_order = account_order or account_log_order(records)
    postings_df = account_order.pinned(
        postings(records).select(
            *POSITION_COLUMNS, "log_time", "account", "amount", "event_time"
        )
    )
    return running_aggregate(postings_df, account_order, balance_measures()).drop(
        "event_time"
    )


def balances_without_overdraft(records: DataFrame) -> DataFrame:
    """Return each account's balance when postings that would overdraw it are declined.

    Declining a posting can only raise the balance, so the only candidates are postings that take the
    unadjusted running sum to a new negative minimum. Spark finds them and sums all postings in parallel;
    only the candidates are folded sequentially, to subtract the declined postings from the totals.
    """

    def decline_if_overdrawn(state: tuple, amount: int, running_total: int) -> tuple:
        accepted, refused, balance, withheld = state
        if running_total + withheld < 0:
            return accepted - 1, refused + 1, balance - amount, withheld - amount
        return state

    account_order = account_log_order(records)
    postings_df = account_order.pinned(
        postings(records).select(*POSITION_COLUMNS, "account", "amount")
    )
    with_running_sum = account_order.pinned(
        account_order.annotate(postings_df, total=running_sum("amount"))
    )
    with_running_min = materialize(
        account_order.annotate(
            with_running_sum,
            low=running_scan(F.col("total") - F.col("amount"), F.min, F.least),
        )
    )
    release(postings_df, with_running_sum)
    account_totals = with_running_min.groupBy("account").agg(
        F.count("*").alias("accepted"), F.sum("amount").alias("balance")
    )
    initial_states = account_totals.withColumns(
        {"refused": F.lit(0), "withheld": F.lit(0)}
    )
    state_schema = "accepted bigint, refused bigint, balance bigint, withheld bigint"
    fold = Fold(state_schema, (0, 0, 0, 0), ["amount", "total"], decline_if_overdrawn)
    return fold_by_key(
        with_running_min.filter("total < low"),
        ["account"],
        LOG_ORDER,
        fold,
        initial_states,
    ).drop("withheld")


def amount_profiles(records: DataFrame) -> DataFrame:
    """Return summary statistics of each account's amounts, with its earliest and latest event times."""
    return (
        postings(records)
        .groupBy("account")
        .agg(
            F.count("*").alias("posting_count"),
            F.sum("amount").alias("sum_amount"),
            (F.sum("amount") / F.count("*")).alias("avg_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.stddev_pop("amount").alias("stddev_amount"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("latest_time"),
        )
    )


def daily_statements(records: DataFrame) -> DataFrame:
    """Return deposits, withdrawals, and opening and closing balances per account and event date."""
    amount = F.col("amount").cast("bigint")
    daily_totals = (
        postings(records)
        .groupBy("account", utc_day("event_time").alias("posting_day"))
        .agg(
            F.count("*").alias("posting_count"),
            F.sum(F.greatest(amount, F.lit(0))).alias("deposits"),
            F.sum(F.greatest(-amount, F.lit(0))).alias("withdrawals"),
        )
    )
    net_amount = F.col("deposits") - F.col("withdrawals")
    closing_balance = F.sum(net_amount).over(
        Window.partitionBy("account").orderBy("posting_day")
    )
    return daily_totals.withColumns(
        {
            "opening_balance": closing_balance - net_amount,
            "closing_balance": closing_balance,
        }
    )


def overdrafts(records: DataFrame) -> DataFrame:
    """Summarize each run of postings that leave an account overdrawn, with the offset that clears it."""
    account_order = account_log_order(records)
    is_overdrawn = F.col("balance") < 0
    was_overdrawn = F.col("balance") - F.col("amount") < 0
    balances = running_balances(records, account_order).select(
        *POSITION_COLUMNS, "account", "amount", "balance"
    )
    overdraft_postings = account_order.pinned(
        balances.filter(is_overdrawn | was_overdrawn)
    )
    with_episode_no = account_order.annotate(
        overdraft_postings, episode_no=running_count(~was_overdrawn)
    )
    return with_episode_no.groupBy("account", "episode_no").agg(
        F.min("log_offset").alias("start_offset"),
        F.max(F.when(~is_overdrawn, F.col("log_offset"))).alias("cleared_offset"),
        F.count_if(is_overdrawn).alias("posting_count"),
        F.min("balance").alias("lowest_balance"),
    )


def overflowing_balances(records: DataFrame) -> DataFrame:
    """Return the accounts whose running balance overflows a 32-bit integer, with the wrapped balance."""
    is_overflow = ~F.col("balance").between(INT_MIN, INT_MAX)
    overflow_stats = (
        running_balances(records)
        .groupBy("account")
        .agg(
            F.min(F.when(is_overflow, F.col("log_offset"))).alias("first_offset"),
            F.count_if(is_overflow).alias("wrong_updates"),
            F.sum("amount").alias("balance"),
        )
    )
    wrapped_balance = (F.pmod(F.col("balance") - INT_MIN, 2**32) + INT_MIN).cast("int")
    return overflow_stats.filter("wrong_updates > 0").withColumn(
        "wrapped_balance", wrapped_balance
    )


def find_duplicate_payloads(records: DataFrame) -> DataFrame:
    """Return each account's duplicate postings, with the total amount of the extra copies.

    Records are grouped first, so each duplicated payload is decoded only once.
    """
    payload_counts = (
        drop_null_keys(records)
        .groupBy("msg_key", "msg_value")
        .agg(
            F.count("*").alias("copies"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )
    return postings(payload_counts.filter("copies > 1")).selectExpr(
        "account",
        "msg_value",
        "copies",
        "first_offset",
        "last_offset",
        "amount * (copies - 1) AS excess_amount",
    )


def account_groups(records: DataFrame) -> DataFrame:
    """Group accounts into connected components, linking each account to other holder names on its postings."""
    is_link = (
        (F.col("account") != "")
        & (F.col("holder_name") != "")
        & (F.col("holder_name") != F.col("account"))
    )
    totals_by_name = materialize(
        postings(records)
        .groupBy("account", F.when(is_link, F.col("holder_name")).alias("other_name"))
        .agg(F.sum("amount").alias("amount"))
    )
    components = connected_components(
        totals_by_name.selectExpr("account AS source", "other_name AS target")
    )
    balances = totals_by_name.groupBy("account").agg(F.sum("amount").alias("balance"))
    members = materialize(
        balances.join(
            components.withColumnRenamed("node", "account"), "account", "left"
        ).withColumn("component", F.coalesce("component", "account"))
    )
    groups = members.groupBy("component").agg(
        F.min("account").alias("group_id"),
        F.count("*").alias("group_accounts"),
        F.sum("balance").alias("group_balance"),
    )
    return lookup_join(
        members, groups, HotKeys.find(members, ["component"]), "inner"
    ).select("account", "group_id", "group_accounts", "balance", "group_balance")
