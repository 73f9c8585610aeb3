"""Batch joins across topics. Each function takes raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.operators.joins import as_of_join
from keytally.operators.records import (
    POSITION_COLUMNS,
    TIME_ORDER,
    drop_null_keys,
    latest_per_key,
)
from keytally.plans.bank.records import postings
from keytally.plans.pages.records import views, with_user_id
from keytally.plans.votes.records import votes


def join_views_with_color(view_records: DataFrame, vote_lines: DataFrame) -> DataFrame:
    """Join each page view to the user's latest vote as of the view time, adding its colour and timestamp."""
    events = views(view_records).select(*TIME_ORDER, "user_id", "page")
    changes = votes(vote_lines).withColumn("voted_at", F.col("log_time"))
    joined = as_of_join(
        events,
        changes,
        "user_id",
        TIME_ORDER,
        ["color", "voted_at"],
        with_user_id(view_records),
    )
    return joined.select(*POSITION_COLUMNS, "user_id", "page", "color", "voted_at")


def overview(
    vote_lines: DataFrame, bank_records: DataFrame, view_records: DataFrame
) -> DataFrame:
    """Return the favourite colour, balance and page views for each user found in any topic.

    Postings and views are aggregated together, and joining the result to the colours needs no extra shuffle.
    """
    colors = latest_per_key(votes(vote_lines), ["user_id"], TIME_ORDER).select(
        "user_id", "color"
    )
    amounts = postings(bank_records).selectExpr("account AS user_id", "amount")
    page_views = views(drop_null_keys(view_records)).select("user_id", "log_time")
    activity = (
        amounts.unionByName(page_views, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.sum("amount").alias("balance"),
            F.max("log_time").alias("last_viewed"),
            F.count("log_time").alias("views"),
        )
    )
    return colors.join(activity, "user_id", "full").fillna({"views": 0})
