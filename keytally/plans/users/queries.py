"""Queries that join several topics by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.operators.records import TIME_ORDER
from keytally.plans.users import jobs, reports
from keytally.sources.catalog import table
from keytally.streaming.application import Application
from keytally.streaming.replay import replay_in_batches


def stream_table_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed page view with the user's current theme.

    The theme table is read once at startup. Views from unknown users are kept with a null theme.
    """
    app = Application.fresh(spark, "themed-views")
    views = table(spark, data_dir, "page_views")
    themes = table(spark, data_dir, "user_themes")
    return jobs.add_themes(app, views.stream(), themes.read()).read()


def posting_view_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bank posting to the account holder's page views from the preceding five minutes.

    Shows which pages lead to transactions. Postings with no matching view have null view columns.
    """
    app = Application.fresh(spark, "views-before-postings")
    transactions = table(spark, data_dir, "bank_transactions")
    views = table(spark, data_dir, "page_views")
    # Out-of-order batches would produce the same matches, but each would scan every stored day.
    jobs.join_postings_with_views(
        app, transactions.stream_in_order(TIME_ORDER), views.stream_in_order(TIME_ORDER)
    )
    return app.view(jobs.VIEWS_BEFORE_POSTINGS).read()


def table_table_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the total balance per theme as postings arrive and users change or delete their theme.

    Both topics are replayed in multiple batches so that theme changes reassign previously stored balances.
    """
    app = Application.fresh(spark, "theme-totals")
    topics = [
        table(spark, data_dir, name).read()
        for name in ("bank_transactions", "user_themes")
    ]
    jobs.total_balances_by_theme(
        app, *[replay_in_batches(records, batches=2) for records in topics]
    )
    return app.view(jobs.THEME_TOTALS).read().filter("accounts > 0")


def views_with_color_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view with the user's favourite colour as of the view time.

    Joining to the current colour would leak later votes into earlier views.
    """
    views = table(spark, data_dir, "page_views")
    votes = table(spark, data_dir, "color_votes")
    return reports.join_views_with_color(views.read(), votes.read())


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their favourite colour, balance and page views.

    Includes users who appear in only one of the topics.
    """
    table_names = ("color_votes", "bank_transactions", "page_views")
    return reports.overview(
        *[table(spark, data_dir, name).read() for name in table_names]
    )
