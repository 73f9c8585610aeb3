"""Queries over ``page_views`` and ``view_outbox``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.counts import format_count_line, decode_count
from keytally.operators.records import (
    LOG_ORDER,
    SOURCE_HEADERS,
    as_table,
    source_position_columns,
)
from keytally.plans.pages import audience, jobs, models, navigation, reports, windows
from keytally.plans.periods import CUTOVER_TIME, TRAINING_END
from keytally.scratch import materialize, new_scratch_path
from keytally.sources.batches import BatchTable
from keytally.sources.catalog import table
from keytally.sources.tables import ParquetTable
from keytally.streaming.application import Application
from keytally.streaming.ingest import SEND_ID_HEADER, deduplicate_stream
from keytally.streaming.replay import split_at_time


def page_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's all-time long-view count from the stream's materialized view.

    Views with a duration of 10 or less are excluded as bounces.
    """
    app = Application.fresh(spark, "page-views")
    jobs.count_page_views(app, _page_views_table(spark, data_dir).stream())
    return app.view(jobs.PAGE_COUNTS).read()


def state_snapshot(
    spark: SparkSession, data_dir: str, cutover_time: datetime = CUTOVER_TIME
) -> DataFrame:
    """Snapshot a running job's page counts from a separate reader after each of two input batches.

    The reader needs only the state directory. It sees only complete batches and never blocks the job.
    """
    with Application.fresh(
        spark, "page-snapshots", flush_interval="100 milliseconds"
    ) as app:
        input_topic = app.topic("page_views")
        reader = Application(spark, app.folder).view(jobs.PAGE_COUNTS)
        jobs.count_page_views(app, input_topic.stream())
        snapshots = []
        for snapshot_no, batch_df in enumerate(
            split_at_time(_page_views_table(spark, data_dir).read(), cutover_time),
            start=1,
        ):
            input_topic.append(batch_df)
            app.catch_up()
            snapshots.append(
                reader.read().select(F.lit(snapshot_no).alias("snapshot_no"), "*")
            )
    return DataFrame.union(*snapshots)


def publish_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish page counts to a binary topic, then decode and format them as a consumer would.

    This covers the end-to-end path from a view to a downstream system's ``page=count`` line.
    """
    app = Application.fresh(spark, "page-count-records")
    output_topic = app.topic("page_counts", value_type="binary")
    jobs.count_page_views(
        app, _page_views_table(spark, data_dir).stream(), [output_topic]
    )
    return as_table(output_topic.read()).select(
        F.col("msg_key").alias("page"),
        F.hex("msg_value").alias("value_hex"),
        format_count_line("msg_key", decode_count("msg_value")).alias("line"),
    )


def publish_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view outbox without deduplicating retries, and return the published records.

    Double-counting a view does little harm, so the producer skips the check. Rows without a user are
    quarantined.
    """
    app = Application.fresh(spark, "view-sender")
    topic = app.topic("page_views", headers=SEND_ID_HEADER, partitions=24)
    jobs.publish_views(
        table(spark, data_dir, "view_outbox").read(),
        topic,
        f"{app.folder}/without_user",
    )
    return topic.read().select("send_id", "msg_key", "log_time", "msg_value")


def idempotent_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the view outbox into a table, writing each send exactly once.

    Retries are deduplicated by send ID, so distinct sends with identical content are both retained.
    """
    app = Application.fresh(spark, "view-ingest")
    outbox_table = table(spark, data_dir, "view_outbox")
    sends_table = ParquetTable(spark, f"{app.folder}/sends", outbox_table.schema)
    app.append_files(
        "ingest", deduplicate_stream(outbox_table.stream()), sends_table.path
    )
    return sends_table.read()


def decode_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stream's JSON objects into a typed table.

    The table is partitioned by day, so date-range reports benefit from partition pruning.
    """
    app = Application.fresh(spark, "view-decode")
    return (
        jobs.write_typed_views(app, _page_views_table(spark, data_dir).stream())
        .read()
        .drop("log_day")
    )


def rekey_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish long views to a new 16-partition topic keyed by page.

    A consumer of one partition then sees all views of its pages, in timestamp order and with
    contiguous offsets.
    """
    app = Application.fresh(spark, "view-rekey")
    topic = app.topic(
        "views_by_page", headers=SOURCE_HEADERS, partitions=16, by_partition=True
    )
    jobs.republish_by_page(_page_views_table(spark, data_dir).read(), topic)
    return topic.read().select(
        *source_position_columns(),
        "msg_key",
        "msg_value",
        F.col("partition_no").alias("new_partition"),
        F.col("log_offset").alias("new_offset"),
    )


def tumbling_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed long views per page in one-minute tumbling windows, including late views.

    Windows never close, so the counts are complete however late a record arrives.
    """
    app = Application.fresh(spark, "page-windows")
    windows.count_per_window(app, _page_views_table(spark, data_dir).stream())
    return (
        app.view(windows.WINDOW_COUNTS)
        .read()
        .select("window_start", "window_end", "page", "views")
    )


def page_count_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late long views per page and minute, with a ten-minute grace period.

    On-time counts are final once a window closes; late counts show how many views that excludes.
    """
    app = Application.fresh(spark, "page-grace")
    windows.count_with_grace(
        app, _page_views_table(spark, data_dir).stream_in_order(LOG_ORDER)
    )
    return app.view(windows.GRACE_COUNTS).read()


def hourly_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored leaderboard of the three most viewed pages per hour.

    Late views can still update a past hour and displace a page from its top three.
    """
    app = Application.fresh(spark, "page-leaders")
    windows.keep_hourly_leaders(app, _page_views_table(spark, data_dir).stream())
    return app.view(windows.LEADERBOARD).read()


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream by user with a 30-minute inactivity gap.

    A late view that bridges a gap merges two stored sessions into one.
    """
    app = Application.fresh(spark, "sessions")
    audience.keep_sessions(app, _page_views_table(spark, data_dir).stream())
    return app.view(audience.SESSIONS).read()


def custom_fold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's smoothed view duration and long-view streaks by folding over the stream.

    Recent views are weighted most heavily, so the metrics track changes in a user's interest.
    """
    app = Application.fresh(spark, "habits")
    audience.keep_habits(
        app, _page_views_table(spark, data_dir).stream_in_order(LOG_ORDER)
    )
    return app.view(audience.VIEWING_HABITS).read().drop("opening_streak")


def approx_page_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's long-view count and approximate distinct viewers, using bounded state per page.

    An exact count would have to keep every (page, user) pair in state indefinitely.
    """
    app = Application.fresh(spark, "page-reach")
    audience.estimate_page_reach(app, _page_views_table(spark, data_dir).stream())
    return app.view(audience.PAGE_REACH).read()


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users from one stored HyperLogLog sketch per day.

    Daily distinct counts are not additive because users return. Sketches can be merged over any period.
    """
    sketch_table = BatchTable(
        spark, new_scratch_path(spark, "daily-audience"), reports.DAILY_AUDIENCE_SCHEMA
    )
    sketch_table.append(
        reports.daily_audience(_page_views_table(spark, data_dir).read())
    )
    return reports.rolling_audience(sketch_table.read())


def trailing_minute_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's trailing 60-second long-view count at each of its long-view timestamps.

    Unlike tumbling windows, this detects peaks that span a minute boundary.
    """
    return reports.rolling_view_counts(_page_views_table(spark, data_dir).read())


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and view-duration metrics per page.

    These distinguish pages with high engagement from pages that only have high traffic.
    """
    return reports.engagement_metrics(_page_views_table(spark, data_dir).read())


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention for each day's cohort of new viewers.

    This shows whether traffic comes from returning or new visitors.
    """
    return reports.retention(_page_views_table(spark, data_dir).read())


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by running PageRank on the user navigation graph.

    A page ranks high if important pages lead to it, even when it has few views itself.
    """
    return navigation.compute_page_ranks(_page_views_table(spark, data_dir).read())


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's click depth from the home page, based on observed transitions.

    Deep pages are hard to find, and pages with a null depth are reached only from external entry points.
    """
    return navigation.compute_click_depths(_page_views_table(spark, data_dir).read())


def next_page_prediction(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return three suggested pages and the actual next page for each transition after the training period.

    The suggestions can drive prefetching or links; the actual page is the label for evaluating them.
    """
    train_df, test_df = split_at_time(
        materialize(navigation.moves(_page_views_table(spark, data_dir).read())),
        training_end,
    )
    model_path = new_scratch_path(spark, "next-page-model")
    navigation.train_next_page_model(train_df, model_path)
    return navigation.suggest_next_pages(test_df.drop("log_time"), model_path)


def long_view_prediction(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability that each view streamed after the training period is long.

    The prediction is available when a view starts; ``is_long`` is the label for evaluating it.
    """
    app = Application.fresh(spark, "long-view-model")
    train_df, _ = split_at_time(_page_views_table(spark, data_dir).read(), training_end)
    _, test_df = split_at_time(
        _page_views_table(spark, data_dir).stream(), training_end
    )
    models.train_long_view_model(train_df, f"{app.folder}/model")
    return models.score_long_views(app, test_df, f"{app.folder}/model").read()


def page_traffic_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return each page's forecast and actual long views for the three days after the training period.

    This supports capacity planning, and a large forecast error flags a page whose traffic has changed.
    """
    return models.forecast_traffic(
        _page_views_table(spark, data_dir).read(), training_end.date()
    )


def _page_views_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    return table(spark, data_dir, "page_views")
