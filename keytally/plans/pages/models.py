"""Models that predict whether a view will be long and forecast long views per page."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.functions.instants import utc_day
from keytally.operators.joins import lookup_join
from keytally.operators.records import POSITION_COLUMNS
from keytally.operators.skew import HotKeys
from keytally.plans.pages.records import long_views, views
from keytally.scratch import materialize
from keytally.sources.batches import BatchTable
from keytally.streaming.application import Application

# Each row holds the counts for either a page or a user; the other key column is null.
LONG_VIEW_MODEL_SCHEMA = "page string, user_id string, views bigint, long_views bigint"
SCORE_SCHEMA = (
    "partition_no int, log_offset bigint, is_long boolean, probability double"
)

_FEATURE_COLUMNS = ("page", "user_id")
_LOG_ODDS_LIMIT = 20.0


def train_long_view_model(records: DataFrame, model_path: str) -> None:
    """Save the total and long-view counts per page and per user."""
    counts_df = (
        views(records)
        .groupingSets([(feature,) for feature in _FEATURE_COLUMNS], *_FEATURE_COLUMNS)
        .agg(F.count("*").alias("views"), F.count_if("is_long").alias("long_views"))
    )
    BatchTable(records.sparkSession, model_path, LONG_VIEW_MODEL_SCHEMA).append(
        counts_df
    )


def score_long_views(
    app: Application, records: DataFrame, model_path: str, prior_weight: float = 5.0
) -> BatchTable:
    """Append each streamed view's probability of being long to a table, and return that table.

    The page and the user each shift the global log odds, as in naive Bayes. Their rates are smoothed toward
    the global rate with a pseudocount of ``prior_weight``, so rare and unseen values have little effect.
    """
    scores_table = app.table("long_view_scores", SCORE_SCHEMA)
    model_df = BatchTable(app.spark, model_path, LONG_VIEW_MODEL_SCHEMA).read_last()
    view_count, long_view_count = (
        model_df.filter("page IS NOT NULL")
        .agg(F.sum("views"), F.sum("long_views"))
        .first()
    )
    global_rate = ((long_view_count or 0) + 1) / ((view_count or 0) + 2)
    global_log_odds = _log_odds(F.lit(global_rate))
    effect = (
        _log_odds(
            (F.col("long_views") + prior_weight * global_rate)
            / (F.col("views") + prior_weight)
        )
        - global_log_odds
    )

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        scored_df, log_odds = batch_df, global_log_odds
        for feature in _FEATURE_COLUMNS:
            effects_df = model_df.select(
                feature, effect.alias(f"{feature}_effect")
            ).dropna()
            scored_df = lookup_join(
                scored_df, effects_df, HotKeys.find(batch_df, [feature])
            )
            log_odds += F.coalesce(f"{feature}_effect", F.lit(0.0))
        clipped_log_odds = F.greatest(
            F.least(log_odds, F.lit(_LOG_ODDS_LIMIT)), F.lit(-_LOG_ODDS_LIMIT)
        )
        scores_table.append(
            scored_df.withColumn("probability", 1 / (1 + F.exp(-clipped_log_odds))),
            batch_id,
        )

    app.run(
        "long_view_scores",
        views(records).select(*POSITION_COLUMNS, *_FEATURE_COLUMNS, "is_long"),
        score_batch,
        cache=True,
    )
    return scores_table


def forecast_traffic(
    records: DataFrame, start_date: date, horizon_days: int = 3
) -> DataFrame:
    """Return each page's ``forecast`` and ``actual_views`` for ``horizon_days`` days from ``start_date``.

    The model is fitted on earlier days. A page's expected count is its share of the site's long views
    times the site's mean for that day of the week. The forecast is the median of a Poisson distribution
    with that expectation, since the median minimizes absolute error.
    """
    daily_df = materialize(
        long_views(records)
        .groupBy("page", utc_day("log_time").alias("log_day"))
        .count()
    )
    history_df = daily_df.filter(F.col("log_day") < start_date)
    forecast_dates = [
        start_date + timedelta(days=offset) for offset in range(horizon_days)
    ]

    site_totals_df = history_df.groupBy("log_day").agg(F.sum("count").alias("views"))
    weekday_means = [
        F.avg(F.when(F.weekday("log_day") == day.weekday(), F.col("views")))
        for day in forecast_dates
    ]
    weights = site_totals_df.agg(
        *[F.coalesce(mean, F.avg("views")) / F.sum("views") for mean in weekday_means]
    ).first()
    weight_by_day = F.map_from_arrays(
        F.lit(forecast_dates), F.lit([weight or 0.0 for weight in weights])
    )

    page_totals_df = history_df.groupBy("page").agg(F.sum("count").alias("past_views"))
    weighted_df = page_totals_df.select(
        "*", F.explode(weight_by_day).alias("log_day", "weight")
    )
    return weighted_df.join(
        daily_df.filter(F.col("log_day") >= start_date), ["page", "log_day"], "left"
    ).select(
        "page",
        "log_day",
        F.coalesce("count", F.lit(0)).alias("actual_views"),
        F.floor(F.col("past_views") * F.col("weight") + 1 / 3)
        .cast("double")
        .alias("forecast"),
    )


def _log_odds(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))
