"""Maintain per-key aggregates in materialized views and publish their changes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.counts import encode_count
from keytally.operators.aggregates import (
    Measures,
    aggregate,
    count,
    running_aggregate,
    total,
)
from keytally.operators.folds import Fold, fold_by_key
from keytally.operators.ordered import KeyOrder, is_last
from keytally.operators.records import LOG_ORDER, as_table
from keytally.scratch import cached
from keytally.sources.batches import BatchTable
from keytally.sources.topics import Topic
from keytally.sources.views import KeyedView, ViewSpec
from keytally.streaming.application import Application, BatchHandler
from keytally.streaming.state import check_log_order, record_position, run_with_state


def maintain_view(
    app: Application,
    spec: ViewSpec,
    totals: DataFrame,
    on_change: BatchHandler | None = None,
) -> None:
    """Materialize the streaming aggregate ``totals`` as a view.

    On each trigger, ``on_change`` receives only the latest row of each changed key.
    """
    view = app.view(spec)

    def upsert_batch(batch_df: DataFrame, origin: str) -> None:
        if not view.upsert(batch_df, origin):
            # Spark commits its state store only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        if on_change:
            on_change(batch_df, origin)

    # Spark 4.1 fails to cache a micro-batch with a known sort order. A generator hides the ordering from the planner.
    totals = totals.selectExpr("inline(array(struct(*)))")
    app.run(
        spec.name,
        totals,
        upsert_batch,
        output_mode="update",
        cache=on_change is not None,
    )


def maintain_sums(app: Application, spec: ViewSpec) -> None:
    """Maintain a view of per-key sums of the rows that another stage appends to ``get_increments_table(app, spec)``."""
    increments = get_increments_table(app, spec).as_source().stream()
    keys = app.view(spec).keys
    sums = {name: total(name) for name in increments.columns if name not in keys}
    maintain_view(app, spec, aggregate(increments, keys, sums))


def get_increments_table(app: Application, spec: ViewSpec) -> BatchTable:
    """Return the table of signed increments to apply to a view of sums."""
    return app.table(f"{spec.name}_increments", f"{spec.keys}, {spec.values}")


def maintain_fold_state(
    app: Application,
    spec: ViewSpec,
    rows: DataFrame,
    fold: Fold,
    asked: DataFrame | None = None,
) -> None:
    """Maintain each key's ``fold`` state in a view. A record that arrives out of log order fails the job.

    ``asked`` is an optional stream for state lookups that has the same keys as ``rows`` but is cheaper to compute.
    """
    view = app.view(spec)

    def update_state(batch_df: DataFrame, stored: DataFrame, origin: str) -> None:
        if view.version():
            check_log_order(batch_df, stored, view.keys)
        join_key = F.struct(*view.keys)
        last_positions = batch_df.groupBy(join_key.alias("_key")).agg(
            F.max(record_position()).alias("last_record")
        )
        states = fold_by_key(batch_df, view.keys, LOG_ORDER, fold, stored)
        view.upsert(
            states.withColumn("_key", join_key).join(last_positions, "_key"), origin
        )

    run_with_state(
        app,
        view,
        rows.select(*dict.fromkeys([*view.keys, *LOG_ORDER, *fold.inputs])),
        update_state,
        asked,
    )


def compute_updated_totals(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge the batch ``rows`` into the ``stored`` totals and return the new totals for the keys in the batch."""
    totals = aggregate(
        rows,
        keys,
        {**measures, "_new_rows": count()},
        stored.withColumn("_new_rows", F.lit(0)),
    )
    return totals.filter("_new_rows > 0").drop("_new_rows")


@contextmanager
def per_record_updates(
    view: KeyedView,
    rows: DataFrame,
    stored: DataFrame,
    measures: Measures,
    origin: str,
    any_order: bool = False,
) -> Iterator[DataFrame]:
    """Apply a batch to ``view`` and yield its rows with their per-key running totals.

    A record that arrives out of log order fails the job. With ``any_order``, it is applied in the batch it arrives in.
    """
    if view.version() and not any_order:
        check_log_order(rows, stored, view.keys)
    key_order = KeyOrder.profile(rows, view.keys, LOG_ORDER)
    updates = running_aggregate(rows, key_order, measures, stored, _is_last=is_last())
    with cached(updates.filter("log_offset IS NOT NULL")) as updates:
        view.upsert(
            updates.filter("_is_last").withColumn("last_record", record_position()),
            origin,
        )
        yield updates.drop("_is_last")


def publish_counts(
    counts: DataFrame,
    key_col: str,
    count_col: str,
    outputs: Sequence[Topic],
    origin: str,
) -> None:
    """Publish one keyed record per row to each topic, with the count encoded as 8 bytes."""
    records = counts.select(
        F.col(key_col).alias("msg_key"),
        encode_count(count_col).alias("msg_value"),
        F.current_timestamp().alias("log_time"),
    )
    for topic in outputs:
        topic.publish(records, origin)


def with_published_count(view: KeyedView, output: Topic) -> DataFrame:
    """Return the view's rows with ``value_hex``, the hex-encoded latest value in ``output`` for each key."""
    (key,) = view.keys
    published_df = as_table(output.read()).select(
        F.col("msg_key").alias(key), F.hex("msg_value").alias("value_hex")
    )
    return view.read().join(published_df, key, "left")
