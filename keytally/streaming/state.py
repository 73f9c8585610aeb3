"""Looks up the stored rows for each micro-batch's keys in Spark's state store.

Spark's arbitrary stateful operators send all rows for a key to a single Python task. This module instead
uses a standard streaming aggregation (latest row per key) over two inputs: the rows the job has written
to its view, and a placeholder row for each key a batch looks up. In update mode, Spark emits only the
rows for those keys, using point lookups, and partially aggregates hot keys before the shuffle. The cost
of a batch therefore scales with its own size and that of the previous batch, regardless of total state size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.operators.records import LOG_ORDER
from keytally.sources.views import KeyedView
from keytally.streaming.application import Application

# Called with the batch's rows, the stored state rows and the batch's origin.
StateHandler = Callable[[DataFrame, DataFrame, str], None]


class OutOfOrderError(RuntimeError):
    """Raised when an order-dependent job receives a record after processing a later one for the same key."""


def run_with_state(
    app: Application,
    view: KeyedView,
    stream_df: DataFrame,
    handler: StateHandler,
    asked: DataFrame | None = None,
) -> None:
    """Call ``handler(batch_df, state_df, origin)`` for each non-empty micro-batch of ``stream_df``.

    ``state_df`` holds the rows of ``view`` as they were before the batch, covering at least the batch's
    keys. Pass ``asked`` to take the lookup keys from another stream over the same records, such as the raw
    records before decoding. Both DataFrames are cached. The handler persists new state with ``view.upsert``.
    """
    changes_df = view.changes()
    value_columns = [
        name for name in changes_df.columns if name not in (*view.keys, "changed_in")
    ]
    # inline_outer makes the keys nullable, so the state schema is the same whichever input is empty.
    lookup_keys_df = (stream_df if asked is None else asked).select(
        F.inline_outer(F.array(F.struct(*view.keys)))
    )
    state_input_df = changes_df.unionByName(lookup_keys_df, allowMissingColumns=True)
    latest_df = state_input_df.groupBy(*view.keys).agg(
        F.max_by(F.struct(*value_columns), "changed_in").alias("_newest")
    )
    active_df = (
        latest_df.select(*view.keys, "_newest.*").filter("NOT deleted").drop("deleted")
    )

    def process_batch(df: DataFrame, origin: str) -> None:
        batch_df, state_df = (
            df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in ("record", "stored")
        )
        # count() also consumes the whole batch; otherwise Spark would not commit its state.
        if batch_df.count():
            handler(batch_df, state_df, origin)

    record_structs = stream_df.selectExpr("struct(*) AS record")
    state_structs = active_df.selectExpr("struct(*) AS stored")
    combined_df = record_structs.unionByName(state_structs, allowMissingColumns=True)
    app.run(
        view.spec.name,
        combined_df,
        process_batch,
        output_mode="update",
        cache=True,
        feeds_itself=True,
    )


def record_position() -> Column:
    """Return a record's log position as a struct matching a view's ``last_record`` column."""
    return F.struct(*LOG_ORDER)


def check_log_order(
    batch_df: DataFrame, state_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``OutOfOrderError`` if a record is at or before its key's ``last_record`` in the same partition."""
    min_offsets_df = batch_df.groupBy(*dict.fromkeys([*keys, "partition_no"])).agg(
        F.min("log_offset").alias("log_offset")
    )
    joined_df = min_offsets_df.join(state_df.select(*keys, "last_record"), list(keys))
    raise_if_out_of_order(
        joined_df.filter(
            "partition_no = last_record.partition_no AND log_offset <= last_record.log_offset"
        )
    )


def raise_if_out_of_order(out_of_order_df: DataFrame) -> None:
    """Raise ``OutOfOrderError`` with a sample row if ``out_of_order_df`` is not empty."""
    if sample_row := out_of_order_df.first():
        raise OutOfOrderError(
            f"a record came after a later one of its key: {sample_row.asDict(recursive=True)}"
        )
