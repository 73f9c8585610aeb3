"""User-defined, order-dependent folds over each key's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, repeat

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytally.operators.skew import HotKeys

_STATES_PER_BATCH = 10_000
_PIECE_COLUMN = "fold_piece"


@dataclass(frozen=True)
class Fold:
    """A fold that starts from ``initial`` and updates the state with ``step(state, *inputs)`` for each row.

    The state is a tuple matching the DDL schema in ``state``, and ``inputs`` lists the columns passed
    to ``step``. A fold is inherently sequential, so each key is processed by a single task.
    If consecutive row ranges can be folded independently and their states combined, also provide
    ``merge(earlier, later)`` so that hot keys can be split across tasks.
    """

    state: str
    initial: tuple
    inputs: Sequence[str]
    step: Callable[..., tuple]
    merge: Callable[[tuple, tuple], tuple] | None = None


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with its final state. Keys in ``state_df`` resume from their stored state.

    Rows stream through ``fold.step`` in Arrow batches in a single pass, so a key's rows need not fit in memory.
    """
    df = df.select(*dict.fromkeys([*keys, *order_by, *fold.inputs]))
    if fold.merge and (hot_keys := HotKeys.find(df, keys, order_by)).cuts:
        partial_states_df = _fold_groups(
            hot_keys.with_piece(df, _PIECE_COLUMN),
            [*keys, _PIECE_COLUMN],
            order_by,
            fold,
        )
        return _fold_groups(
            partial_states_df, keys, [_PIECE_COLUMN], _make_merge_fold(fold), state_df
        )
    return _fold_groups(df, keys, order_by, fold, state_df)


def _make_merge_fold(fold: Fold) -> Fold:
    """Build a fold that merges the partial states of consecutive row ranges."""
    merge = fold.merge
    state_columns = StructType.fromDDL(fold.state).names
    return Fold(
        fold.state,
        fold.initial,
        state_columns,
        lambda state, *partial_state: merge(state, partial_state),
    )


def _fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
    state_df: DataFrame | None = None,
) -> DataFrame:
    state_schema = StructType.fromDDL(fold.state)
    input_df = df.withColumn("_start", F.lit(None).cast(state_schema))
    if state_df is not None:
        initial_states_df = state_df.select(
            *keys, F.struct(*state_schema.names).cast(state_schema).alias("_start")
        )
        input_df = input_df.unionByName(initial_states_df, allowMissingColumns=True)
    # Only the first row of a group carries the key, so the remaining rows send just their inputs to Python.
    sort_order = [F.col("_start").isNull(), *order_by]
    is_group_start = (
        F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*sort_order)).isNull()
    )
    marked_df = input_df.withColumn(
        "_opens", F.when(is_group_start, F.struct(*keys, "_start"))
    )
    input_columns = [
        F.col(name).alias(f"_input_{index}") for index, name in enumerate(fold.inputs)
    ]
    result_schema = StructType([*df.select(*keys).schema, *state_schema])
    return marked_df.select("_opens", *input_columns).mapInArrow(
        _make_partition_fold(fold.initial, fold.step), result_schema
    )


def _make_partition_fold(initial: tuple, step: Callable[..., tuple]) -> Callable:
    """Build a function that folds one sorted partition. A stored-state row starts its group and has no inputs."""

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = []

        def iter_final_states() -> Iterator[tuple]:
            group_key, state = None, initial
            for batch in batches:
                group_markers, *input_columns = batch.columns
                fields[:] = [
                    *list(group_markers.type)[:-1],
                    *group_markers.type["_start"].type,
                ]
                input_rows = (
                    zip(*[column.to_pylist() for column in input_columns])
                    if input_columns
                    else repeat(())
                )
                for group_marker, step_args in zip(
                    group_markers.to_pylist(), input_rows
                ):
                    if group_marker:
                        if group_key is not None:
                            yield (*group_key, *state)
                        *group_key, stored_state = group_marker.values()
                        state = (
                            tuple(stored_state.values())
                            if stored_state
                            else step(initial, *step_args)
                        )
                    else:
                        state = step(state, *step_args)
            if group_key is not None:
                yield (*group_key, *state)

        final_states = iter_final_states()
        while chunk := list(islice(final_states, _STATES_PER_BATCH)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), fields)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

    return fold_partition
