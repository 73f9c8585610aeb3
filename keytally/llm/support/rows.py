"""Helpers for passing input columns through an operator unchanged.

Operators pack the input into a single ``row`` struct so its column names cannot collide with
intermediate columns. Output columns overwrite input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ID_SENTINEL = 2**63 - 1


def pack_row(rows: DataFrame, keep: Sequence[str] | None = None) -> Column:
    """Pack the ``keep`` columns (default: all) into a struct named ``row``."""
    escaped_names = [name.replace("`", "``") for name in keep or rows.columns]
    return F.struct(*[f"`{name}`" for name in escaped_names]).alias("row")


def unpack_row(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``output_columns``, replacing same-named fields in place."""
    fields = rows.schema["row"].dataType.names
    input_columns = {
        name.lower() if name.lower() in output_columns else name: F.col("row")[name]
        for name in fields
    }
    return rows.select(
        *[
            column.alias(name)
            for name, column in (input_columns | output_columns).items()
        ]
    )


def id_order(id_column: str = "doc_id") -> Column:
    """Return the id as a non-null numeric sort key, ``id_order``, that sorts null ids last."""
    return F.coalesce(F.col(id_column).cast("bigint"), F.lit(_MAX_ID_SENTINEL)).alias(
        "id_order"
    )


def row_no() -> Column:
    """Return an id that is unique even for duplicate rows. It is stable only once the rows are materialized."""
    return F.monotonically_increasing_id().alias("row_no")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
