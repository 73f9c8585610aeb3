"""Record-level transformations and helpers for reading a keyed changelog as a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that uniquely identify a record within its topic.
POSITION_COLUMNS = ("partition_no", "log_offset")
# Sort order for a key's records when the topic is partitioned by that key.
LOG_ORDER = ("log_offset", "partition_no")
# Sort order for records across partitions, where offsets are not comparable.
TIME_ORDER = ("log_time", "partition_no", "log_offset")
# Headers that store the source partition and offset of a republished record.
SOURCE_HEADERS = "source_partition int, source_offset bigint"


def with_source_topic(records: DataFrame) -> DataFrame:
    """Copy each record's topic name into the ``source_topic`` column."""
    return records.withColumn("source_topic", F.col("topic"))


def with_source_position(records: DataFrame) -> DataFrame:
    """Copy each record's partition and offset into the ``SOURCE_HEADERS`` columns."""
    return records.withColumns(
        {
            "source_partition": F.col("partition_no"),
            "source_offset": F.col("log_offset"),
        }
    )


def source_position_columns() -> list[Column]:
    """Return the ``SOURCE_HEADERS`` columns aliased as ``POSITION_COLUMNS``."""
    return [
        F.col("source_partition").alias("partition_no"),
        F.col("source_offset").alias("log_offset"),
    ]


def map_records(
    records: DataFrame, key: Column | None = None, value: Column | None = None
) -> DataFrame:
    """Replace the key, the value or both. Both expressions are evaluated against the original record."""
    replacements = {"msg_key": key, "msg_value": value}
    return records.withColumns(
        {name: expr for name, expr in replacements.items() if expr is not None}
    )


def explode_values(records: DataFrame, values: Column) -> DataFrame:
    """Explode the ``values`` array into one record per element, with the same key and the index in ``value_no``."""
    passthrough_cols = [name for name in records.columns if name != "msg_value"]
    return records.select(
        *passthrough_cols, F.posexplode(values).alias("value_no", "msg_value")
    )


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop records with a null key, since they belong to no group or table row."""
    return records.filter("msg_key IS NOT NULL")


def repartition_for_write(records: DataFrame, *partition_cols: str) -> DataFrame:
    """Spread each output partition over an eighth of the shuffle partitions to limit its file count."""
    num_buckets = math.ceil(
        int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")) / 8
    )
    return records.repartition(
        *partition_cols, F.pmod(F.hash(*POSITION_COLUMNS), F.lit(num_buckets))
    )


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is filtered on or referenced.

    Predicate pushdown inlines a regular column's expression into every pushed filter, but cannot
    inline the output of a generator. The expression itself stays in a projection below the generator,
    where it is compiled even if parts of it, such as a JSON parser, do not support codegen.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.explode(F.array(col_name))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order_cols``, in batch or streaming. Pre-aggregates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def as_table(records: DataFrame, order_cols: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Compact a topic to the latest record per key. A null value is a tombstone that deletes the key."""
    return latest_per_key(drop_null_keys(records), ["msg_key"], order_cols).filter(
        "msg_value IS NOT NULL"
    )
