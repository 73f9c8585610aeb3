"""Helpers for building small test inputs and collecting results. All records are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keytally.sources.topics import FolderTopic, record_schema

START = datetime(2024, 3, 10, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3600, 86_400


def time_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def record(
    key, value, seconds: float = 0, partition: int = 0, offset: int | None = None
) -> tuple:
    """Build a topic record. If ``offset`` is omitted, ``numbered`` assigns one from the record's list index."""
    return offset, partition, "test", time_at(seconds), key, value


def numbered(records: list[tuple], first: int = 0) -> list[tuple]:
    return [
        (first + index if row[0] is None else row[0], *row[1:])
        for index, row in enumerate(records)
    ]


def json_payload(**fields) -> str:
    return json.dumps(fields, separators=(",", ":"))


def posting(
    account,
    amount,
    seconds: float = 0,
    time: str = "2024-03-10T00:00:00Z",
    name=None,
    **place,
) -> tuple:
    return record(
        account,
        json_payload(name=name or account, amount=amount, time=time),
        seconds,
        **place,
    )


def view(user, page, duration=1000, seconds: float = 0, **place) -> tuple:
    return record(
        user, json_payload(userId=user, page=page, duration=duration), seconds, **place
    )


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_topic_df(
    spark: SparkSession, records: list[tuple], value_type: str = "string"
) -> DataFrame:
    return make_df(spark, numbered(records), record_schema(value_type))


def append_records(topic: FolderTopic, records: list[tuple]) -> DataFrame:
    """Write records to a new Parquet file in the topic's directory and return the topic's stream."""
    topic_dir = Path(topic.path)
    start_offset = sum(
        pq.read_metadata(file).num_rows for file in topic_dir.glob("*.parquet")
    )
    temp_path = topic_dir / f".{uuid.uuid4().hex}"
    pq.write_table(
        arrow_table(numbered(records, start_offset), topic.schema), temp_path
    )
    temp_path.rename(topic_dir / f"{temp_path.name[1:]}.parquet")
    return topic.stream()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_as_dict(df: DataFrame, *columns: str) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = collect_sorted_rows(df, *columns)
    by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key
