"""Resolve topics and tables by location, or by name within an input directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.sources.broker import KafkaTopic
from keytally.sources.tables import ParquetTable
from keytally.sources.topics import FolderTopic, Topic, record_schema

BROKER_SCHEME = "kafka://"

# Input topics of the five applications.
APPLICATION_TOPICS = (
    "text_lines",
    "color_votes",
    "bank_transactions",
    "payment_transactions",
    "page_views",
)

SCHEMAS = {
    **dict.fromkeys((*APPLICATION_TOPICS, "user_themes"), record_schema()),
    "count_records": record_schema("binary"),
    "bank_outbox": "send_id bigint, account string, amount int, created_at timestamp",
    "payment_outbox": "send_id bigint, transaction_id string, amount double, created_at timestamp",
    "view_outbox": "send_id bigint, user_id string, page string, duration bigint, created_at timestamp",
    "documents": "doc_id bigint, text string, lang string",
}


def open_topic(
    spark: SparkSession, location: str, value_type: str = "string", headers: str = ""
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or a file-backed topic for any other location."""
    if location.startswith(BROKER_SCHEME):
        servers, _, name = location.removeprefix(BROKER_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(
                f"expected {BROKER_SCHEME}host:port/topic, got {location!r}"
            )
        return KafkaTopic(spark, servers, name, value_type, headers)
    return FolderTopic(spark, location, value_type, headers)


def open_output(
    spark: SparkSession, location: str, value_type: str = "string", headers: str = ""
) -> Topic:
    """Like ``open_topic``, but create the directory of a file-backed topic if it does not exist."""
    topic = open_topic(spark, location, value_type, headers)
    return topic.create() if isinstance(topic, FolderTopic) else topic


def table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Return the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return ParquetTable(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def union_sources(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames that share a schema, prepending a ``source`` column with each one's name."""
    tagged_dfs = [
        df.select(F.lit(name).alias("source"), "*")
        for name, df in dfs_by_source.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
