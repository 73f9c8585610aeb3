"""Kafka topics, accessed through Spark's Kafka connector.

The connector is not bundled with PySpark: pass ``--packages org.apache.spark:spark-sql-kafka-0-10_2.13``
with your Spark version to ``spark-submit``. Delivery is at-least-once. Jobs publish absolute
values, so a consumer that keeps the latest value per key is unaffected by a replayed batch. Other
consumers can deduplicate on the record headers with ``streaming.ingest.drop_redeliveries``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Start from the earliest offset unless a checkpoint exists, and skip aborted transactions.
CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "includeHeaders": "true",
    "kafka.isolation.level": "read_committed",
}
# Wait for acks from all in-sync replicas, and let the broker deduplicate producer retries.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "1",
    "kafka.enable.idempotence": "true",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic on the brokers at ``servers``. ``options`` extend or override the default connector options."""

    spark: SparkSession
    servers: str
    name: str
    value_type: str = "string"
    headers: str = ""
    options: Mapping[str, str] = field(default_factory=dict)

    def consumer_options(self, batch_limit: int | None = None) -> dict[str, str]:
        rate_limit = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {**connection_options, **CONSUMER_OPTIONS, **rate_limit, **self.options}

    def producer_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        return {**connection_options, **PRODUCER_OPTIONS, **self.options}

    def read(self) -> DataFrame:
        return self.to_records(
            self.spark.read.format("kafka").options(**self.consumer_options()).load()
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offset, in micro-batches of at most ``batch_limit`` records."""
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options(batch_limit)
        )
        return self.to_records(reader.load())

    def publish(
        self, records: DataFrame, origin: str | None = None, order: Sequence[str] = ()
    ) -> None:
        """Publish records, sorted within each key by the ``order`` columns.

        If the topic declares ``ORIGIN_HEADER``, it is set to ``origin``. The connector timestamps records at send time.
        """
        self.to_messages(records, order, origin).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert Kafka source rows to the record schema shared by all jobs."""
        return messages.select(
            F.col("offset").alias("log_offset"),
            F.col("partition").alias("partition_no"),
            "topic",
            F.col("timestamp").alias("log_time"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast(self.value_type).alias("msg_value"),
            *[_decode_header(header) for header in self._header_fields()],
        )

    def to_messages(
        self, records: DataFrame, order: Sequence[str] = (), origin: str | None = None
    ) -> DataFrame:
        """Convert records to the schema expected by the Kafka sink."""
        records = records.withColumn("batch_origin", F.lit(origin).cast("string"))
        if order:
            # Kafka preserves per-key ordering only if a single producer writes all of the key's records.
            records = records.repartition("msg_key").sortWithinPartitions(*order)
        headers = [_encode_header(header) for header in self._header_fields()]
        return records.select(
            F.col("msg_key").cast("binary").alias("key"),
            F.col("msg_value").cast("binary").alias("value"),
            *([F.array(*headers).alias("headers")] if headers else []),
        )

    def _header_fields(self) -> list[StructField]:
        return StructType.fromDDL(self.headers).fields if self.headers else []


def _decode_header(header: StructField) -> Column:
    last_match = F.try_element_at(
        F.filter("headers", lambda item: item["key"] == header.name), F.lit(-1)
    )
    return (
        last_match["value"].cast("string").try_cast(header.dataType).alias(header.name)
    )


def _encode_header(header: StructField) -> Column:
    value = F.col(header.name).cast("string").cast("binary")
    return F.struct(F.lit(header.name).alias("key"), value.alias("value"))
