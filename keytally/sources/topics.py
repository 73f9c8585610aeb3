"""File-backed topics: partitioned, replayable logs of keyed records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.ordered import KeyOrder, row_number
from keytally.operators.records import POSITION_COLUMNS
from keytally.operators.skew import HotKeys
from keytally.sources.batches import BatchTable
from keytally.sources.files import Folder
from keytally.sources.tables import ParquetTable

# Optional header that identifies the batch in which each record was published.
ORIGIN_HEADER = "batch_origin string"


class Topic(Protocol):
    """Common interface for file-backed and Kafka topics."""

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream all records, starting from the earliest."""

    def publish(
        self, records: DataFrame, origin: str | None = None, order: Sequence[str] = ()
    ) -> None:
        """Append records with ``msg_key``, ``msg_value``, ``log_time`` and the topic's header columns."""


def record_schema(value_type: str = "string", headers: str = "") -> str:
    """Return the record schema as a DDL string. ``headers`` declares additional header columns."""
    envelope = (
        "log_offset bigint, partition_no int, topic string, log_time timestamp, "
        f"msg_key string, msg_value {value_type}"
    )
    return f"{envelope}, {headers}" if headers else envelope


class FolderTopic:
    """A topic stored as Parquet files, with exactly-once publishing.

    With ``by_partition``, each batch has one subdirectory per partition. With ``keeps_repeats``, a
    republished batch is stored again, for consumers that do their own deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        value_type: str = "string",
        headers: str = "",
        partitions: int = 12,
        by_partition: bool = False,
        keeps_repeats: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2].removesuffix(".parquet")
        self.schema = record_schema(value_type, headers)
        self._partitions = partitions
        self._by_partition = by_partition
        self._keeps_repeats = keeps_repeats

    def create(self) -> FolderTopic:
        """Create the directory so that consumers can start before anything is published."""
        Folder(self.spark, self.path).create()
        return self

    def read(self) -> DataFrame:
        return ParquetTable(self.spark, self.path, self.schema).read()

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        return ParquetTable(self.spark, self.path, self.schema).stream(batch_limit)

    def publish(
        self, records: DataFrame, origin: str | None = None, order: Sequence[str] = ()
    ) -> None:
        """Append records as one batch, hash-partitioning them by key and assigning offsets.

        Within each partition, the batch's offsets are contiguous, start just after the topic's highest offset,
        and follow the ``order`` columns. ``records`` is evaluated more than once, so cache it if it is expensive.
        """
        idempotency_key = None if self._keeps_repeats else origin
        if idempotency_key and self._batches.holds(idempotency_key):
            return
        key_hash = F.xxhash64("msg_key")
        partitioned_df = records.withColumns(
            {"_key_hash": key_hash, "_partition": F.pmod(key_hash, self._partitions)}
        )
        hot_keys = HotKeys.find(partitioned_df, ["_partition"], order or ["_key_hash"])
        if not hot_keys.row_count:
            self.create()
            return
        envelope = {
            "log_offset": F.col("_number") - 1 + self._next_offset(),
            "partition_no": F.col("_partition").cast("int"),
            "topic": F.lit(self.name),
            "batch_origin": F.lit(origin).cast("string"),
        }
        numbered_df = KeyOrder(hot_keys, ranged=bool(order)).annotate(
            partitioned_df, _number=row_number()
        )
        # A partition that was not split for skew is written to one file, so consumers cannot read it out of order.
        self.append(
            numbered_df.withColumns(envelope),
            idempotency_key,
            in_order=bool(order and hot_keys.cuts),
        )

    def append(
        self, records: DataFrame, origin: str | None = None, in_order: bool = False
    ) -> None:
        """Append complete records as one batch, preserving their partitions and offsets."""
        self._batches.append(
            records.withColumn("partition", F.col("partition_no")), origin, in_order
        )

    def sole_origin(self, source_df: DataFrame) -> str:
        """Return a deterministic origin for a single batch that populates the topic from all of ``source_df``.

        The same records produce the same origin, so reruns are idempotent. Raises ``FileExistsError`` if
        the topic was populated from different input, such as a source with fewer records.
        """
        count, checksum = source_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*POSITION_COLUMNS))
        ).first()
        origin = f"records-{count}-{(checksum or 0) % 2**64:x}"
        if self._batches.count() and not self._batches.holds(origin):
            raise FileExistsError(
                f"{self.path} was made from other records; write to a new topic"
            )
        return origin

    @cached_property
    def _batches(self) -> BatchTable:
        if self._by_partition:
            return BatchTable(
                self.spark, self.path, f"{self.schema}, partition int", ["partition"]
            )
        return BatchTable(self.spark, self.path, self.schema)

    def _next_offset(self) -> int:
        if not self._batches.count():
            return 0
        return self._batches.read_last().agg(F.max("log_offset") + 1).first()[0] or 0
