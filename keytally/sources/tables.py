"""Parquet sources with a declared schema, for batch and streaming reads."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keytally.scratch import new_scratch_path
from keytally.sources.files import Folder

# Maximum on-disk input bytes per micro-batch. The default scales with the number of cores.
BATCH_BYTES_SETTING = "spark.keytally.maxBatchBytes"
_BATCH_BYTES_PER_CORE = 256 * 2**20
_SMALL_FILE_COUNT = 8


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes. A file that exceeds the limit gets its own batch."""
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING,
            str(_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file, or a directory tree of Parquet files that may keep growing."""

    spark: SparkSession
    path: str
    schema: str

    @classmethod
    def sorted_copy(
        cls, df: DataFrame, path: str, order: Sequence[str], num_files: int
    ) -> ParquetTable:
        """Write ``df`` to a new directory, range-partitioned by ``order``, with earlier ranges in older files."""
        df.repartitionByRange(num_files, *order).write.parquet(path)
        Folder(df.sparkSession, path).date_in_name_order()
        return cls(df.sparkSession, path, df.schema.toDDL())

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def read_spread(self) -> DataFrame:
        """Like ``read``, but repartition a table with few files across all cores. Use for expensive per-row work."""
        df = self.read()
        cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores)
            if Folder(self.spark, self.path).file_count()
            < min(cores, _SMALL_FILE_COUNT)
            else df
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the oldest file, limiting micro-batches to ``batch_limit`` files if given, otherwise by size."""
        if batch_limit:
            return self._stream(maxFilesPerTrigger=batch_limit)
        return self._stream(maxBytesPerTrigger=get_max_batch_bytes(self.spark))

    def stream_in_order(self, order: Sequence[str]) -> DataFrame:
        """Stream the current rows in size-limited micro-batches ordered by ``order``, regardless of file layout.

        Jobs sort within each batch, so the table is pre-sorted only if it spans multiple batches.
        """
        if self.batches() <= 1:
            return self.stream()
        return self.sort_into(new_scratch_path(self.spark, "in-order"), order).stream()

    def stream_promptly(self) -> DataFrame:
        """Stream all new files in each micro-batch, without a rate limit. Use for tables with bounded appends."""
        return self._stream()

    def sort_into(self, path: str, order: Sequence[str]) -> ParquetTable:
        """Write a sorted copy to ``path``, with one file per input partition."""
        df = self.read()
        return self.sorted_copy(df, path, order, max(1, df.rdd.getNumPartitions()))

    def batches(self) -> int:
        """Estimate the number of micro-batches from the table's size in bytes."""
        return math.ceil(
            Folder(self.spark, self.path).size() / get_max_batch_bytes(self.spark)
        )

    def _stream(self, **limits: int) -> DataFrame:
        # The default maxFileAge ignores files more than a week older than the newest file seen.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d", **limits
        )
        return reader.schema(self.schema).parquet(self.path)
