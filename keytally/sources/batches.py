"""Batch-partitioned output tables with idempotent writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keytally.sources.files import Folder
from keytally.sources.tables import ParquetTable

_ORIGIN_PATTERN = r"[A-Za-z0-9_.-]+"
_COMMITTED_PATH_PATTERN = re.compile(rf"/batch=(\d+)/origin=({_ORIGIN_PATTERN})$")
# Spark ignores paths that start with an underscore, which hides failed attempts and replaced batches from readers.
_ATTEMPT, _REPLACED = "_attempt", "_replaced"


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


class BatchTable:
    """A table stored as ``batch=<number>/origin=<name>/`` directories.

    The origin is the batch's idempotency key: either a streaming micro-batch identifier or a name
    chosen by the caller. A batch whose origin is already committed is skipped, so restarts and
    reruns do not write duplicates. A table supports a single writer and any number of readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._layout = list(layout)
        self._file_format = file_format
        self._folder = Folder(spark, path)
        self._numbers: dict[str, int] | None = None
        self._count = 0
        self._first_current = 0

    def count(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        if self._numbers is None or self._folder.holds(f"batch={self._count}"):
            replaced_batches = self._find(f"{_REPLACED}/batch=*/origin=*")
            self._numbers = replaced_batches | self._find("batch=*/origin=*")
            self._first_current = max(replaced_batches.values(), default=-1) + 1
            self._count = max(self._numbers.values(), default=-1) + 1
        return self._count

    def number_of(self, origin: str) -> int:
        """Return the batch ID for ``origin``, or the next batch ID if it has not been committed."""
        next_batch_id = self.count()
        return self._numbers.get(origin, next_batch_id)

    def holds(self, origin: str) -> bool:
        """Return whether the batch for ``origin`` has been committed."""
        return self.number_of(origin) < self._count

    def append(
        self, df: DataFrame, origin: str | None = None, in_order: bool = False
    ) -> bool:
        """Commit ``df`` as the next batch. Return False if ``origin`` is already committed.

        With ``in_order``, streaming readers receive the batch's files in the partition order of ``df``.
        """
        origin = origin or uuid.uuid4().hex
        if not re.fullmatch(_ORIGIN_PATTERN, origin):
            raise ValueError(
                f"a batch name may hold letters, digits, '_', '.' and '-' only: {origin!r}"
            )
        if self.holds(origin):
            return False
        staging_dir = f"{_ATTEMPT}-{uuid.uuid4().hex}"
        writer = df.to(StructType.fromDDL(self.schema)).write.format(self._file_format)
        writer.partitionBy(*self._layout).save(
            f"{self.path}/{staging_dir}/origin={origin}"
        )
        if in_order:
            Folder(self.spark, f"{self.path}/{staging_dir}").date_in_name_order()
        self._folder.rename(staging_dir, f"batch={self._count}")
        self._numbers[origin] = self._count
        self._count += 1
        return True

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append the rows of ``df`` that do not match an existing row on ``key_columns``."""
        self.append(
            df.join(self.read().select(*key_columns), list(key_columns), "left_anti")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, including for plain Parquet readers.

        Previous batches are archived under ``_replaced``. If the job is interrupted, rerun it.
        """
        self.append(df)
        for batch_id in range(self._first_current, self._count - 1):
            Folder(self.spark, f"{self.path}/{_REPLACED}").create()
            self._folder.rename(f"batch={batch_id}", f"{_REPLACED}/batch={batch_id}")
            self._first_current = batch_id + 1

    def read(self, before: str | None = None) -> DataFrame:
        """Read all committed batches, or only those preceding the batch with origin ``before``."""
        end = self.count() if before is None else self.number_of(before)
        return self.read_numbered(range(self._first_current, end)).drop("batch")

    def as_source(self) -> ParquetTable:
        """Return the table as a streaming source for another stage. The table must have no ``layout`` columns."""
        self._folder.create()
        return ParquetTable(self.spark, self.path, self.schema)

    def read_last(self, before: str | None = None) -> DataFrame:
        """Read the latest batch, or the one preceding origin ``before``. Intended for full-snapshot tables."""
        end = self.count() if before is None else self.number_of(before)
        return self.read_numbered([end - 1] if end else []).drop("batch")

    def read_numbered(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, adding a ``batch`` column with each row's batch ID."""
        schema = f"{self.schema}, batch bigint"
        paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.format(self._file_format).schema(
            f"{schema}, origin string"
        )
        return (
            reader.option("basePath", self.path)
            .load(paths)
            .to(StructType.fromDDL(schema))
        )

    def _find(self, pattern: str) -> dict[str, int]:
        matches = [
            _COMMITTED_PATH_PATTERN.search(path) for path in self._folder.glob(pattern)
        ]
        return {match[2]: int(match[1]) for match in matches if match}
