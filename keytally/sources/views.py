"""Named materialized views: durable keyed tables maintained by one job and queryable by any reader."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytally.sources.batches import BatchTable

_MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 40
# ``changed_in`` is the batch ID, or null for a row carried over by compaction. ``last_record`` is the
# log position of the key's latest record, used by jobs that validate record order.
_METADATA_SCHEMA = "deleted boolean, changed_in bigint, last_record struct<log_offset: bigint, partition_no: int>"


@dataclass(frozen=True)
class ViewSpec:
    """A view's name and schema. Neither these nor ``merge_every`` may change once the view has data.

    The column names ``batch``, ``origin``, ``deleted``, ``changed_in`` and ``last_record`` are reserved.
    """

    name: str
    keys: str
    values: str
    merge_every: int = 8

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("merge_every must be at least 2")


class KeyedView:
    """A table with one row per key, stored as a Parquet changelog and merged on read.

    Write cost is proportional to the number of changed rows. To keep reads cheap, by default every 8th
    batch compacts the previous 7, every 64th the previous 63, and so on. A reader therefore scans only
    a logarithmic number of directories, and sees a consistent snapshot however long it runs.

    Always read a view through this class. A plain Parquet read also returns superseded and deleted rows.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: ViewSpec):
        self.spec = spec
        self.keys = StructType.fromDDL(spec.keys).names
        self._log = BatchTable(
            spark,
            f"{folder}/{spec.name}",
            f"{spec.keys}, {spec.values}, {_METADATA_SCHEMA}",
        )

    def version(self) -> int:
        """Return the number of batches committed to the view."""
        return self._log.count()

    def holds(self, origin: str) -> bool:
        """Return whether the batch for ``origin`` has been committed."""
        return self._log.holds(origin)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the view as of the latest committed batch, or as of an earlier ``version``."""
        return self._rows(self.version() if version is None else version).drop(
            "last_record"
        )

    def changes(self) -> DataFrame:
        """Stream the view's change feed, including the ``deleted`` flag and the batch ID in ``changed_in``."""
        return self._log.as_source().stream_promptly().filter("changed_in IS NOT NULL")

    def before(
        self,
        origin: str,
        keys_df: DataFrame | None = None,
        with_last_record: bool = False,
    ) -> DataFrame:
        """Read the snapshot preceding the batch for ``origin``, even if that batch is being replayed.

        ``keys_df`` contains some or all of the key columns and filters the result to those values. This
        scans the whole view, so streams with high key cardinality use ``streaming.state`` instead.
        """
        df = self._rows(self._log.number_of(origin), keys_df)
        return df if with_last_record else df.drop("last_record")

    def upsert(self, df: DataFrame, origin: str, deleted: Column | None = None) -> bool:
        """Upsert ``df``, which must have one row per key. Rows where ``deleted`` is true delete their key.

        Returns False without writing if the batch for ``origin`` is already committed.
        """
        if self.holds(origin):
            return False
        batch_id = self._log.number_of(origin)
        changes = df.withColumn("deleted", F.lit(False) if deleted is None else deleted)
        changes = changes.withColumn("changed_in", F.lit(batch_id))
        start_id = batch_id + 1 - self._span(batch_id)
        ids_to_compact = list(self._folders(batch_id, start_id))
        if ids_to_compact:
            prior_df = self._log.read_numbered(ids_to_compact).withColumn(
                "changed_in", F.lit(None).cast("bigint")
            )
            changes = self._newest(
                prior_df.union(
                    changes.withColumn("batch", F.lit(batch_id)).to(prior_df.schema)
                )
            )
        # Tombstones from earlier batches are needed only while an older directory may still contain their keys.
        return self._log.append(
            (
                changes
                if start_id
                else changes.filter("NOT deleted OR changed_in IS NOT NULL")
            ),
            origin,
        )

    def register(self) -> str:
        """Register the current snapshot as a SQL temp view and return its name."""
        self.read().createOrReplaceTempView(self.spec.name)
        return self.spec.name

    def superseded_paths(self, keep_versions: int = 2) -> list[str]:
        """List the directories not needed by the latest ``keep_versions`` versions, which can be deleted.

        The latest two versions are always retained for restarts. Deleting a batch also removes its
        origin from the commit history.
        """
        latest_version = self.version()
        retained_versions = range(
            max(0, latest_version - max(2, keep_versions)) + 1, latest_version + 1
        )
        live_ids = {
            batch_id
            for version in retained_versions
            for batch_id in self._folders(version)
        }
        return [
            f"{self._log.path}/batch={batch_id}"
            for batch_id in range(latest_version)
            if batch_id not in live_ids
        ]

    def _rows(self, version: int, keys_df: DataFrame | None = None) -> DataFrame:
        batch_ids = list(self._folders(version))
        df = self._log.read_numbered(batch_ids)
        if batch_ids and keys_df is not None:
            df = _filter_by_keys(df, keys_df)
        if len(batch_ids) > 1:
            df = self._newest(df)
        return df.filter("NOT deleted").drop("deleted", "changed_in", "batch")

    def _newest(self, df: DataFrame) -> DataFrame:
        # A key has at most one row per batch directory, so the window partitions are tiny.
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the directory for ``batch_id``, including its own."""
        span = 1
        while (batch_id + 1) % (span * self.spec.merge_every) == 0:
            span *= self.spec.merge_every
        return span

    def _folders(self, version: int, start_id: int = 0) -> Iterator[int]:
        """Yield the batch IDs of the fewest directories that cover the range ``[start_id, version)``."""
        batch_id = version - 1
        while batch_id >= start_id:
            yield batch_id
            batch_id -= self._span(batch_id)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on ``keys_df``. Small key sets are broadcast to avoid a shuffle."""
    size = (
        keys_df.agg(
            F.sum(F.octet_length(F.concat_ws("", *keys_df.columns)) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    lookup_df = keys_df.distinct().toDF(
        *[f"_wanted_{name}" for name in keys_df.columns]
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys_df.columns
    ]
    return df.join(
        F.broadcast(lookup_df) if size <= _MAX_BROADCAST_BYTES else lookup_df,
        join_condition,
        "left_semi",
    )
