"""Replays stored records to a job in micro-batches to test restarts and failure recovery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.operators.records import LOG_ORDER
from keytally.scratch import new_scratch_path
from keytally.sources.files import Folder
from keytally.sources.tables import ParquetTable
from keytally.streaming.application import Application


class SimulatedCrash(RuntimeError):
    """Failure injected after a batch is written but before its progress is checkpointed."""


def split_at_time(records: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split records by ``log_time`` into those before ``cutoff`` and those at or after it."""
    is_before_cutoff = F.col("log_time") < F.lit(cutoff)
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)


def replay_in_batches(records: DataFrame, batches: int) -> DataFrame:
    """Stream all ``records`` unchanged, in log order, in about ``batches`` micro-batches (more for large inputs)."""
    spark = records.sparkSession
    target_file_count = batches * int(spark.conf.get("spark.sql.shuffle.partitions"))
    replay_table = ParquetTable.sorted_copy(
        records, new_scratch_path(spark, "replay"), LOG_ORDER, target_file_count
    )
    data_file_count = Folder(spark, replay_table.path).file_count() - 1
    return replay_table.stream(
        max(1, round(data_file_count / max(batches, replay_table.batches())))
    )


def simulate_crash_recovery(
    app: Application, records: DataFrame, job: Callable[[Application, DataFrame], None]
) -> None:
    """Stream ``records`` to ``job`` in micro-batches, crash it once and restart it. Raise if no crash occurred."""
    stream = replay_in_batches(records, batches=3)
    crash_batch_id = 1 if records.limit(2).count() > 1 else 0
    if not run_with_crash_and_restart(
        app, lambda job_app: job(job_app, stream), crash_batch_id
    ):
        raise RuntimeError(
            f"the job ended before batch {crash_batch_id}, so its recovery was not put to the test"
        )


def run_with_crash_and_restart(
    app: Application, job: Callable[[Application], None], crash_batch_id: int = 1
) -> bool:
    """Run ``job``, crash it after it writes batch ``crash_batch_id``, then rerun it to completion.

    Return ``False`` if the job finished before reaching that batch.
    """
    crashed = False

    def inject_crash(batch_id: int) -> None:
        nonlocal crashed
        if batch_id == crash_batch_id:
            crashed = True
            raise SimulatedCrash(
                f"batch {batch_id} is written, but its progress is not saved"
            )

    try:
        job(replace(app, after_batch=inject_crash))
    except StreamingQueryException:
        if not crashed:
            raise
        job(app)
    return crashed
