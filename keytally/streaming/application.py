"""Run streaming stages under a shared state directory so that they can resume from checkpoints."""

from __future__ import annotations

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keytally.scratch import cached, new_scratch_path
from keytally.sources.batches import BatchTable
from keytally.sources.topics import FolderTopic
from keytally.sources.views import KeyedView, ViewSpec

# Default Spark configuration for streaming queries. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # Aggregation state never expires, so it must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, even a tiny cached batch is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_POLL_SECONDS = 1
_STOP_GRACE_SECONDS = 60
# Start queries one at a time, since each temporarily modifies the session configuration.
_STREAM_START_LOCK = threading.Lock()

_LOG = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class _StreamingStage:
    query: StreamingQuery
    # Set while the batch handler is idle; None if the stage has no handler.
    between_batches: threading.Event | None = None

    def stop(self) -> None:
        if self.between_batches:
            self.between_batches.wait(_STOP_GRACE_SECONDS)
        self.query.stop()


@dataclass
class Application:
    """A streaming job, identified by the directory that holds its checkpoints, views and quarantined records.

    With a new directory, the job reads from the earliest record; with an existing one, it resumes from
    its checkpoints. Without a ``flush_interval``, each stage processes the available input and then
    returns. With one, such as ``"10 seconds"``, stages trigger at that interval until they are stopped.

    ``after_batch`` is called with each micro-batch ID after its output is written and before the
    batch is committed to the checkpoint.
    """

    spark: SparkSession
    folder: str
    flush_interval: str | None = None
    after_batch: Callable[[int], None] | None = None
    _running: list[_StreamingStage] = field(default_factory=list, repr=False)
    _stop_requested: threading.Event = field(
        default_factory=threading.Event, repr=False
    )

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, **options) -> Application:
        """Create an application with no checkpoints, in a new directory under the shared scratch location."""
        return cls(spark, new_scratch_path(spark, name), **options)

    def part(self, name: str) -> Application:
        """Return a child application that has its own subdirectory and shares this application's lifecycle."""
        return replace(self, folder=f"{self.folder}/{name}")

    def view(self, spec: ViewSpec) -> KeyedView:
        """Open a view in the application directory. Other processes may read it while the job runs."""
        return KeyedView(self.spark, f"{self.folder}/views", spec)

    def table(self, name: str, schema: str, **options) -> BatchTable:
        """Open a table in the application directory."""
        return BatchTable(self.spark, f"{self.folder}/tables/{name}", schema, **options)

    def topic(self, name: str, **options) -> FolderTopic:
        """Open a topic in the application directory, creating it if needed."""
        return FolderTopic(
            self.spark, f"{self.folder}/topics/{name}", **options
        ).create()

    def run(
        self,
        stage_name: str,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        cache: bool = False,
        feeds_itself: bool = False,
    ) -> None:
        """Call ``handler(batch_df, origin)`` for each micro-batch. Set ``cache`` if it reads the batch repeatedly.

        A batch replayed after a failure has the same origin, which views, tables and topics use as an
        idempotency key for exactly-once writes. Set ``feeds_itself`` if ``stream`` reads what
        ``handler`` writes, so that its sources are listed again before every batch.
        """
        query_id: Future[str] = Future()
        handler_idle = threading.Event()
        handler_idle.set()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler_idle.clear()
            try:
                with cached(batch_df) if cache else nullcontext():
                    handler(batch_df, f"{query_id.result()}-{batch_id}")
                _LOG.info("%s: wrote batch %d", stage_name, batch_id)
                if self.after_batch:
                    self.after_batch(batch_id)
            finally:
                handler_idle.set()

        query = self._start(
            stage_name,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            feeds_itself,
        )
        query_id.set_result(query.id)
        self._attend(_StreamingStage(query, handler_idle), feeds_itself)

    def append_files(
        self, stage_name: str, stream: DataFrame, path: str, layout: Sequence[str] = ()
    ) -> None:
        """Append ``stream`` to a Parquet directory using Spark's exactly-once file sink."""
        writer = (
            stream.writeStream.format("parquet")
            .partitionBy(*layout)
            .option("path", path)
        )
        self._attend(_StreamingStage(self._start(stage_name, writer)))

    def catch_up(self) -> None:
        """Block until the running stages have processed all currently available input."""
        for stage in self._running:
            stage.query.processAllAvailable()

    def serve(self) -> None:
        """Block until a stop is requested or a stage terminates. If the stage failed, raise its exception."""
        while self._running and not self._stop_requested.is_set():
            # Waiting on the event would acquire a lock that a signal handler in this thread also needs.
            time.sleep(_POLL_SECONDS)
            for stage in self._running:
                if not stage.query.isActive:
                    stage.query.awaitTermination()
                    return

    def request_stop(self) -> None:
        """Ask ``serve`` and any blocking stage to return. Safe to call from signal handlers and other threads."""
        self._stop_requested.set()

    @contextmanager
    def stopping_on_signals(self) -> Iterator[None]:
        """Request a graceful shutdown on SIGINT or SIGTERM. Must be used from the main thread."""
        signals = (signal.SIGINT, signal.SIGTERM)
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: self.request_stop())
            for signum in signals
        }
        try:
            yield
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler)

    def stop(self) -> None:
        """Stop all stages. An in-flight batch has one minute to finish; otherwise the next run replays it."""
        while self._running:
            self._running.pop().stop()

    def __enter__(self) -> Application:
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def _start(
        self, stage_name: str, writer: DataStreamWriter, feeds_itself: bool = False
    ) -> StreamingQuery:
        checkpoint = f"{self.folder}/progress/{stage_name}"
        interval = self.flush_interval or ("0 seconds" if feeds_itself else None)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _STREAM_START_LOCK, _use_stream_defaults(self.spark):
            return (
                writer.queryName(checkpoint)
                .option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _attend(self, stage: _StreamingStage, feeds_itself: bool = False) -> None:
        if self.flush_interval:
            self._running.append(stage)
            return
        with ThreadPoolExecutor(max_workers=1) as pool:
            future = pool.submit(
                stage.query.processAllAvailable
                if feeds_itself
                else stage.query.awaitTermination
            )
            try:
                while (
                    not self._stop_requested.is_set()
                    and wait([future], _POLL_SECONDS).not_done
                ):
                    pass
                if future.done():
                    future.result()
            finally:
                stage.stop()


@contextmanager
def _use_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STREAM_DEFAULTS`` for unset keys. A query copies the session configuration at startup."""
    unset_keys = [key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
