"""Read and write WARC files through Spark, on any file system that Spark supports."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.support.arrays import limit_arrow_batches
from keytally.llm.warc.records import RECORD_END, Message

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 * 2**20
_MAX_RECORD_BYTES = 2**30


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into rows of ``file``, ``record_no`` and ``record``.

    A task loads one raw file (up to 2 GB) and decompresses it record by record. Unexpected lines between records
    are skipped. If a file is otherwise corrupt, a null record represents the unreadable remainder.
    """
    limit_arrow_batches(spark)
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        _parse_warc_files, "file string, record_no bigint, record binary"
    )


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new directory, one WARC file per partition.

    ``compression`` is ``gzip`` (applied per file, not per record) or ``none``.
    """
    # The text writer passes bytes through unchanged and restores the record terminator as its line separator.
    trimmed_record = F.substring(
        "record", 1, F.length("record") - len(RECORD_END)
    ).cast("string")
    records_df.filter("record IS NOT NULL").select(trimmed_record).write.text(
        path, compression, RECORD_END.decode()
    )


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
            for record_no, record in enumerate(
                _iter_records(gzip.open(stream) if is_gzipped else stream)
            ):
                rows.append({"file": path, "record_no": record_no, "record": record})
                buffered_bytes += len(record or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(stream: BinaryIO) -> Iterator[bytes | None]:
    try:
        for line in stream:
            if not line.startswith(b"WARC/"):
                continue
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            header = b"".join(header_lines)
            message = Message.parse(header, b"WARC/")
            length = message.content_length() if message else None
            block = (
                stream.read(length)
                if length is not None and length <= _MAX_RECORD_BYTES
                else None
            )
            yield (
                header + block + RECORD_END
                if block is not None and len(block) == length
                else None
            )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
