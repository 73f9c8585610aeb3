"""Derive a metadata record and a plain-text conversion record from each response in a web archive."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from keytally.llm.support.arrays import limit_arrow_batches
from keytally.llm.support.rows import pack_row, unpack_row
from keytally.llm.warc.files import read_warc, write_warc
from keytally.llm.warc.pages import decode_page, parse_page
from keytally.llm.warc.records import (
    Message,
    decode_body,
    digest,
    digest_matches,
    format_record,
    parse_record,
)
from keytally.scratch import materialize, release

_RESULT_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_date": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "digests_verified": pa.bool_(),
        "block_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_STATUS = re.compile(r"\S+ +([0-9]{3})\b")


def derive_records(
    records_df: DataFrame,
    keep_columns: Sequence[str] | None = None,
    date: str | None = None,
    max_inflated_bytes: int = 2**27,
) -> DataFrame:
    """Return a ``metadata`` row and a text ``conversion`` row for each response in the binary column ``record``.

    Each row has its source's ``keep_columns`` (default: all) and a complete new WARC record in ``record``.
    Both types reference the response in ``WARC-Refers-To`` and carry its URI, date and digests. The metadata
    references the conversion in ``WARC-Concurrent-To``, and is JSON with all WARC and HTTP headers in their
    original order, plus the page's title, language, meta tags and links. Source digests are kept as declared,
    or computed if missing; ``digests_verified`` reports whether the declared ones match. New IDs depend only
    on the source, and the new ``WARC-Date`` is ``date`` or the source date, so reruns are byte-identical.

    Other record types are skipped. A null, empty or malformed record produces one row with only a ``problem``.
    A response that is not HTTP or not text, has corrupt or unsupported compression, or decompresses to more
    than ``max_inflated_bytes`` produces a metadata row with a ``problem``. Empty pages convert to empty text,
    and long pages are not truncated. Duplicate rows produce duplicate results. Result columns overwrite input
    columns of the same name. Empty input produces empty output. No shuffle is required.
    """
    limit_arrow_batches(records_df.sparkSession)
    packed_row = (
        pack_row(records_df, keep_columns)
        .withField("record", F.lit(None).cast("binary"))
        .alias("row")
    )
    source_df = records_df.select(
        packed_row, F.col("record").cast("binary").alias("record")
    )
    derive = partial(_derive_batches, date=date, max_inflated_bytes=max_inflated_bytes)
    derived_df = source_df.mapInArrow(
        derive,
        StructType([source_df.schema["row"], *from_arrow_schema(_RESULT_SCHEMA)]),
    )
    return unpack_row(
        derived_df, **{name: F.col(name) for name in _RESULT_SCHEMA.names}
    )


def derive_archive(
    spark: SparkSession, source_path: str, target_path: str, date: str | None = None
) -> DataFrame:
    """Derive ``metadata`` and ``conversion`` archives from the WARC files at ``source_path``.

    Writes both to a new ``target_path``, along with an ``index`` table that maps each derived record and
    each problem to its source record. Returns the index.
    """
    derived_df = materialize(
        derive_records(read_warc(spark, source_path), date=date), "record_type"
    )
    for record_type in ("metadata", "conversion"):
        write_warc(
            derived_df.where(F.col("record_type") == record_type),
            f"{target_path}/{record_type}",
        )
    derived_df.drop("record").write.parquet(f"{target_path}/index")
    release(derived_df)
    return spark.read.parquet(f"{target_path}/index")


def _derive_batches(
    batches: Iterator[pa.RecordBatch], date: str | None, max_inflated_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_by_record = [
            _derive_from_record(data or b"", date, max_inflated_bytes)
            for data in batch["record"].to_pylist()
        ]
        source_indices = pa.array(
            [index for index, rows in enumerate(rows_by_record) for _ in rows],
            pa.int32(),
        )
        result_batch = pa.RecordBatch.from_pylist(
            [row for rows in rows_by_record for row in rows], _RESULT_SCHEMA
        )
        yield result_batch.add_column(0, "row", batch["row"].take(source_indices))


def _derive_from_record(
    data: bytes, date: str | None, max_inflated_bytes: int
) -> list[dict]:
    source = parse_record(data)
    if source is None:
        return [{"problem": "broken record"}]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    response = Message.parse(source.body, b"HTTP/")
    provenance = _provenance_fields(source, response.body if response else source.body)
    text, page_metadata, problem = _extract_content(response, max_inflated_bytes)

    conversion_rows = []
    if text is not None:
        conversion_rows.append(
            _build_derived_row(
                "conversion", "text/plain; charset=utf-8", text, provenance, date
            )
        )
    status = _STATUS.match(response.first_line) if response else None
    http = response and {
        "line": response.first_line,
        "status": status and int(status[1]),
        "headers": response.headers,
    }
    metadata = {
        "source": provenance,
        "warc_headers": source.headers,
        "http": http,
        "page": page_metadata,
        "problem": problem,
    }
    conversion_id = conversion_rows[0]["record_id"] if conversion_rows else None
    metadata_row = _build_derived_row(
        "metadata",
        "application/json",
        json.dumps(metadata, separators=",:"),
        provenance,
        date,
        conversion_id,
    )
    return [metadata_row | {"problem": problem}, *conversion_rows]


def _provenance_fields(source: Message, payload: bytes) -> dict:
    """Return the source fields shared by all derived records. A source without an ID gets a content-based one."""
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        digest_matches(block_digest, source.body),
        digest_matches(payload_digest, payload),
    } - {None}
    return {
        "refers_to": source.get("WARC-Record-ID")
        or _record_id(f"{source.headers} {digest(source.body)}"),
        "target_uri": source.get("WARC-Target-URI"),
        "source_date": source.get("WARC-Date"),
        "source_block_digest": block_digest or digest(source.body),
        "source_payload_digest": payload_digest or digest(payload),
        "digests_verified": all(digest_checks) if digest_checks else None,
    }


def _extract_content(
    response: Message | None, max_inflated_bytes: int
) -> tuple[str | None, dict | None, str | None]:
    """Return ``(text, page_metadata, problem)`` for a response, with None for any that do not apply."""
    if response is None:
        return None, None, "not HTTP"
    content_type = response.get("Content-Type") or _HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, None, "not text"
    body = decode_body(response, max_inflated_bytes)
    if body is None:
        return None, None, "undecodable body"
    content = decode_page(body, content_type)
    return (
        (*parse_page(content), None)
        if media_type in _HTML_TYPES
        else (content, None, None)
    )


def _build_derived_row(
    record_type: str,
    content_type: str,
    content: str,
    provenance: dict,
    date: str | None,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    block_digest = digest(block)
    record_id = _record_id(f"{provenance['refers_to']} {record_type} {block_digest}")
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date or provenance["source_date"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Source-Date": provenance["source_date"],
        "WARC-Source-Block-Digest": provenance["source_block_digest"],
        "WARC-Source-Payload-Digest": provenance["source_payload_digest"],
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
    }
    record_fields = {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": block_digest,
    }
    return (
        provenance | record_fields | {"record": format_record(headers.items(), block)}
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
