"""Test WARC record derivation and file I/O. All records are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import json
import time
import zlib

import pytest

from keytally.llm.warc.derivatives import derive_archive, derive_records
from keytally.llm.warc.files import read_warc, write_warc
from keytally.llm.warc.pages import parse_page
from keytally.llm.warc.records import digest, format_record, parse_record
from tests.builders import make_df, collect_sorted_rows

SAMPLE_HTML = """<!DOCTYPE html><html lang=fr><head><title>Un &amp;
deux</title><meta name="author" content='A > B'/><style>p{}</style><script>var t="</p><a href=no>";</script></head>
<body><!-- <p>hidden</p> --><h1>Caf&eacute;</h1><P>one <b>bo</b>ld
line<br>1 < 2 <a title="x>y" href="/a?b=1&amp;c">link</a><img src=i.png></body></html>"""
TEXT = "Café\none bold line\n1 < 2 link"
SCHEMA = "name string, record binary"


def response(
    name: str, body: bytes, *http_headers: str, **warc_headers: str | None
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    }
    return format_record((headers | warc_headers).items(), block)


def test_derived_records_are_linked_and_preserve_source_metadata(spark):
    source = response(
        "a",
        SAMPLE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: 1",
        "Set-Cookie: 2,\r\n folded",
    )
    records_df = make_df(spark, [("a", source)] * 2, SCHEMA).selectExpr(
        "*", "'own' AS row", "'old' AS problem"
    )
    rows = sorted(
        derive_records(records_df, date="2021-01-01T00:00:00Z").collect(),
        key=lambda row: row.record_type,
    )
    assert rows[0] == rows[1] and rows[2] == rows[3]
    assert {(row.row, row.problem, row.digests_verified) for row in rows} == {
        ("own", None, True)
    }

    original, conversion, metadata = map(
        parse_record, [source, bytes(rows[0].record), bytes(rows[2].record)]
    )
    for derived in (conversion, metadata):
        assert derived.get("WARC-Refers-To") == "<urn:test:a>"
        assert derived.get("WARC-Target-URI") == "https://example.org/a"
        assert derived.get("WARC-Date") == "2021-01-01T00:00:00Z"
        assert derived.get("WARC-Block-Digest") == digest(derived.body)
        for name in ("Date", "Block-Digest", "Payload-Digest"):
            assert derived.get(f"WARC-Source-{name}") == original.get(f"WARC-{name}")
    assert (
        metadata.get("WARC-Concurrent-To")
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    assert conversion.body.decode() == TEXT

    payload = json.loads(metadata.body)
    assert [tuple(header) for header in payload["warc_headers"]] == original.headers
    assert payload["http"]["status"] == 200
    assert payload["http"]["headers"][1:] == [
        ["Set-Cookie", "1"],
        ["Set-Cookie", "2, folded"],
    ]
    assert payload["page"] == {
        "title": "Un & deux",
        "language": "fr",
        "meta": [{"name": "author", "content": "A > B"}],
        "links": [{"tag": "a", "url": "/a?b=1&c"}, {"tag": "img", "url": "i.png"}],
    }


def test_edge_case_records_are_converted_flagged_or_skipped(spark):
    gzipped = gzip.compress(b"<p>zipped</p>")
    chunked_body = (
        b"3;x=y\r\n"
        + gzipped[:3]
        + b"\r\n%x\r\n" % (len(gzipped) - 3)
        + gzipped[3:]
        + b"\r\n0\r\n\r\n"
    )
    convertible = {
        "zipped": response(
            "", chunked_body, "Transfer-Encoding: chunked", "content-encoding: GZIP"
        ),
        "raw": response("", zlib.compress(b"raw")[2:-4], "Content-Encoding: deflate"),
        "be joined": response("", b"be\njoined", "Transfer-Encoding: chunked"),
        "é": response("", b"\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
        "ж": response("", b'<meta charset="koi8-r">\xd6'),
        "�": response("", b"\xff", "Content-Type: text/html; charset=none"),
        "<b>": response("", b"<b>", "Content-Type: text/plain"),
        "": response(
            "",
            b"",
            **dict.fromkeys(["WARC-Record-ID", "WARC-Target-URI", "WARC-Block-Digest"]),
        ),
        "\n".join(["long"] * 200_000): response("", b"<p>long" * 200_000),
        "altered": response("", b"correct").replace(b"correct", b"altered"),
    }
    invalid = [
        ("not text", response("", b"\x89PNG", "Content-Type: image/png")),
        ("undecodable body", response("", gzipped[:-9], "Content-Encoding: gzip")),
        (
            "undecodable body",
            response("", gzip.compress(bytes(2000)), "Content-Encoding: gzip"),
        ),
        ("not HTTP", format_record([("WARC-Type", "response")], b"dns answer")),
        *[
            ("broken record", data)
            for data in (None, b"", b"WARC/1.1\r\n", response("", b"cut off")[:-9])
        ],
    ]
    request = ("skipped", format_record([("WARC-Type", "request")], b"GET /"))
    records_df = make_df(spark, [*convertible.items(), *invalid, request], SCHEMA)
    rows = derive_records(records_df, max_inflated_bytes=999).collect()

    texts = {
        row.name: parse_record(bytes(row.record)).body.decode()
        for row in rows
        if row.record_type == "conversion"
    }
    assert texts == {text: text for text in convertible}
    assert sorted((row.name, row.problem) for row in rows if row.problem) == sorted(
        (name, name) for name, _ in invalid
    )
    assert len(rows) == 2 * len(convertible) + len(invalid)
    assert {row.name for row in rows if row.digests_verified is False} == {"altered"}
    assert all(row.refers_to and row.source_block_digest for row in rows if row.record)


@pytest.mark.parametrize(
    "piece", ["<a ", '<a "', "<!--", "<script>", "<title ", "<p x='", "&"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 100_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_round_trip_preserves_record_bytes(spark, tmp_path, compression):
    records = [
        response("all", bytes(range(256))),
        response("nested", b"\r\n\r\n" + response("inner", b"")),
        None,
    ]
    write_warc(
        make_df(spark, [("", data) for data in records], SCHEMA).coalesce(1),
        f"{tmp_path}/out",
        compression,
    )
    assert collect_sorted_rows(
        read_warc(spark, f"{tmp_path}/out"), "record_no", "record"
    ) == list(enumerate(records[:2]))


def test_recovers_intact_records_from_corrupt_files(spark, tmp_path):
    first = response("a", b"1")
    second = response("b", bytes(range(256)))
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-40]
    )
    (tmp_path / "stray.warc").write_bytes(
        b"stray\n" + first + b"stray\n" + second[:-40]
    )
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path)), "record_no", "record")
        == [(0, first)] * 2 + [(1, None)] * 2
    )


def test_derive_archive_writes_derived_records_and_returns_index(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(response("a", SAMPLE_HTML.encode()) + response("b", b"cut")[:-6])
    )
    index_df = derive_archive(spark, f"{tmp_path}/crawl.warc.gz", f"{tmp_path}/out")
    assert collect_sorted_rows(index_df, "record_no", "record_type") == [
        (0, "conversion"),
        (0, "metadata"),
        (1, None),
    ]
    ((converted,),) = collect_sorted_rows(
        read_warc(spark, f"{tmp_path}/out/conversion"), "record"
    )
    assert parse_record(converted).body.decode() == TEXT


def test_empty_input_returns_no_rows(spark):
    assert derive_records(make_df(spark, [], SCHEMA)).collect() == []
