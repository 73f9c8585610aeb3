"""Encode and decode the count topic wire format: signed 8-byte big-endian integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_BYTES = 8


def encode_count(count: Column | str) -> Column:
    """Encode a 64-bit integer as 8 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(count), 2 * COUNT_BYTES, "0"))


def decode_count(value: Column | str) -> Column:
    """Decode an 8-byte value as a signed integer, returning null for any other length."""
    return F.when(
        F.octet_length(value) == COUNT_BYTES,
        F.conv(F.hex(value), 16, -10).cast("bigint"),
    )


def format_count_line(key: Column | str, count: Column) -> Column:
    """Format a key and its count as ``key=count``."""
    return F.concat(key, F.lit("="), count.cast("string"))
