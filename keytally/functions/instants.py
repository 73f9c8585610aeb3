"""UTC timestamp helpers: strict parsing, formatting and bucketing using epoch arithmetic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts bare dates, spaces and zone offsets, so validate the format first.
_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
_ZONE = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_INSTANT = rf"\A{_DATE}T{_CLOCK}Z\z"


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch() -> Column:
    """Return the Unix epoch, 1970-01-01T00:00:00Z, as a timestamp."""
    return F.timestamp_seconds(F.lit(0))


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction]Z``, flooring to milliseconds. Return null for any other input."""
    parsed = F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))
    return floor_millis(parsed)


def parse_instant_lenient(text: Column) -> Column:
    """Parse like ``parse_instant``, but allow a space for ``T``, and an offset of up to 18 hours or no zone for ``Z``."""
    datetime_pattern = rf"\A{_DATE}[T ]{_CLOCK}"
    zoned_text = F.when(text.rlike(rf"{datetime_pattern}(?:{_ZONE})\z"), text)
    return floor_millis(
        zoned_text.when(
            text.rlike(rf"{datetime_pattern}\z"), F.concat(text, F.lit("Z"))
        ).try_cast("timestamp")
    )


def floor_millis(timestamp: Column | str) -> Column:
    """Floor a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def format_instant(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2024-03-04T09:05:01.500Z``, omitting a ``.000`` fraction."""
    utc_datetime = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("timestamp_ntz'1970-01-01'")
    )
    millis = F.pmod(F.unix_millis(timestamp), 1000)
    fraction = F.when(
        millis > 0, F.concat(F.lit("."), F.lpad(millis.cast("string"), 3, "0"))
    ).otherwise("")
    return F.concat(
        F.replace(utc_datetime.cast("string"), F.lit(" "), F.lit("T")),
        fraction,
        F.lit("Z"),
    )


def floor_to_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the start of the epoch-aligned window of length ``interval`` that contains the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, micros(interval)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add exactly ``duration`` to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
