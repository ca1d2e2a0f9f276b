"""Timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    left,
    length,
    lit,
    pmod,
    replace,
    substring,
    timestamp_micros,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from orderloom.functions.text import is_full_match

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


class TimeFormat(NamedTuple):
    """A UTC timestamp format: a regex that detects it (``shape``) and Spark datetime patterns to try in order."""

    shape: str
    patterns: tuple[str, ...]


_YEAR = r"(?!0000)\d{4}"
_ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"

# Supported timestamp formats. Only the year-first format may include a UTC offset.
YEAR_FIRST = (
    rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?{_ZONE}?)?"
)
OTHER_FORMATS = (
    TimeFormat(
        rf"\d\d?/\d\d?/{_YEAR}(?: \d\d?:\d\d(?::\d\d)?)?",
        ("M/d/yyyy[ H:mm[:ss]]", "d/M/yyyy[ H:mm[:ss]]"),
    ),
    TimeFormat(rf"[A-Z][a-z][a-z] \d\d?, {_YEAR}", ("MMM d, yyyy",)),
    TimeFormat(rf"{_YEAR}\d{{4}}", ("yyyyMMdd",)),
)


def parse_utc(
    text: Column, other_formats: Sequence[TimeFormat] = OTHER_FORMATS
) -> Column:
    """Parse a timestamp string, returning null if it is invalid.

    The format is detected per value. The offset defaults to UTC and the time to midnight. The regexes
    guard against Spark's lenient cast, which would assign today's date to a bare ``11:30:00``.
    """
    text = trim(text)
    timestamp = when(is_full_match(text, YEAR_FIRST), _parse_year_first(text))
    utc_text = concat(text, lit(" Z"))
    for regex, patterns in other_formats:
        candidates = [
            try_to_timestamp(utc_text, lit(f"{pattern} X")) for pattern in patterns
        ]
        timestamp = timestamp.when(is_full_match(text, regex), coalesce(*candidates))
    return timestamp


def _parse_year_first(text: Column) -> Column:
    """Parse the local time as UTC, then apply the offset, since the cast only supports offsets up to 18 hours."""
    has_time = text.contains(":")
    has_offset = has_time & substring(text, -6, 1).isin("+", "-")
    local_text = when(has_offset, left(text, length(text) - 6)).otherwise(
        replace(text, lit("Z"))
    )
    utc_text = concat(
        replace(local_text, lit("/"), lit("-")),
        when(has_time, "Z").otherwise("T00:00:00Z"),
    )
    signed_hhmm = when(
        has_offset, replace(substring(text, -6, 6), lit(":")).try_cast("long")
    ).otherwise(0)
    offset_minutes = (
        call_function("div", signed_hhmm, lit(100)) * 60 + signed_hhmm % 100
    )
    return timestamp_micros(
        unix_micros(utc_text.try_cast("timestamp"))
        - offset_minutes * 60 * MICROS_PER_SECOND
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_day_sql(timestamp: str) -> str:
    """Build the Spark SQL equivalent of :func:`utc_day`, for use in view definitions."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def parse_utc_date(text: Column) -> Column:
    """Parse a timestamp string to its UTC date, returning null if it is invalid."""
    return utc_day(parse_utc(text))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_second_of_day(timestamp: Column | str) -> Column:
    return pmod(unix_seconds(timestamp), lit(86_400))


def utc_hour(timestamp: Column | str) -> Column:
    return floor(utc_second_of_day(timestamp) / 3_600)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``2023-01-31 08:05:00+00:00``, truncating fractional seconds."""
    second = utc_second_of_day(timestamp)
    time_text = format_string(
        " %02d:%02d:%02d+00:00",
        utc_hour(timestamp),
        floor(second / 60) % 60,
        second % 60,
    )
    return concat(utc_day(timestamp).cast("string"), time_text)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Convert non-negative microseconds to seconds, rounding down with exact integer division."""
    return call_function("div", micros, lit(MICROS_PER_SECOND))
