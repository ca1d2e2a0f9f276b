"""String cleaning for missing-value markers, emails, statuses and fixed-width codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, length, lower, rpad, rtrim, when

from orderloom.schema import KNOWN_STATUSES, UNKNOWN_STATUS

# Field values treated as null in a CSV feed. Matching is exact.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a valid lowercase email address. One trailing newline is allowed.
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\n?"


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: Column, pattern: str) -> Column:
    return when(is_full_match(text, pattern), text)


def missing_to_null(column: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null. ``column`` is a column name or SQL expression.

    Exclude ``NA`` from ``markers`` where it is the country code for Namibia.
    """
    if not markers:
        return col(column)
    return expr(
        f"CASE WHEN {column} NOT IN ({', '.join(map(sql_string, markers))}) THEN {column} END"
    )


def clean_email(email: Column) -> Column:
    """Lowercase an email address, or return null if it is malformed. Spaces are not trimmed."""
    return null_unless_matches(lower(email), EMAIL_PATTERN)


def coerce_enum(
    text: Column,
    allowed: Sequence[str] = KNOWN_STATUSES,
    fallback: str = UNKNOWN_STATUS,
) -> Column:
    """Replace nulls and values without an exact match in ``allowed`` with ``fallback``."""
    return when(text.isin(*allowed), text).otherwise(fallback)


def exceeds_width(code: Column, width: int) -> Column:
    """Return whether the code is too long for a ``CHAR(width)`` column, ignoring trailing spaces."""
    return length(rtrim(code)) > width


def pad_code(code: Column, width: int) -> Column:
    """Right-pad the code to exactly ``width`` characters. Overlong codes are left as is for validation to flag."""
    return when(exceeds_width(code, width), code).otherwise(rpad(code, width, " "))


def pad_code_or_null(code: Column, width: int) -> Column:
    """Right-pad the code to exactly ``width`` characters, or return null if it is too long."""
    return when(~exceeds_width(code, width), rpad(code, width, " "))
