"""Build Markdown table rows as column expressions, so tables of any size are rendered on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, replace, translate
from pyspark.sql.types import StructField, StructType, TimestampType

from orderloom.functions.times import format_utc_timestamp

CELL_SEPARATOR = " | "


def header_lines(columns: Sequence[str]) -> list[str]:
    """Return the header row and delimiter row of a Markdown table."""
    return [CELL_SEPARATOR.join(columns), CELL_SEPARATOR.join(["---"] * len(columns))]


def escape_cell(text: Column) -> Column:
    """Escape pipes and replace line breaks with spaces so the text stays in one table cell."""
    return replace(translate(text, "\r\n", "  "), lit("|"), lit("\\|"))


def cell(field: StructField) -> Column:
    """Format a cell, e.g. ``12.50``, ``2023-01-31``, ``2023-01-31 08:05:00+00:00``, ``[1, 2]`` or ``NULL``."""
    value = col(field.name)
    text = (
        format_utc_timestamp(value)
        if isinstance(field.dataType, TimestampType)
        else escape_cell(value.cast("string"))
    )
    return coalesce(text, lit("NULL"))


def format_row(schema: StructType) -> Column:
    """Format all columns in ``schema`` as one Markdown table row."""
    return concat_ws(CELL_SEPARATOR, *map(cell, schema))
