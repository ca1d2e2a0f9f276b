"""Helpers for passing input columns through an operator without colliding with its intermediate columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

KEY_TYPE = "struct<doc_id:long,digest:long>"


def row_struct() -> Column:
    """Pack all input columns into a struct named ``row``."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, added_columns: Sequence[str]) -> DataFrame:
    """Select the fields of ``row`` followed by ``added_columns``, which replace fields of the same name."""
    added_names = {name.lower() for name in added_columns}
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in fields), *added_columns
    )


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def document_key() -> Column:
    """Build a non-null ``key`` that sorts by ``doc_id``, nulls first, and distinguishes texts with the same id."""
    # Match the exact type the key has when read back, so joins need no cast that would hide its partitioning.
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE).alias("key")
