"""Bitmaps of integer ids, stored as 64-bit words. Nearly sequential ids take only a few bits each."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def bitmap_word_index(column: str) -> Column:
    """Return the index of the 64-bit word containing an id, aliased as ``word``."""
    return shiftright(column, 6).alias("word")


def bitmap_bit_mask(column: str) -> Column:
    """Return the bit mask for an id within its word."""
    return expr(f"shiftleft(1L, CAST(`{column}` & 63 AS INT))")
