"""Deduplicate rows by key.

These functions use aggregations rather than windows: partial aggregation before the shuffle
reduces even a heavily skewed key to one row per task. All columns are shuffled, so select
only the required columns first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from orderloom.operators.frames import all_not_null
from orderloom.schema import POSITION


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: str = POSITION,
    nulls_equal: bool = True,
) -> DataFrame:
    """Keep the row with the lowest ``order`` value for each key. The ``order`` column must be unique.

    Null keys compare equal by default. If ``nulls_equal`` is false, every row with a null in
    any key column is kept.
    """
    if nulls_equal:
        return _pick_row_per_key(rows, keys, order, min_by)
    keys_not_null = all_not_null(keys)
    return _pick_row_per_key(
        rows.filter(keys_not_null), keys, order, min_by
    ).unionByName(rows.filter(~keys_not_null))


def keep_last(rows: DataFrame, keys: Sequence[str], order: str = POSITION) -> DataFrame:
    """Keep the row with the highest ``order`` value for each key. The ``order`` column must be unique."""
    return _pick_row_per_key(rows, keys, order, max_by)


def _pick_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(_non_key_struct(rows, keys), order).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*").select(*rows.columns)


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def deduplicate_non_conflicting(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row for each key whose rows are identical (null-safe), and drop keys with conflicting rows."""
    values = _non_key_struct(rows, keys)
    bounds = rows.groupBy(*keys).agg(
        F.min(values).alias("lowest"), F.max(values).alias("highest")
    )
    return (
        bounds.filter(col("lowest") == col("highest"))
        .select(*keys, "lowest.*")
        .select(*rows.columns)
    )
