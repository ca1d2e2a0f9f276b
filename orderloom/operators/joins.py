"""Skew-tolerant many-to-one joins to parent or summary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit


def _join_key_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows``, whose join keys may be skewed, to ``other``. The columns of ``rows`` come first.

    Both sides grow with the data, so no join hint is used: Spark broadcasts a side if it is small
    and otherwise splits skewed partitions. AQE skew handling applies only to joins that read two
    shuffles directly, which is not the case when ``other`` was just grouped by the join key.
    Wrapping the key in ``greatest`` hides that partitioning and keeps the join eligible.
    """
    join_keys = _join_key_names(on)
    other = other.withColumns({key: greatest(key, key) for key in join_keys})
    joined = rows.join(other, join_keys, how)
    return joined.select(
        *rows.columns, *(name for name in joined.columns if name not in rows.columns)
    )


def drop_orphans(
    children: DataFrame, parents: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return child rows that have a matching parent (left semi join). Null keys never match."""
    return lookup(children, parents.select(*_join_key_names(on)), on, "left_semi")


def find_orphans(
    children: DataFrame, parents: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent (left anti join), the complement of :func:`drop_orphans`."""
    return lookup(children, parents.select(*_join_key_names(on)), on, "left_anti")


def flag_present(
    rows: DataFrame, keys: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose join key exists in ``keys``, which may contain duplicates."""
    distinct_keys = (
        keys.select(*_join_key_names(on)).distinct().withColumn(flag_column, lit(True))
    )
    return lookup(rows, distinct_keys, on, "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def in_range_of(other: DataFrame, column: str) -> Column:
    """Build a non-null predicate that checks whether ``column`` is between its min and max in ``other``.

    IDs are issued roughly in time order, so an extract or batch spans a narrow range of a table's
    keys. Pre-filtering the table on that range enables Parquet data skipping and reduces the join input.
    """
    min_value, max_value = other.agg(F.min(column), F.max(column)).first()
    return (
        lit(False)
        if min_value is None
        else col(column).isNotNull() & col(column).between(min_value, max_value)
    )
