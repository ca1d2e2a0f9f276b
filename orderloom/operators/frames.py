"""DataFrame and Column helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. of job results) via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must have the same columns, in any order."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each DataFrame, including empty ones, in a single query."""
    counts = (
        df.agg(lit(name).alias("name"), F.count("*").alias("row_count"))
        for name, df in dfs.items()
    )
    return union_all(counts)


def observe_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable giving its row count, optionally filtered by ``condition``.

    Call it after writing the DataFrame. The count is collected during the write, so it needs no extra job.
    """
    observation = Observation()
    count = F.count("*") if condition is None else count_if(condition)
    return (
        rows.observe(observation, count.alias("rows")),
        lambda: observation.get["rows"],
    )


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving column names."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def as_column(expression: Column | str) -> Column:
    """Convert a SQL expression string to a Column; return a Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first matching condition, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def explode_matching_conditions(
    rows: DataFrame, conditions: Mapping[str, Column], label_column: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``label_column``."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    return (
        rows.where(any_of(conditions.values()))
        .withColumn(label_column, explode(labels))
        .where(col(label_column).isNotNull())
    )


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive computed columns, leaving the data unchanged.

    Spark pushes a filter below a projection by inlining the projected expression, so every row
    would be parsed twice. A filter cannot be pushed below the generator that produces its input.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, inline(array(struct(*columns)))).select(
        *rows.columns
    )
