"""Skew-tolerant running totals, ranks and as-of lookups.

A window function sorts each partition in a single task, which adaptive query execution cannot
split. Here each hot group is first range-partitioned into slices of consecutive rows. The window
is evaluated per slice and combined with the aggregate of the preceding slices (their sum, maximum
or last value), which is joined in from a summary table with a few rows per slice.

The choice of split points affects only load balancing, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderloom.operators.frames import with_pushdown_barrier
from orderloom.session import shuffle_parallelism

# Slice sizes are random, so use several slices per task to balance the load.
SPLIT_POINTS_PER_TASK = 8
# Caps the split points in the query plan, and therefore the size of the broadcast slice summaries.
MAX_SPLIT_POINTS = 20_000

# JSON options that let values round-trip without losing precision.
LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows preceding the current row; null if they have no non-null value.

    Attributes:
        over_window: Computes the aggregate over an ordered window.
        over_slice: Computes the aggregate over unordered rows, given the value and the sort key.
        combine: Merges the partial aggregates of an earlier and a later range of rows.
    """

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda v, _: F.sum(v), lambda a, b: coalesce(a + b, a, b)
    )


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), greatest)


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value before the current row."""
    return RunningAggregate(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda v, key: max_by(v, when(v.isNotNull(), key)),
        lambda a, b: coalesce(b, a),
    )


def with_running_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows of the same group.

    ``order_by`` sorts ascending with nulls first and must be unique within a group; negate a numeric
    column to sort descending. ``rows`` is read up to four times, so materialize it if it is expensive.
    """
    order = [col(key) if isinstance(key, str) else key for key in order_by]
    group_key = _positional_struct([col(name) for name in partition_by] or [lit(0)])
    keyed = rows.withColumn(
        "_key",
        struct(group_key.alias("group"), _positional_struct(order).alias("order")),
    )
    split_points = _sample_hot_group_split_points(keyed)
    if not split_points:
        window = _preceding_rows_window(partition_by, order)
        return rows.withColumns(
            {name: m.over_window(m.value).over(window) for name, m in measures.items()}
        )

    sliced = _with_slice(keyed, split_points)
    window = _preceding_rows_window(["_slice", *partition_by], order)
    local_aggregates = sliced.withColumns(
        {name: m.over_window(m.value).over(window) for name, m in measures.items()}
    )
    prefix_aggregates = broadcast(_compute_slice_prefix_aggregates(sliced, measures))
    joined = local_aggregates.withColumn("_group", group_key).join(
        prefix_aggregates, ["_slice", "_group"], "left"
    )
    combined_columns = [
        m.combine(col(f"_carried_{name}"), col(name)).alias(name)
        for name, m in measures.items()
    ]
    return joined.select(*rows.columns, *combined_columns)


def with_row_number(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    **measures: RunningAggregate,
) -> DataFrame:
    """Apply :func:`with_running_aggregates` and add a 1-based bigint row number within each group."""
    counted = with_running_aggregates(
        rows, partition_by, order_by, **{name: sum_before(lit(1))}, **measures
    )
    return counted.withColumn(name, coalesce(name, lit(0)) + 1)


def _sample_hot_group_split_points(keyed: DataFrame) -> list[Row]:
    """Sample sort keys, in ascending order, from groups large enough to fill at least half a task.

    Each returned row holds the ``group`` hash and the full ``key`` as JSON.
    """
    sample_size = min(
        SPLIT_POINTS_PER_TASK * shuffle_parallelism(keyed.sparkSession),
        MAX_SPLIT_POINTS // 2,
    )
    samples = (
        keyed.sample(fraction=min(1.0, sample_size / max(keyed.count(), 1)), seed=0)
        .orderBy("_key")
        .select(
            xxhash64("_key.group").alias("group"),
            to_json("_key", LOSSLESS_JSON_OPTIONS).alias("key"),
        )
        .take(MAX_SPLIT_POINTS)
    )
    samples_per_group = Counter(sample.group for sample in samples)
    return [
        sample
        for sample in samples
        if 2 * samples_per_group[sample.group] >= SPLIT_POINTS_PER_TASK
    ]


def _with_slice(keyed: DataFrame, split_points: list[Row]) -> DataFrame:
    """Add a ``_hot`` flag and ``_slice``, which for hot groups is the number of split points below the row's key.

    The binary search is unrolled into one projection per step, which supports codegen, unlike a lambda.
    """
    is_hot = expr(
        f"xxhash64(_key.group) IN ({', '.join(f'{group_hash}L' for group_hash in {point.group for point in split_points})})"
    )
    sliced = keyed.withColumns({"_hot": is_hot, "_slice": lit(0)})
    key_array_type = ArrayType(keyed.schema["_key"].dataType)
    slice_index = col("_slice")
    for step in (1 << bit for bit in reversed(range(len(split_points).bit_length()))):
        keys_json = ",".join(point.key for point in split_points[step - 1 :: 2 * step])
        pivots = from_json(lit(f"[{keys_json}]"), key_array_type, LOSSLESS_JSON_OPTIONS)
        is_above_pivot = col("_hot") & (get(pivots, slice_index) < col("_key"))
        sliced = sliced.withColumn(
            "_slice", 2 * slice_index + when(is_above_pivot, 1).otherwise(0)
        )
    return with_pushdown_barrier(sliced, "_slice")


def _compute_slice_prefix_aggregates(
    sliced: DataFrame, measures: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a hot group, aggregate the group's preceding slices. Returns at most two rows per split point."""
    summaries = (
        sliced.filter("_hot")
        .groupBy(col("_key.group").alias("_group"), "_slice")
        .agg(
            *(
                m.over_slice(m.value, col("_key.order")).alias(name)
                for name, m in measures.items()
            )
        )
    )
    window = _preceding_rows_window(["_group"], [col("_slice")])
    prefix_columns = [
        m.over_window(col(name)).over(window).alias(f"_carried_{name}")
        for name, m in measures.items()
    ]
    return summaries.select("_slice", "_group", *prefix_columns)


def _positional_struct(columns: Sequence[Column]) -> Column:
    return struct(*(column.alias(f"_{index}") for index, column in enumerate(columns)))


def _preceding_rows_window(
    partition_by: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
