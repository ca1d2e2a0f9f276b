"""Shard rows by Hilbert curve clustering on several metadata columns.

Rows that are close on the curve are close in every clustering column, so each shard covers a
narrow range of each one and a filter on any of them can skip most files. The implementation uses
only DataFrame expressions, and the result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_json,
    get,
    greatest,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from orderloom.llm.columns import unpack_row, row_struct
from orderloom.operators.frames import all_of
from orderloom.operators.running import (
    LOSSLESS_JSON_OPTIONS,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize

INDEX_BITS = 62


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key: str = "doc_id",
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard`` and consecutive ``slot`` within the shard.

    Args:
        dimensions: Columns of any orderable atomic type. Each is binned into ``2 ** bits`` equal-frequency cells.
        key: Tie-breaker within a cell, so that a heavily skewed cell is spread across shards and tasks.
        weight: An integer column, such as a size in bytes, whose sum is approximately balanced across shards.
            If omitted, shard row counts differ by at most one.

    Nulls go to the lowest cell of their dimension, and a weight that is null or below 1 is treated as 1.
    Rows with the same index and key get adjacent positions. The added columns replace input columns
    of the same name. With fewer rows than shards, some shards stay empty.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= INDEX_BITS:
        raise ValueError(
            f"need at least one shard, and between 1 and {INDEX_BITS} bits over all dimensions"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    points = df.select(
        row_struct(),
        col(key).alias("key"),
        greatest(lit(1), col(weight) if weight else lit(1))
        .cast("long")
        .alias("weight"),
        *(col(name).alias(axis) for name, axis in zip(dimensions, axes)),
    )
    axis_boundaries = run_concurrently(
        df.sparkSession,
        [partial(_cell_starts, points, axis, 1 << bits) for axis in axes],
    )
    for axis, boundaries in zip(axes, axis_boundaries):
        points = _quantise(points, axis, boundaries, bits)
    indexed_df = materialize(with_hilbert_index(points, axes, bits), "curve")

    total_weight = indexed_df.agg(F.sum("weight")).first()[0] or 1
    ranked_df = with_row_number(
        indexed_df, [], ["curve_index", "key"], "rank", before=sum_before(col("weight"))
    )
    sharded_df = materialize(
        ranked_df.withColumn(
            "shard", _bucket_by_weight_midpoint("weight", total_weight, num_shards)
        ),
        "shards",
    )
    first_ranks_df = broadcast(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    result_df = sharded_df.join(first_ranks_df, "shard").withColumn(
        "slot", col("rank") - col("first_rank")
    )
    return unpack_row(result_df, ["curve_index", "shard", "slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and in curve order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the minimum (``low``) and maximum (``high``) of each dimension per ``shard``."""
    min_max_exprs = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(*min_max_exprs)


def prune_shards(
    bounds_df: DataFrame, ranges: Mapping[str, tuple[object, object]]
) -> DataFrame:
    """Return the shards whose :func:`shard_bounds` overlap all of the inclusive ``ranges``."""
    overlaps = (
        (col(name)["high"] >= low) & (col(name)["low"] <= high)
        for name, (low, high) in ranges.items()
    )
    return bounds_df.filter(all_of(overlaps)).select("shard")


def with_hilbert_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace bigint coordinates below ``2 ** bits`` with their Hilbert ``curve_index`` (Skilling, 2004).

    Each step is a separate projection, which keeps the expressions small enough for codegen.
    """
    first_coord = col(axes[0])
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            coord = col(axis)
            should_reflect = coord.bitwiseAND(1 << level) != 0
            swap_mask = first_coord.bitwiseXOR(coord).bitwiseAND(low_mask)
            points = points.withColumns(
                {
                    axis: when(should_reflect, coord).otherwise(
                        coord.bitwiseXOR(swap_mask)
                    )
                }
                | {
                    axes[0]: first_coord.bitwiseXOR(
                        when(should_reflect, low_mask).otherwise(swap_mask)
                    )
                }
            )
    gray_code = " | ".join(
        f"shiftleft(shiftright({axis}, {level}) & 1, {level * len(axes) + bit_offset})"
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    )
    points = points.withColumn("curve_index", expr(gray_code)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        points = points.withColumn(
            "curve_index", expr(f"curve_index ^ shiftright(curve_index, {shift})")
        )
    return points


def _bucket_by_weight_midpoint(
    weight: str, total_weight: int, num_buckets: int
) -> Column:
    """Return the equal-width bucket of ``total_weight`` that contains the midpoint of the row's weight.

    Requires a ``before`` column with the cumulative weight of the preceding rows.
    """
    doubled_midpoint = f"CAST(2 * coalesce(before, 0) + {weight} AS DECIMAL(20, 0))"
    return expr(
        f"CAST({doubled_midpoint} * {num_buckets} DIV {2 * total_weight} AS INT)"
    )


def _cell_starts(points: DataFrame, axis: str, cells: int) -> Column:
    """Return a constant array of cell lower bounds: the minimum value in that or any later cell, or null if none."""
    counts_df = materialize(
        points.groupBy(col(axis).alias("value")).agg(count("*").alias("holders")),
        "values",
    )
    total_rows = counts_df.agg(F.sum("holders")).first()[0] or 1
    cumulative_df = with_running_aggregates(
        counts_df, [], ["value"], before=sum_before(col("holders"))
    )
    min_by_cell = dict(
        cumulative_df.filter(col("value").isNotNull())
        .groupBy(_bucket_by_weight_midpoint("holders", total_rows, cells))
        .agg(to_json(struct(F.min("value").alias("value")), LOSSLESS_JSON_OPTIONS))
        .collect()
    )
    boundaries = ["{}"]
    for cell in reversed(range(cells)):
        boundaries.append(min_by_cell.get(cell, boundaries[-1]))
    element_type = StructType().add("value", points.schema[axis].dataType)
    return from_json(
        lit(f"[{','.join(reversed(boundaries))}]"),
        ArrayType(element_type),
        LOSSLESS_JSON_OPTIONS,
    )


def _quantise(points: DataFrame, axis: str, boundaries: Column, bits: int) -> DataFrame:
    """Replace each value of ``axis`` with its cell index, using binary search over ``boundaries``."""
    cell = col("cell")
    points = points.withColumn("cell", lit(0))
    for step in (1 << level for level in reversed(range(bits))):
        in_upper_half = get(boundaries, cell + step)["value"] <= col(axis)
        points = points.withColumn(
            "cell", when(in_upper_half, cell + step).otherwise(cell)
        )
    return points.withColumn(axis, cell.cast("long")).drop("cell")
