"""Aggregations and joins on high-cardinality keys, with a bounded number of rows per task.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
count. An ID compresses to a few bytes but takes about a hundred in a hash table or sort, so task
memory would grow with the table. Here the number of tasks scales with the row count instead.

The partitioning affects only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from orderloom.operators.frames import union_all

ROWS_PER_TASK = 1_000_000
# Keys sampled per task to detect hot keys, meaning those that would fill at least half a task.
SAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class SaltingPlan:
    """A plan to hash-partition rows by ``keys`` into ``tasks`` partitions, except those matching the ``hot`` predicate."""

    keys: Sequence[str]
    tasks: int = 1
    hot: Column | None = None

    @classmethod
    def of(cls, keys: DataFrame, fan_out: float = 1) -> SaltingPlan:
        """Build a plan by counting and sampling a DataFrame of key columns, weighting each row by ``fan_out``."""
        row_count = keys.count()
        if row_count * fan_out <= ROWS_PER_TASK:
            return cls(keys.columns)
        num_tasks = max(
            math.ceil(row_count * fan_out / ROWS_PER_TASK),
            keys.sparkSession.sparkContext.defaultParallelism,
        )
        # Cast so that a key hashes the same even if the DataFrames use different integer widths.
        key_hash = xxhash64(*(col(f.name).cast(f.dataType) for f in keys.schema))
        sample_counts = (
            keys.sample(
                fraction=min(1.0, SAMPLES_PER_TASK * num_tasks / row_count), seed=0
            )
            .groupBy(key_hash)
            .count()
        )
        # Collects at most about two hashes per task.
        hot_hashes = [
            value
            for value, _ in sample_counts.filter(
                2 * col("count") >= SAMPLES_PER_TASK
            ).collect()
        ]
        return cls(
            keys.columns, num_tasks, key_hash.isin(hot_hashes) if hot_hashes else None
        )

    def run(self, transform: Callable[..., DataFrame], *dfs: DataFrame) -> DataFrame:
        """Apply ``transform(*dfs)``, which must group or join by the plan's keys and process each key independently.

        Hot keys are not repartitioned. They are few, so map-side aggregation or AQE skew handling works better.
        """
        if self.tasks == 1:
            return transform(*dfs)
        non_hot_dfs = dfs if self.hot is None else [df.filter(~self.hot) for df in dfs]
        non_hot_result = transform(
            *(df.repartition(self.tasks, *self.keys) for df in non_hot_dfs)
        )
        return (
            non_hot_result
            if self.hot is None
            else non_hot_result.unionByName(
                transform(*(df.filter(self.hot) for df in dfs))
            )
        )


def apply_by_key(
    transform: Callable[..., DataFrame], keys: Sequence[str], *dfs: DataFrame
) -> DataFrame:
    """Run a :class:`SaltingPlan` sized from ``dfs``. Planning reads their keys twice, so materialize expensive inputs."""
    return SaltingPlan.of(union_all(df.select(*keys) for df in dfs)).run(
        transform, *dfs
    )


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and aggregate using :func:`apply_by_key`."""
    return apply_by_key(lambda df: df.groupBy(*keys).agg(*aggregates), keys, rows)


def spread_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two large DataFrames using :func:`apply_by_key`."""
    return apply_by_key(
        lambda left, right: left.join(right, list(keys), how), keys, rows, other
    )
