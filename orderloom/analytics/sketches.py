"""Approximate aggregations using mergeable sketches. Each task shuffles a fixed-size summary instead of its rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from orderloom.functions.times import utc_day, utc_month
from orderloom.session import shuffle_parallelism

# 2**14 registers give a standard error of 0.8%; small counts are exact.
HLL_PRECISION = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_customers(orders: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers for each UTC day with orders, on that day and over the trailing ``days``."""
    per_day = orders.groupBy(utc_day("order_ts").alias("day")).agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
    )
    is_same_day = col("age") == 0
    return (
        per_day.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", col("age")).alias("date"))
        .agg(
            F.max(when(is_same_day, col("orders"))).alias("orders_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "customers_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"customers_{days}d"),
        )
        .filter(col("orders_count").isNotNull())
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order amounts per UTC month and currency."""
    grouped = orders.groupBy(utc_month("order_ts").alias("month"), "currency").agg(
        count("*").alias("orders_count"),
        percentile_approx(
            "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    return grouped.withColumns(
        {name: col("estimates")[i] for i, name in enumerate(QUANTILES)}
    ).drop("estimates")


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find heavy hitters: values in at least ``min_share`` of a column's non-null rows, with ``estimated_rows``.

    All such values are returned, and none with less than half that share. The estimation error is at
    most ``min_share / 4`` of the rows. Per-task frequent-items sketches are merged in two stages, so
    no task merges more than roughly the square root of the total number of sketches.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    # A sketch tracking m items has an error below 3.5 / m of the rows it has processed.
    max_items = math.ceil(3.5 / (0.25 * min_share))
    num_merge_groups = math.isqrt(
        max(shuffle_parallelism(df.sparkSession), len(df.inputFiles()))
    )
    partial_sketches = (
        df.filter(col(column).isNotNull())
        .withColumn("merger", spark_partition_id() % num_merge_groups)
        .groupBy("merger")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(`{column}`, {max_items})").alias("sketch"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {top_k})"
        ).alias("top"),
    )
    return (
        merged.select("rows", inline("top"))
        .filter(col("count") >= threshold * col("rows"))
        .select(col("item").alias(column), col("count").alias("estimated_rows"))
    )
