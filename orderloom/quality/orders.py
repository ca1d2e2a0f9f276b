"""Data quality checks for loaded orders that distort reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct

from orderloom.functions.money import line_amount, null_to_zero
from orderloom.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
    micros_to_seconds,
)
from orderloom.operators.asof import asof_match
from orderloom.operators.frames import first_matching_label
from orderloom.operators.running import last_before, with_running_aggregates
from orderloom.schema import LINE_SUM, ACTIVE_STATUSES

# Orders that match on these columns may be the same purchase.
PURCHASE_MATCH_COLUMNS = ("customer_id", "total_amount", "currency")


def reconcile_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Find orders whose total differs from the sum of their lines, orders without lines, and orphaned lines."""
    line_totals = order_items.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum(line_amount()).alias("amount")
    )
    finding = first_matching_label(
        {
            "no order": col("total_amount").isNull(),
            "no lines": col("lines").isNull(),
            "amount differs": col("total_amount") != col("amount"),
        }
    )
    compared = orders.join(line_totals, "order_id", "full").select(
        "order_id",
        finding.alias("finding"),
        "total_amount",
        null_to_zero("lines").alias("line_count"),
        null_to_zero("amount").alias("lines_amount"),
        (null_to_zero("total_amount") - null_to_zero("amount"))
        .cast(LINE_SUM)
        .alias("difference"),
    )
    return compared.filter(col("finding").isNotNull())


def double_submitted_orders(orders: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find orders placed shortly after another with the same customer, amount and currency, excluding refunds."""
    purchases = orders.filter(col("status") != "refunded").drop("status")
    sort_columns = ["order_ts", "order_id"]
    with_previous = with_running_aggregates(
        purchases,
        PURCHASE_MATCH_COLUMNS,
        sort_columns,
        previous=last_before(struct(*sort_columns)),
    )
    gap_micros = micros_between("previous.order_ts", "order_ts")
    return with_previous.filter(
        gap_micros <= within_seconds * MICROS_PER_SECOND
    ).select(
        "order_id",
        "customer_id",
        "total_amount",
        col("previous.order_id").alias("previous_order_id"),
        micros_to_seconds(gap_micros).alias("gap_seconds"),
    )


def match_refunds_to_orders(orders: DataFrame) -> DataFrame:
    """Match each refund to the latest active order at or before it with the same customer, amount and currency."""
    candidates = orders.filter(col("status").isin(*ACTIVE_STATUSES, "refunded"))
    refunds = asof_match(
        candidates,
        is_source=col("status") != "refunded",
        by=PURCHASE_MATCH_COLUMNS,
        time="order_ts",
        tie_breakers=["order_id"],
        take=["order_id", "order_ts"],
    )
    return refunds.select(
        "order_id",
        "customer_id",
        "total_amount",
        col("source.order_id").alias("original_order_id"),
        datediff(utc_day("order_ts"), utc_day("source.order_ts")).alias("days_between"),
    )
