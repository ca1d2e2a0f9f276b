"""Metrics used in the business report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    lit,
    when,
)

from orderloom.functions.money import line_amount, null_to_zero, safe_divide
from orderloom.operators.frames import row_counts
from orderloom.quality.tables import INVALID_LINE_CONDITION
from orderloom.schema import LINE_SUM, ORDER_SUM


def headline(daily_df: DataFrame) -> DataFrame:
    """Aggregate daily metrics into one row: date range, days with orders, order count and revenue."""
    return daily_df.agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        count("*").alias("days_with_orders"),
        null_to_zero(F.sum("orders_count")).alias("orders_count"),
        null_to_zero(F.sum("total_revenue")).cast(ORDER_SUM).alias("total_revenue"),
    )


def last_two_weeks(daily_df: DataFrame) -> DataFrame:
    """Return one row with order count and revenue for the ``last`` seven days and the ``previous`` seven."""
    with_week_df = daily_df.withColumn(
        "week", floor(datediff(daily_df.agg(F.max("date")).scalar(), "date") / 7)
    )
    return with_week_df.agg(
        *(
            null_to_zero(F.sum(when(col("week") == weeks_ago, col(column)))).alias(
                f"{period}_{metric}"
            )
            for weeks_ago, period in enumerate(("last", "previous"))
            for metric, column in (
                ("orders", "orders_count"),
                ("revenue", "total_revenue"),
            )
        )
    )


def quality_summary(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named quality view as ``findings``, including empty views."""
    return row_counts(views).toDF("view_name", "findings")


def top_share(totals_df: DataFrame, measure: str, n: int) -> DataFrame:
    """Return one row with the sum of the top ``n`` values of ``measure``, the grand total and their ratio."""
    amounts_df = totals_df.select(col(measure).alias("amount"))
    top_n_df = amounts_df.orderBy(desc("amount")).limit(n).toDF("leading")
    sums_df = amounts_df.unionByName(top_n_df, allowMissingColumns=True).agg(
        lit(n).alias("top_n"),
        null_to_zero(F.sum("leading")).cast(LINE_SUM).alias("top_amount"),
        null_to_zero(F.sum("amount")).cast(LINE_SUM).alias("whole_amount"),
    )
    return sums_df.withColumn("share", safe_divide("top_amount", "whole_amount"))


def zero_revenue_skus(order_items: DataFrame) -> DataFrame:
    """Return SKUs whose total revenue is exactly zero, with the number of invalid lines for each."""
    sku_totals_df = order_items.groupBy("sku").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units_sold"),
        count_if(expr(INVALID_LINE_CONDITION)).alias("flagged_lines"),
        F.sum(line_amount()).alias("revenue"),
    )
    return sku_totals_df.filter(col("revenue") == 0).drop("revenue")


def customers_missing_email(customers: DataFrame) -> DataFrame:
    """Return customers whose email is null."""
    return customers.filter(col("email").isNull()).drop("email")
