"""Daily and monthly time series of order metrics.

Orders are first aggregated by day or month, so the size of every later step is bounded by
the date range rather than the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    lag,
    sequence,
    unix_date,
    when,
)

from orderloom.functions.money import null_to_zero
from orderloom.functions.times import utc_month
from orderloom.schema import KNOWN_STATUSES, ORDER_SUM, ACTIVE_STATUSES

WEEK = 7


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Return ``orders_count`` and ``total_revenue`` for every date in the input's range, filling gaps with 0."""
    date_range = daily.agg(
        sequence(unix_date(F.min("date")), unix_date(F.max("date"))).alias("days")
    )
    date_spine = date_range.select(explode("days").alias("day")).select(
        date_from_unix_date("day").alias("date")
    )
    return date_spine.join(daily, "date", "left").select(
        "date",
        null_to_zero("orders_count").alias("orders_count"),
        null_to_zero("total_revenue").alias("total_revenue"),
    )


def daily_anomalies(daily: DataFrame) -> DataFrame:
    """Return days with no orders or zero revenue, which may indicate a failed ingestion."""
    anomaly = when(col("orders_count") == 0, "no orders").otherwise("zero revenue")
    return (
        fill_missing_dates(daily)
        .filter(col("total_revenue") == 0)
        .select("date", "orders_count", anomaly.alias("anomaly"))
    )


def daily_order_trends(daily: DataFrame) -> DataFrame:
    """Return a gap-filled daily series with rolling 7-day totals, week-over-week change and running revenue."""
    date_window = Window.orderBy("date")
    week_window = date_window.rowsBetween(1 - WEEK, Window.currentRow)
    revenue = col("total_revenue")
    return fill_missing_dates(daily).withColumns(
        {
            "orders_7d": F.sum("orders_count").over(week_window),
            "revenue_7d": F.sum(revenue).over(week_window).cast(ORDER_SUM),
            "revenue_change": (revenue - lag(revenue, WEEK).over(date_window)).cast(
                ORDER_SUM
            ),
            "running_revenue": F.sum(revenue).over(date_window).cast(ORDER_SUM),
        }
    )


def net_revenue_by_currency(orders: DataFrame) -> DataFrame:
    """Return gross revenue per UTC month and currency, split into active, cancelled, refunded and unknown orders."""
    status = col("status")

    def sum_amount_if(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("total_amount"))))

    return orders.groupBy(utc_month("order_ts").alias("month"), "currency").agg(
        count("*").alias("orders_count"),
        F.sum("total_amount").alias("gross_revenue"),
        sum_amount_if(status.isin(*ACTIVE_STATUSES)).alias("net_revenue"),
        sum_amount_if(status == "cancelled").alias("cancelled_amount"),
        sum_amount_if(status == "refunded").alias("refunded_amount"),
        sum_amount_if(~status.isin(*KNOWN_STATUSES)).alias("unknown_amount"),
    )
