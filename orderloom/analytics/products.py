"""Order line revenue by category, country and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, grouping, least, lit, when

from orderloom.analytics.sales import TOP_N
from orderloom.functions.money import line_amount
from orderloom.functions.times import utc_month
from orderloom.operators.joins import lookup
from orderloom.operators.running import with_row_number
from orderloom.schema import LINE_SUM, Frames
from orderloom.sources.scratch import materialize


def revenue_rollup(tables: Frames) -> DataFrame:
    """Aggregate sales by month, country and category (``level`` 3), with subtotals and a grand total (``level`` 0).

    A rollup with two distinct counts would shuffle twelve copies of every line. Instead, lines are
    aggregated per order and then per customer, so each distinct count becomes a row count.
    """
    level = col("level")
    sums = [
        F.sum("total_revenue").cast(LINE_SUM).alias("total_revenue"),
        F.sum("units_sold").alias("units_sold"),
    ]

    per_order = tables.order_items.groupingSets(
        [["order_id", "category"], ["order_id"]], "order_id", "category"
    ).agg(
        (3 - grouping("category")).alias("level"),
        F.sum(line_amount()).alias("total_revenue"),
        F.sum("quantity").alias("units_sold"),
    )
    orders = tables.orders.select(
        "order_id", "customer_id", utc_month("order_ts").alias("month")
    )
    per_customer = (
        _add_rollup_level(lookup(per_order, orders, "order_id"), 0)
        .groupBy(
            "customer_id",
            "level",
            when(level > 0, col("month")).alias("month"),
            "category",
        )
        .agg(*sums, count("*").alias("orders_count"))
    )
    # Each customer has one country, so the customer-month rows can be reused for the monthly subtotal.
    with_country = lookup(
        per_customer,
        tables.customers.select("customer_id", "country_code"),
        "customer_id",
    )
    return (
        _add_rollup_level(with_country, 1)
        .groupBy(
            "level",
            "month",
            when(level > 1, col("country_code")).alias("country_code"),
            "category",
        )
        .agg(
            *sums,
            F.sum("orders_count").alias("orders_count"),
            count("*").alias("customers_count"),
        )
    )


def _add_rollup_level(df: DataFrame, target_level: int) -> DataFrame:
    """Duplicate the level 2 rows (totals across all categories) at the coarser ``target_level``."""
    level = col("level")
    return df.withColumn(
        "level",
        explode(when(level == 2, lit([2, target_level])).otherwise(array(level))),
    )


def top_skus_per_category(order_items: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the SKUs in their category's top ``n`` by revenue or by units sold, with both ranks."""
    totals = order_items.groupBy("category", "sku").agg(
        F.sum(line_amount()).alias("total_revenue"),
        F.sum("quantity").alias("units_sold"),
    )
    per_metric = materialize(totals, "sku-totals").withColumn(
        "by_revenue", explode(lit([True, False]))
    )
    by_revenue = col("by_revenue")
    rank = col("rank")
    score = when(by_revenue, col("total_revenue")).otherwise(col("units_sold"))
    return (
        with_row_number(per_metric, ["category", "by_revenue"], [-score, "sku"], "rank")
        .groupBy(*totals.columns)
        .agg(
            F.max(when(by_revenue, rank)).alias("revenue_rank"),
            F.max(when(~by_revenue, rank)).alias("units_rank"),
        )
        .filter(least("revenue_rank", "units_rank") <= n)
    )
