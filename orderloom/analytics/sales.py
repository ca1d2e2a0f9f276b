"""Daily metrics, spend per customer and sales per SKU.

These are the analytical views. Each is a Spark SQL template used both as the view definition
in the catalog and by a function that runs it on arbitrary DataFrames.

Revenue here is gross: it includes every status, sums across currencies, and includes lines
flagged by the data quality views. Filter the input first to exclude any of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.money import average_sql
from orderloom.functions.times import utc_day_sql
from orderloom.operators.joins import lookup

TOP_N = 10

DAILY_TOTALS = f"""
    SELECT {utc_day_sql("order_ts")} AS date,
           count(*) AS orders_count,
           sum(total_amount) AS total_revenue,
           {average_sql("sum(total_amount)", "count(*)")} AS average_order_value
    FROM {{orders}}
    GROUP BY ALL
"""
DAILY_METRICS = DAILY_TOTALS + "ORDER BY date"

# Aggregate orders before the join to avoid skew from customers with millions of orders.
LIFETIME_SPEND = """
    SELECT customer_id, email, full_name, lifetime_spend
    FROM (SELECT customer_id, sum(total_amount) AS lifetime_spend FROM {orders} GROUP BY customer_id) AS spend
    JOIN {customers} USING (customer_id)
"""
TOP_CUSTOMERS = LIFETIME_SPEND + "ORDER BY lifetime_spend DESC, customer_id LIMIT {n}"

SKU_SALES = """
    SELECT sku, sum(unit_price * quantity) AS total_revenue, sum(quantity) AS units_sold
    FROM {order_items}
    GROUP BY sku
"""
TOP_SKUS = SKU_SALES + "ORDER BY total_revenue DESC, sku LIMIT {n}"


def daily_totals(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and average order value for each UTC day with orders, unsorted."""
    return orders.sparkSession.sql(DAILY_TOTALS, orders=orders)


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Return :func:`daily_totals` sorted by date, ascending."""
    return orders.sparkSession.sql(DAILY_METRICS, orders=orders)


def lifetime_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the total order amount for each customer with at least one order."""
    return orders.sparkSession.sql(LIFETIME_SPEND, customers=customers, orders=orders)


def top_customers(customers: DataFrame, orders: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` customers by lifetime spend, breaking ties by lowest id."""
    return orders.sparkSession.sql(
        TOP_CUSTOMERS, customers=customers, orders=orders, n=n
    )


def sku_sales(order_items: DataFrame) -> DataFrame:
    """Return revenue and units sold per SKU."""
    return order_items.sparkSession.sql(SKU_SALES, order_items=order_items)


def top_skus(order_items: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` SKUs by revenue, breaking ties by lowest SKU."""
    return order_items.sparkSession.sql(TOP_SKUS, order_items=order_items, n=n)


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join orders to customers, appending the customer columns to each order."""
    return lookup(orders, customers, "customer_id")
