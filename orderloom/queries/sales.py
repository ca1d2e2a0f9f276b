"""Sales analytics queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import (
    baskets,
    currencies,
    customers,
    products,
    sales,
    sketches,
    trends,
)
from orderloom.sources.dataset import Dataset


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per UTC day."""
    return sales.daily_metrics(Dataset(spark, data_dir).stored_orders)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime spend."""
    dataset = Dataset(spark, data_dir)
    return sales.top_customers(dataset.stored_customers, dataset.stored_orders)


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by revenue, with units sold."""
    return sales.top_skus(Dataset(spark, data_dir).stored_order_items)


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's details."""
    dataset = Dataset(spark, data_dir)
    return sales.customer_orders(dataset.stored_customers, dataset.stored_orders)


def lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend for each customer with at least one order."""
    dataset = Dataset(spark, data_dir)
    return sales.lifetime_spend(dataset.stored_customers, dataset.stored_orders)


def sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per SKU."""
    return sales.sku_sales(Dataset(spark, data_dir).stored_order_items)


def daily_order_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day totals, week-over-week change and cumulative revenue for every calendar day."""
    return trends.daily_order_trends(
        sales.daily_totals(Dataset(spark, data_dir).stored_orders)
    )


def net_revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per currency, broken down by order status."""
    return trends.net_revenue_by_currency(Dataset(spark, data_dir).stored_orders)


def revenue_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue in USD, converting each order at the latest rate on or before its order date."""
    dataset = Dataset(spark, data_dir)
    return currencies.revenue_in_base_currency(
        dataset.stored_orders, dataset.exchange_rates
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime spend and compute their cumulative share of total spend."""
    dataset = Dataset(spark, data_dir)
    return customers.spend_concentration(
        dataset.stored_customers, dataset.stored_orders
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count, revenue and retention by monthly signup cohort and months since signup."""
    dataset = Dataset(spark, data_dir)
    return customers.signup_cohort_retention(
        dataset.stored_customers, dataset.stored_orders
    )


def revenue_by_month_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order item revenue by month, country and category, with subtotals and a grand total."""
    return products.revenue_rollup(Dataset(spark, data_dir).stored)


def top_skus_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten SKUs by revenue and top ten by units sold."""
    return products.top_skus_per_category(Dataset(spark, data_dir).stored_order_items)


def sku_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased SKU pairs and their lift."""
    return baskets.sku_pair_affinity(Dataset(spark, data_dir).stored_order_items)


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of co-purchased SKUs, with no upper limit on set size."""
    return baskets.frequent_sku_sets(Dataset(spark, data_dir).stored_order_items)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per day and over a trailing 30-day window."""
    return sketches.active_customers(Dataset(spark, data_dir).stored_orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and currency."""
    return sketches.order_value_quantiles(Dataset(spark, data_dir).stored_orders)
