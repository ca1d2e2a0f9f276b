"""Data quality checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.quality import identity, orders, products, tables
from orderloom.sources.dataset import Dataset


def dq_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails shared by multiple customers, with their customer IDs."""
    return tables.duplicate_customers(Dataset(spark, data_dir).stored_customers)


def dq_orphaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no matching row in the customers table."""
    dataset = Dataset(spark, data_dir)
    return tables.orphaned_orders(dataset.stored_customers, dataset.stored_orders)


def dq_invalid_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a non-positive quantity or unit price."""
    return tables.invalid_order_items(Dataset(spark, data_dir).stored_order_items)


def dq_invalid_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders loaded with the status ``unknown``."""
    return tables.invalid_order_status(Dataset(spark, data_dir).stored_orders)


def check_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored row that violates a table constraint, with the violated rule."""
    return tables.table_violations(Dataset(spark, data_dir).stored)


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that account for discrepancies between order totals and order item totals."""
    dataset = Dataset(spark, data_dir)
    return orders.reconcile_order_totals(
        dataset.stored_orders, dataset.stored_order_items
    )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate orders submitted under different IDs."""
    return orders.double_submitted_orders(Dataset(spark, data_dir).stored_orders)


def match_refunds_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its likely original purchase."""
    return orders.match_refunds_to_orders(Dataset(spark, data_dir).stored_orders)


def sku_catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs with inconsistent spellings, conflicting categories or no category."""
    return products.sku_catalog_conflicts(Dataset(spark, data_dir).stored_order_items)


def backfill_invalid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a replacement for each non-positive order item price, based on the SKU's latest valid sale."""
    dataset = Dataset(spark, data_dir)
    return products.backfill_invalid_prices(
        dataset.stored_orders, dataset.stored_order_items
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with outlier prices, using thresholds of 10x and 0.1x the SKU's median price."""
    return products.price_outliers(Dataset(spark, data_dir).stored_order_items)


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer emails with an edit distance of one."""
    return identity.near_duplicate_emails(Dataset(spark, data_dir).stored_customers)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw and stored customer IDs into connected components linked by shared emails."""
    dataset = Dataset(spark, data_dir)
    return identity.identity_clusters(dataset.raw_customers, dataset.stored_customers)
