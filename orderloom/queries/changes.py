"""Jobs that modify populated tables. Each job runs on its own clone of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import (
    cleaning,
    incremental,
    maintenance,
    remediation,
    saved_metrics,
)
from orderloom.queries.warehouses import stored_warehouse
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from orderloom.sources.dataset import Dataset
from orderloom.sources.scratch import materialize


def append_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned extract unless any key already exists; return incoming, conflicting and final row counts."""
    data = Dataset(spark, data_dir)
    return incremental.append_extract(stored_warehouse(data), data.raw)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned customers by ID; return all customers labelled inserted, updated or unchanged."""
    data = Dataset(spark, data_dir)
    incoming = cleaning.clean_customers(data.raw_customers)
    return incremental.upsert(
        stored_warehouse(data), CUSTOMERS, incoming, data.raw_customers
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected orders; return all orders labelled inserted, updated or unchanged."""
    data = Dataset(spark, data_dir)
    return incremental.upsert(
        stored_warehouse(data), ORDERS, _incoming_orders(data), data.raw_orders
    )


def upsert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected order items; return all items labelled inserted, updated or unchanged."""
    data = Dataset(spark, data_dir)
    order_ids = incremental.known_order_ids(
        data.raw_orders, _known_customers(data), data.stored_orders
    )
    incoming = cleaning.clean_order_items(data.raw_order_items, order_ids)
    return incremental.upsert(
        stored_warehouse(data), ORDER_ITEMS, incoming, data.raw_order_items
    )


def upsert_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all three cleaned feeds, parent tables first; return inserted, updated and unchanged counts per table."""
    data = Dataset(spark, data_dir)
    return incremental.upsert_extract(stored_warehouse(data), data.raw)


def refresh_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily metrics for the stored orders and return them after recomputing only the days the extract affects."""
    data = Dataset(spark, data_dir)
    warehouse = stored_warehouse(data)
    saved_metrics.save_daily_metrics(warehouse)
    incoming = _incoming_orders(data).select("order_id", "order_ts", "total_amount")
    return saved_metrics.refresh_daily_metrics(
        warehouse, materialize(incoming, "orders")
    )


def cascade_delete_customers(
    spark: SparkSession, data_dir: str, condition: str = "NOT is_active"
) -> DataFrame:
    """Delete matching customers (inactive by default) with their orders and items; return the deleted keys."""
    return maintenance.cascade_delete(
        stored_warehouse(Dataset(spark, data_dir)), CUSTOMERS, condition
    )


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored customers that share an email; return the reassigned orders."""
    return maintenance.merge_duplicate_customers(
        stored_warehouse(Dataset(spark, data_dir))
    )


def remediate_quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing emails, resolve unknown statuses and correct invalid prices; return every changed value."""
    data = Dataset(spark, data_dir)
    return remediation.remediate(
        stored_warehouse(data), data.raw_customers, data.raw_orders
    )


def _known_customers(data: Dataset) -> DataFrame:
    return incremental.known_customer_ids(data.raw_customers, data.stored_customers)


def _incoming_orders(data: Dataset) -> DataFrame:
    return cleaning.clean_orders(data.raw_orders, _known_customers(data))
