"""Data quality checks for the raw feeds, and reports on the data a load would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics.sketches import frequent_values
from orderloom.functions.text import MISSING_MARKERS
from orderloom.quality import feeds, losses, values
from orderloom.sources.dataset import Dataset


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values in required feed columns."""
    return feeds.missing_required_values(Dataset(spark, data_dir).raw)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that are duplicated within the feeds or conflict with stored rows."""
    data = Dataset(spark, data_dir)
    return feeds.repeated_keys(data.raw, data.stored)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced customers and orders that are missing from both the feeds and the stored tables."""
    data = Dataset(spark, data_dir)
    return feeds.missing_parents(data.raw, data.stored)


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw emails, statuses and codes that violate table constraints."""
    return feeds.value_rule_violations(Dataset(spark, data_dir).raw)


def parse_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order timestamps and signup dates to UTC, flagging missing or unparseable values."""
    raw = feeds.normalise_missing_values(Dataset(spark, data_dir).raw)
    return values.audit_times(raw.orders, "order_ts").unionByName(
        values.audit_times(raw.customers, "signup_date")
    )


def conform_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw amount and price, and report whether it is exact, rounded, missing or invalid."""
    data = Dataset(spark, data_dir)
    prices = values.audit_money(data.raw_order_items, "unit_price", MISSING_MARKERS)
    return values.audit_money(data.raw_orders, "total_amount").unionByName(prices)


def cleaning_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails, dates, codes, statuses and price signs that a load would silently change."""
    return values.cleaning_repairs(Dataset(spark, data_dir).raw)


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that correct an earlier version of an order. A load silently overwrites the earlier version."""
    return values.order_corrections(Dataset(spark, data_dir).raw_orders)


def unknown_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw status values that are coerced to ``unknown``."""
    return values.unknown_status_values(Dataset(spark, data_dir).raw_orders)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing counts, distinct counts and string lengths for every feed column."""
    return values.profile_columns(Dataset(spark, data_dir).raw)


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order records that are more than a day behind the maximum event time seen so far."""
    return values.late_order_arrivals(Dataset(spark, data_dir).raw_orders)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts with the rows loaded, orphaned or otherwise dropped."""
    return losses.load_reconciliation(Dataset(spark, data_dir).raw)


def dropped_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records dropped by deduplication, each paired with the retained record."""
    return losses.dropped_duplicate_customers(Dataset(spark, data_dir).raw_customers)


def dedup_lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders, revenue and order items lost for each customer dropped by deduplication."""
    return losses.dedup_lost_revenue(Dataset(spark, data_dir).raw)


def approx_frequent_skus(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent SKUs in the item feed, with their estimated line counts."""
    order_items = feeds.normalise_missing_values(
        Dataset(spark, data_dir).raw
    ).order_items
    return frequent_values(order_items, "sku", min_share).withColumnRenamed(
        "estimated_rows", "estimated_lines"
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a compact bitmap to find orders referenced by the item feed but missing from the order feed."""
    data = Dataset(spark, data_dir)
    return feeds.find_missing_orders(data.raw_orders, data.raw_order_items)
