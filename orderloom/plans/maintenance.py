"""Deletes and customer merges that cascade to orders and order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower

from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup
from orderloom.plans.saved_metrics import commit
from orderloom.schema import CUSTOMERS, ID, ORDERS, TABLES, Table
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import SOURCE_FILE_COLUMN, Warehouse

_ID_COLUMNS = ("customer_id", "order_id", "line_no")


def cascade_delete(
    warehouse: Warehouse, table: Table, condition: Column | str
) -> DataFrame:
    """Delete rows matching ``condition``, cascading to all dependent rows.

    Returns one row per deleted row with its ``table_name`` and its own and ancestor ids. Existing
    orphans are unaffected. Child tables are published first, so readers never see new orphans.
    """
    deleted = {
        table: _select_delete_metadata(
            warehouse.read_with_files(table).filter(condition)
        )
    }
    for child in TABLES:
        if child.parent in deleted:
            parents = deleted[child.parent].drop(SOURCE_FILE_COLUMN, "order_ts")
            deleted[child] = _select_delete_metadata(
                lookup(warehouse.read_with_files(child), parents, child.parent.key)
            )
    writes = [
        partial(warehouse.amend, target_table, removed=df)
        for target_table, df in reversed(deleted.items())
    ]
    commit(warehouse, run_concurrently(warehouse.spark, writes), deleted.get(ORDERS))
    return union_all(
        _format_deleted_rows(ids, target_table) for target_table, ids in deleted.items()
    )


def merge_duplicate_customers(warehouse: Warehouse) -> DataFrame:
    """Deduplicate customers by case-insensitive email, keeping the lowest id and reassigning orders to it.

    Returns the reassigned orders with ``old_customer_id`` and ``new_customer_id``. Null emails are never merged.
    """
    customers = warehouse.read_with_files(CUSTOMERS)
    orders = warehouse.read_with_files(ORDERS)
    accounts = customers.filter(col("email").isNotNull()).select(
        "customer_id", lower("email").alias("email"), SOURCE_FILE_COLUMN
    )
    email_stats = accounts.groupBy("email").agg(
        F.min("customer_id").alias("new_customer_id"), count("*").alias("held")
    )
    id_mapping = lookup(accounts, email_stats.filter(col("held") > 1), "email").drop(
        "email", "held"
    )
    duplicates = materialize(
        id_mapping.filter(col("customer_id") != col("new_customer_id")), "moves"
    )

    id_updates = {
        "old_customer_id": col("customer_id"),
        "customer_id": col("new_customer_id"),
    }
    reassigned = warehouse.stage(
        ORDERS,
        lookup(orders, duplicates.drop(SOURCE_FILE_COLUMN), "customer_id").withColumns(
            id_updates
        ),
    )
    # Publish orders first so readers never see an orphaned order. Daily metrics are unaffected.
    warehouse.publish(
        warehouse.amend(ORDERS, reassigned, removed=reassigned.rows),
        warehouse.amend(CUSTOMERS, removed=duplicates),
    )
    return reassigned.rows.select("order_id", "old_customer_id", "new_customer_id")


def _select_delete_metadata(df: DataFrame) -> DataFrame:
    """Materialize the columns needed to delete rows: ids, source file and, for orders, the timestamp."""
    metadata_columns = (*_ID_COLUMNS, SOURCE_FILE_COLUMN, "order_ts")
    return materialize(
        df.select(*(name for name in metadata_columns if name in df.columns)), "deleted"
    )


def _format_deleted_rows(ids: DataFrame, table: Table) -> DataFrame:
    id_columns = (
        name if name in ids.columns else lit(None).cast(ID).alias(name)
        for name in _ID_COLUMNS
    )
    return ids.select(lit(table.name).alias("table_name"), *id_columns)
