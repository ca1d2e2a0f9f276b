"""Apply the report's recommended fixes: backfill emails, resolve unknown statuses and correct prices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from orderloom.functions.text import clean_email
from orderloom.operators.frames import union_all
from orderloom.quality.products import backfill_invalid_prices
from orderloom.schema import (
    CUSTOMERS,
    ID,
    KNOWN_STATUSES,
    ORDER_ITEMS,
    ORDERS,
    POSITION,
    TEXT,
    UNKNOWN_STATUS,
    Table,
    struct_of,
)
from orderloom.session import run_concurrently
from orderloom.sources.warehouse import StagedData, Warehouse

AUDIT = Table(
    "remediation_audit",
    struct_of(table_name=TEXT, key_id=ID, line_no=ID, old_value=TEXT, new_value=TEXT),
)


def remediate(
    warehouse: Warehouse, raw_customers: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Backfill invalid values in the loaded tables and return this run's ``remediation_audit`` rows.

    A null email is replaced with the customer's last valid raw email, and an ``unknown`` status with the
    order's last recognised raw status. A non-positive price is replaced with the SKU's latest valid sale
    price as of the order time. Values with no replacement are left unchanged, and the operation is idempotent.
    The three tables and the audit table are published together.
    """
    customers, orders, order_items = (
        warehouse.read_with_files(table) for table in (CUSTOMERS, ORDERS, ORDER_ITEMS)
    )
    status = col("status")
    emails = _latest_raw_values(raw_customers, CUSTOMERS, clean_email(col("email")))
    statuses = _latest_raw_values(
        raw_orders, ORDERS, when(status.isin(*KNOWN_STATUSES), status)
    )
    prices = backfill_invalid_prices(*warehouse.tables()[1:]).withColumnRenamed(
        "proposed_price", "new_value"
    )
    repairs = [
        partial(
            _repair,
            warehouse,
            CUSTOMERS,
            "email",
            customers.filter(col("email").isNull()),
            emails,
        ),
        partial(
            _repair,
            warehouse,
            ORDERS,
            "status",
            orders.filter(status == UNKNOWN_STATUS),
            statuses,
        ),
        partial(
            _repair,
            warehouse,
            ORDER_ITEMS,
            "unit_price",
            order_items.filter(col("unit_price") <= 0),
            prices,
        ),
    ]
    staged_tables, audit_dfs = zip(*run_concurrently(warehouse.spark, repairs))
    audit = warehouse.stage(AUDIT, union_all(audit_dfs))
    warehouse.publish(warehouse.amend(AUDIT, audit), *staged_tables)
    return audit.rows


def _latest_raw_values(raw: DataFrame, table: Table, value: Column) -> DataFrame:
    return (
        raw.filter(value.isNotNull())
        .groupBy(*table.key)
        .agg(max_by(value, POSITION).alias("new_value"))
    )


def _repair(
    warehouse: Warehouse,
    table: Table,
    column: str,
    faulty: DataFrame,
    sources: DataFrame,
) -> tuple[StagedData, DataFrame]:
    """Update ``faulty`` rows that have a ``new_value`` in ``sources``; return the staged table and audit rows."""
    repairable = faulty.join(
        sources.select(*table.key, "new_value").dropna(), list(table.key)
    )
    repaired = warehouse.stage(
        table,
        repairable.withColumns({"old_value": col(column), column: col("new_value")}),
    )
    audit_df = repaired.rows.select(
        lit(table.name),
        table.key[0],
        "line_no" if table is ORDER_ITEMS else lit(None).cast(ID),
        col("old_value").cast(TEXT),
        col("new_value").cast(TEXT),
    )
    return warehouse.amend(table, repaired, removed=repaired.rows), audit_df.toDF(
        *AUDIT.columns
    )
