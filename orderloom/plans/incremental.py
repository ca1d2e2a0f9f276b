"""Incrementally load an extract into existing tables, by atomic append or by upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from orderloom.operators.constraints import require_no_violations, find_violations
from orderloom.operators.frames import union_all
from orderloom.operators.joins import in_range_of
from orderloom.operators.merge import UNCHANGED, get_upsert_changes
from orderloom.plans import cleaning
from orderloom.plans.saved_metrics import commit
from orderloom.schema import (
    COUNT,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    TABLES,
    Frames,
    Table,
)
from orderloom.sources.warehouse import SOURCE_FILE_COLUMN, StagedData, Warehouse


def validate_and_append(
    warehouse: Warehouse, batches: Sequence[StagedData], check_code_lengths: bool = True
) -> None:
    """Validate staged rows against the table constraints and append them, parent tables first.

    Raises ``ConstraintError`` if any row violates a constraint. Any failure leaves all tables
    unchanged. Foreign keys may reference existing rows or rows in ``batches``.
    """
    incoming_by_table = {batch.table: batch.rows for batch in batches}

    def read_existing_in_range(table: Table, incoming: DataFrame) -> DataFrame:
        existing = warehouse.read(table.name)
        return existing.filter(
            in_range_of(incoming, table.key[0]) if existing.inputFiles() else "false"
        )

    def check_constraints(table: Table, incoming: DataFrame) -> DataFrame:
        parent_keys = None
        if parent := table.parent:
            sources = (
                read_existing_in_range(parent, incoming),
                incoming_by_table.get(parent),
            )
            parent_keys = union_all(
                source.select(*parent.key) for source in sources if source is not None
            )
        rules = table.all_rules if check_code_lengths else table.rules
        return find_violations(
            incoming, table, parent_keys, read_existing_in_range(table, incoming), rules
        )

    require_no_violations(
        check_constraints(table, incoming)
        for table, incoming in incoming_by_table.items()
    )
    _append_all(warehouse, batches)


def _append_all(warehouse: Warehouse, batches: Sequence[StagedData]) -> None:
    batch_by_table = {batch.table: batch for batch in batches}
    amended = [
        warehouse.amend(table, batch_by_table[table])
        for table in TABLES
        if table in batch_by_table
    ]
    commit(
        warehouse,
        amended,
        batch_by_table[ORDERS].rows if ORDERS in batch_by_table else None,
    )


def append_extract(warehouse: Warehouse, raw: Frames) -> DataFrame:
    """Clean and append an extract, parent tables first. Nothing is appended if any key already exists.

    Returns ``offered_rows``, ``key_conflicts`` and ``rows_after`` for each table.
    """
    customers = warehouse.stage(CUSTOMERS, cleaning.clean_customers(raw.customers))
    orders = warehouse.stage(ORDERS, cleaning.clean_orders(raw.orders, customers.rows))
    order_items = warehouse.stage(
        ORDER_ITEMS, cleaning.clean_order_items(raw.order_items, orders.rows)
    )
    batches = (customers, orders, order_items)

    conflict_stats = union_all(
        _count_conflicts(warehouse, batch) for batch in batches
    ).collect()
    if not any(row.key_conflicts for row in conflict_stats):
        _append_all(warehouse, batches)
    return union_all(
        warehouse.read(name).agg(
            lit(name).alias("table_name"),
            lit(incoming_count).cast(COUNT).alias("offered_rows"),
            lit(conflict_count).cast(COUNT).alias("key_conflicts"),
            count("*").alias("rows_after"),
        )
        for name, incoming_count, conflict_count in conflict_stats
    )


def _count_conflicts(warehouse: Warehouse, batch: StagedData) -> DataFrame:
    table = batch.table
    existing_in_range = warehouse.read(table.name).filter(
        in_range_of(batch.rows, table.key[0])
    )
    existing_keys = existing_in_range.select(*table.key, lit(True).alias("loaded"))
    return batch.rows.join(existing_keys, list(table.key), "left").agg(
        lit(table.name).alias("table_name"),
        count("*").alias("offered_rows"),
        count("loaded").alias("key_conflicts"),
    )


def known_customer_ids(
    raw_customers: DataFrame, loaded_customers: DataFrame
) -> DataFrame:
    """Return the customer ids that incoming orders may reference: cleaned incoming ids plus existing ones."""
    return cleaning.clean_customer_ids(raw_customers).unionByName(
        loaded_customers.select("customer_id")
    )


def known_order_ids(
    raw_orders: DataFrame, customers: DataFrame, loaded_orders: DataFrame
) -> DataFrame:
    """Return the order ids that incoming lines may reference: cleaned orders of ``customers`` plus existing ones."""
    return cleaning.clean_order_ids(raw_orders, customers).unionByName(
        loaded_orders.select("order_id")
    )


def upsert(
    warehouse: Warehouse, table: Table, incoming: DataFrame, raw: DataFrame
) -> DataFrame:
    """Upsert ``incoming``, the cleaned rows of feed ``raw``, and return the table with each row's ``action``.

    Only existing rows within the feed's id range are compared. New and updated rows are written,
    and existing buckets are rewritten only if they contain an updated row.
    """
    existing = warehouse.read_with_files(table).filter(in_range_of(raw, table.key[0]))
    old_columns = (
        [SOURCE_FILE_COLUMN, "order_ts"] if table is ORDERS else [SOURCE_FILE_COLUMN]
    )
    changes = warehouse.stage(
        table,
        get_upsert_changes(
            existing, incoming.select(*table.columns), table.key, old_columns
        ),
    )
    replaced = changes.rows.filter(col("old").isNotNull()).select(*table.key, "old.*")
    merged = warehouse.amend(table, changes, removed=replaced)
    order_times = (
        changes.rows.select("order_ts").union(replaced.select("order_ts"))
        if table is ORDERS
        else None
    )
    commit(warehouse, [merged], order_times)
    return merged.rows.drop("old").fillna({"action": UNCHANGED})


def upsert_extract(warehouse: Warehouse, raw: Frames) -> DataFrame:
    """Upsert all three feeds, parent tables first, and return row counts per table and action.

    Every step is idempotent, so an interrupted run can be completed by rerunning it.
    """
    customers = upsert(
        warehouse, CUSTOMERS, cleaning.clean_customers(raw.customers), raw.customers
    )
    orders = upsert(
        warehouse, ORDERS, cleaning.clean_orders(raw.orders, customers), raw.orders
    )
    order_items = upsert(
        warehouse,
        ORDER_ITEMS,
        cleaning.clean_order_items(raw.order_items, orders),
        raw.order_items,
    )
    merged = Frames(customers, orders, order_items)._asdict()
    actions = union_all(
        df.select(lit(name).alias("table_name"), "action")
        for name, df in merged.items()
    )
    return actions.groupBy("table_name", "action").agg(count("*").alias("row_count"))
