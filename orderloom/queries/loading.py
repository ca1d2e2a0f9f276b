"""Queries that load, reset and export the customers, orders and order_items tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.frames import create_local_dataframe, row_counts
from orderloom.plans import catalog, cleaning, load, refresh
from orderloom.plans.export import export_tables
from orderloom.plans.saved_metrics import commit
from orderloom.schema import (
    COUNT,
    CUSTOMERS,
    INT,
    ORDER_ITEMS,
    ORDERS,
    TABLES,
    TEXT,
    Table,
    struct_of,
)
from orderloom.session import run_concurrently
from orderloom.sources.dataset import Dataset
from orderloom.sources.jdbc import JdbcDatabase, rehearsal_database
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse

EXPORT_URL_SETTING = "spark.orderloom.export.url"

STAGE_COUNTS_SCHEMA = struct_of(
    stage=TEXT,
    customer_rows=COUNT,
    order_rows=COUNT,
    order_item_rows=COUNT,
    view_count=INT,
)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the customers table, keeping the first raw record per email, then the last per ID."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    commit(
        warehouse,
        load.prepare(
            warehouse,
            CUSTOMERS,
            cleaning.clean_customers_with_rejects(dataset.raw_customers),
        ),
    )
    return warehouse.read(CUSTOMERS.name)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the orders table, keeping each order's latest valid record with an accepted customer."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    customer_ids = materialize(
        cleaning.clean_customer_ids(dataset.raw_customers), "customer-ids"
    )
    cleaned_feed = cleaning.clean_orders_with_rejects(
        dataset.raw_orders, dataset.raw_customers, customer_ids
    )
    commit(warehouse, load.prepare(warehouse, ORDERS, cleaned_feed, customer_ids))
    return warehouse.read(ORDERS.name)


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the order_items table, keeping complete, non-conflicting items of accepted orders."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    order_ids = _clean_order_ids(dataset)
    cleaned_feed = cleaning.clean_order_items_with_rejects(
        dataset.raw_order_items, order_ids
    )
    commit(warehouse, load.prepare(warehouse, ORDER_ITEMS, cleaned_feed, order_ids))
    return warehouse.read(ORDER_ITEMS.name)


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected customer records and return them with their raw values and rejection reasons."""
    return _quarantine_rejects(
        CUSTOMERS,
        cleaning.clean_customers_with_rejects(
            Dataset(spark, data_dir).raw_customers
        ).rejected,
    )


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected order records and return them with their raw values and rejection reasons."""
    dataset = Dataset(spark, data_dir)
    customer_ids = cleaning.clean_customer_ids(dataset.raw_customers)
    return _quarantine_rejects(
        ORDERS,
        cleaning.clean_orders_with_rejects(
            dataset.raw_orders, dataset.raw_customers, customer_ids
        ).rejected,
    )


def quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected order items and return them with their raw values and rejection reasons."""
    dataset = Dataset(spark, data_dir)
    return _quarantine_rejects(
        ORDER_ITEMS,
        cleaning.clean_order_items_with_rejects(
            dataset.raw_order_items, _clean_order_ids(dataset)
        ).rejected,
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the warehouse, load the raw feeds, create views, write report data and return the daily metrics."""
    return refresh.full_refresh(Warehouse.scratch(spark), Dataset(spark, data_dir).raw)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after customers, resume it and return the row count and total amount per table."""
    raw_feeds = Dataset(spark, data_dir).raw
    warehouse = Warehouse.scratch(spark)
    load.load_extract(warehouse, raw_feeds, load_id="extract", stop_after=CUSTOMERS)
    load.load_extract(warehouse, raw_feeds, load_id="extract")
    return load.load_summary(warehouse.tables()).select(
        "table_name", "row_count", "amount"
    )


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset and reload a copy of the stored tables, returning row and view counts before and after each step."""
    stored_tables = Dataset(spark, data_dir).stored
    warehouse = Warehouse.scratch(spark)

    def append_stored_tables() -> None:
        warehouse.append(
            *run_concurrently(
                spark,
                [
                    partial(warehouse.stage, *pair)
                    for pair in zip(TABLES, stored_tables)
                ],
            )
        )

    def collect_stage_counts(stage: str) -> dict[str, object]:
        counts = dict(row_counts(warehouse.tables()._asdict()).collect())
        return dict(
            zip(
                STAGE_COUNTS_SCHEMA.names,
                (
                    stage,
                    *(counts[table.name] for table in TABLES),
                    len(warehouse.view_names()),
                ),
            )
        )

    append_stored_tables()
    catalog.create_views(warehouse)
    stage_counts = [collect_stage_counts("before")]
    catalog.reset(warehouse)
    stage_counts.append(collect_stage_counts("reset"))
    append_stored_tables()
    stage_counts.append(collect_stage_counts("reloaded"))
    return create_local_dataframe(spark, stage_counts, STAGE_COUNTS_SCHEMA)


def export_to_database(
    spark: SparkSession, data_dir: str, database: JdbcDatabase | None = None
) -> DataFrame:
    """Export the stored tables over JDBC and return a summary of the target tables after the export.

    The target is ``database``, falling back to the JDBC URL in ``spark.orderloom.export.url``. If neither
    is set, the export is a dry run against an in-process database, which works in local mode only.
    """
    stored_tables = Dataset(spark, data_dir).stored
    url = spark.conf.get(EXPORT_URL_SETTING, None)
    if database or url:
        return load.load_summary(
            export_tables(stored_tables, database or JdbcDatabase(url))
        )
    with rehearsal_database(spark) as embedded_db:
        return materialize(
            load.load_summary(export_tables(stored_tables, embedded_db)),
            "export-summary",
        )


def _clean_order_ids(dataset: Dataset) -> DataFrame:
    customer_ids = cleaning.clean_customer_ids(dataset.raw_customers)
    return materialize(
        cleaning.clean_order_ids(dataset.raw_orders, customer_ids), "order-ids"
    )


def _quarantine_rejects(table: Table, rejected_df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(rejected_df.sparkSession)
    quarantine_table = load.quarantine_for(table, rejected_df)
    warehouse.replace(quarantine_table, rejected_df)
    return warehouse.read(quarantine_table.name)
