"""Jobs that read and load files from archived deliveries."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.money import parse_money
from orderloom.operators.frames import create_local_dataframe
from orderloom.plans.delivery import Delivery, audit_files, load_delivery, read_delivery
from orderloom.schema import (
    COUNT,
    CUSTOMERS,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    Frames,
    Table,
    struct_of,
)
from orderloom.session import run_concurrently
from orderloom.sources.archive import (
    NAME_COLUMNS,
    RESTORED_LAYOUT,
    RestoredFiles,
    restore_files,
)
from orderloom.sources.csv_feed import read_csv
from orderloom.sources.dataset import Dataset
from orderloom.sources.json_feed import read_jsonl
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_OUTCOME = struct_of(
    delivery=TEXT,
    status=TEXT,
    customers_loaded=COUNT,
    orders_loaded=COUNT,
    order_items_loaded=COUNT,
)


def read_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer CSV files, flagging header mismatches and malformed records."""
    restored = restore_files(Dataset(spark, data_dir).customer_csv_lines)
    return _select_file_records(
        restored, read_csv(spark, restored.root, CUSTOMERS, RESTORED_LAYOUT), CUSTOMERS
    )


def read_orders_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order JSON Lines files, flagging malformed records."""
    restored = restore_files(Dataset(spark, data_dir).order_jsonl_lines)
    return _select_file_records(
        restored, read_jsonl(spark, restored.root, ORDERS, RESTORED_LAYOUT), ORDERS
    )


def read_order_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order item CSV files, flagging header mismatches and malformed records."""
    restored = restore_files(Dataset(spark, data_dir).item_csv_lines)
    return _select_file_records(
        restored,
        read_csv(spark, restored.root, ORDER_ITEMS, RESTORED_LAYOUT),
        ORDER_ITEMS,
    )


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery into its own warehouse with strict validation; return one outcome row per delivery.

    The duration of each run and the cause of any failure are logged.
    """
    feed_folders = [
        restored.delivery_folders()
        for restored in _restore_all(Dataset(spark, data_dir))
    ]

    def run_delivery(name: str) -> dict[str, object]:
        paths = ([folders[name]] if name in folders else [] for folders in feed_folders)
        report = load_delivery(
            Warehouse.scratch(spark), Delivery(*paths, RESTORED_LAYOUT)
        )
        log.log(
            logging.WARNING if report.cause else logging.INFO,
            "delivery %s: %s",
            name,
            report,
        )
        if report.retry:
            raise RuntimeError(f"delivery {name} could not be judged: {report.cause}")
        return {"delivery": name, **vars(report)}

    outcomes = run_concurrently(
        spark,
        [partial(run_delivery, name) for name in sorted(set().union(*feed_folders))],
    )
    return create_local_dataframe(spark, outcomes, RUN_OUTCOME)


def delivery_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's record count and the errors its sender must fix before it can be loaded."""
    feeds = _restore_all(Dataset(spark, data_dir))
    records = read_delivery(
        spark, Delivery(*(restored.root for restored in feeds), RESTORED_LAYOUT)
    )
    return audit_files(
        Frames(*map(RestoredFiles.with_names, feeds, records)), NAME_COLUMNS
    )


def _restore_all(data: Dataset) -> list[RestoredFiles]:
    return run_concurrently(
        data.spark, [partial(restore_files, archive) for archive in data.archived_lines]
    )


def _select_file_records(
    restored: RestoredFiles, records: DataFrame, table: Table
) -> DataFrame:
    fields = [
        parse_money(col(f.name)).alias(f.name) if f.dataType == MONEY else f.name
        for f in table.schema
    ]
    return restored.with_names(records).select(*NAME_COLUMNS, *fields, "problem")
