"""A folder of Parquet tables containing a retailer's stored, raw and archived data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from orderloom.schema import (
    CUSTOMERS,
    DAY,
    ID,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    Frames,
    Table,
    struct_of,
)

LINE_ARCHIVE = struct_of(src_pos=ID, delivery=TEXT, file_name=TEXT, line_text=TEXT)
EXCHANGE_RATES_SCHEMA = struct_of(
    rate_id=ID, currency=TEXT, rate_date=DAY, rate=DecimalType(12, 6)
)


def _schema_with_position(table: Table) -> StructType:
    return StructType([*struct_of(src_pos=ID), *table.feed_schema])


class _ParquetTable:
    """A descriptor that reads ``<folder>/<attribute name>.parquet`` with an explicit schema."""

    def __init__(self, schema: StructType):
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, dataset: Dataset | None, owner: type) -> DataFrame:
        if dataset is None:
            return self
        return dataset.spark.read.schema(self.schema).parquet(
            f"{dataset.folder}/{self.name}.parquet"
        )


class Dataset:
    """The tables in one data folder.

    * ``stored_*``: tables written by previous loads.
    * ``raw_*``: extracts that have been split into fields but not cleaned.
    * ``*_lines``: archived deliveries, one row per line of each file.
    * ``exchange_rates``: rates by currency and date, numbered in arrival order.
    """

    stored_customers = _ParquetTable(CUSTOMERS.schema)
    stored_orders = _ParquetTable(ORDERS.schema)
    stored_order_items = _ParquetTable(ORDER_ITEMS.schema)
    raw_customers = _ParquetTable(_schema_with_position(CUSTOMERS))
    raw_orders = _ParquetTable(_schema_with_position(ORDERS))
    raw_order_items = _ParquetTable(ORDER_ITEMS.feed_schema)
    customer_csv_lines = _ParquetTable(LINE_ARCHIVE)
    order_jsonl_lines = _ParquetTable(LINE_ARCHIVE)
    item_csv_lines = _ParquetTable(LINE_ARCHIVE)
    exchange_rates = _ParquetTable(EXCHANGE_RATES_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def stored(self) -> Frames:
        return Frames(
            self.stored_customers, self.stored_orders, self.stored_order_items
        )

    @property
    def raw(self) -> Frames:
        return Frames(self.raw_customers, self.raw_orders, self.raw_order_items)

    @property
    def archived_lines(self) -> Frames:
        return Frames(
            self.customer_csv_lines, self.order_jsonl_lines, self.item_csv_lines
        )

    def stored_path(self, table: Table) -> str:
        return f"{self.folder}/stored_{table.name}.parquet"
