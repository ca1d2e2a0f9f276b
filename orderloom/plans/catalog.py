"""Create and drop the warehouse's three tables and seven views."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from orderloom.analytics import sales
from orderloom.plans.saved_metrics import SAVED_DAILY_METRICS
from orderloom.quality import tables as quality
from orderloom.schema import TABLES, Frames
from orderloom.sources.warehouse import Warehouse


class View(NamedTuple):
    """A named SQL query with a ``{placeholder}`` for each source table."""

    name: str
    query: str

    def over(self, tables: Frames) -> DataFrame:
        """Run the query against the given DataFrames without registering the view."""
        return tables.customers.sparkSession.sql(
            self.query, n=sales.TOP_N, **tables._asdict()
        )


DAILY_METRICS = View("vw_daily_metrics", sales.DAILY_METRICS)
TOP_CUSTOMERS = View("vw_top_customers", sales.TOP_CUSTOMERS)
TOP_SKUS = View("vw_top_skus", sales.TOP_SKUS)
DUPLICATE_CUSTOMERS = View("vw_dq_duplicate_customers", quality.DUPLICATE_CUSTOMERS)
ORPHANED_ORDERS = View("vw_dq_orphaned_orders", quality.ORPHANED_ORDERS)
INVALID_ORDER_ITEMS = View("vw_dq_invalid_order_items", quality.INVALID_ORDER_ITEMS)
INVALID_ORDER_STATUS = View("vw_dq_invalid_order_status", quality.INVALID_ORDER_STATUS)

QUALITY_VIEWS = (
    DUPLICATE_CUSTOMERS,
    ORPHANED_ORDERS,
    INVALID_ORDER_ITEMS,
    INVALID_ORDER_STATUS,
)
VIEWS = (DAILY_METRICS, TOP_CUSTOMERS, TOP_SKUS, *QUALITY_VIEWS)


def create_tables(warehouse: Warehouse) -> None:
    """Create each of the three tables as an empty table if it does not exist."""
    for table in TABLES:
        warehouse.create_table(table)


def create_views(warehouse: Warehouse) -> None:
    """Create or replace the seven views. They reference tables by name, so they reflect later loads."""
    qualified_names = {table.name: warehouse.qualified(table.name) for table in TABLES}
    for view in VIEWS:
        warehouse.create_view(
            view.name, view.query.format(n=sales.TOP_N, **qualified_names)
        )


def drop_views(warehouse: Warehouse) -> None:
    """Drop each of the seven views if it exists."""
    for view in VIEWS:
        warehouse.drop_view(view.name)


def reset(warehouse: Warehouse) -> None:
    """Drop the views, saved metrics and tables if they exist, then create the three empty tables."""
    drop_views(warehouse)
    for table in (SAVED_DAILY_METRICS, *reversed(TABLES)):
        warehouse.drop_table(table)
    create_tables(warehouse)
