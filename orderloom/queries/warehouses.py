"""Scratch warehouses for jobs that start from pre-populated tables."""

from __future__ import annotations

from orderloom.plans.catalog import create_views
from orderloom.schema import TABLES
from orderloom.sources.dataset import Dataset
from orderloom.sources.warehouse import Warehouse


def stored_warehouse(dataset: Dataset) -> Warehouse:
    """Create a warehouse backed by the dataset's stored tables. No data is copied until a table is modified."""
    warehouse = Warehouse.scratch(dataset.spark)
    for table in TABLES:
        warehouse.attach(table, dataset.stored_path(table))
    return warehouse


def reporting_warehouse(dataset: Dataset) -> Warehouse:
    """Create a :func:`stored_warehouse` with the seven reporting views."""
    warehouse = stored_warehouse(dataset)
    create_views(warehouse)
    return warehouse
