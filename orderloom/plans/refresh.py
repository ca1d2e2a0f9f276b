"""End-to-end full refresh, from raw feeds to the report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.plans import catalog
from orderloom.plans.load import load_extract
from orderloom.reporting.document import write_document
from orderloom.schema import Frames
from orderloom.sources.warehouse import Warehouse


def full_refresh(warehouse: Warehouse, raw: Frames) -> DataFrame:
    """Reset the warehouse, load an extract, create the views and write the report data.

    Returns the daily metrics view of the freshly loaded tables.
    """
    catalog.reset(warehouse)
    load_extract(warehouse, raw)
    catalog.create_views(warehouse)
    write_document(warehouse)
    return warehouse.read(catalog.DAILY_METRICS.name)
