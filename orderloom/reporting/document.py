"""Render all seven views as a single Markdown data document of titled tables.

The quality views have no row limit, so the document is built as a DataFrame of numbered lines and
written as a text table whose files preserve the line order.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, when
from pyspark.sql.types import StructType

from orderloom.operators.frames import create_local_dataframe
from orderloom.operators.running import with_row_number
from orderloom.plans import catalog
from orderloom.reporting import markdown
from orderloom.schema import ID, INT, LINE_SUM, TEXT, Table, struct_of
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize, scratch_folder
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DOCUMENT_LINES = struct_of(section=INT, line_no=ID, line=TEXT)
REPORT_DATA = Table("report_data", struct_of(line=TEXT), file_format="text")

EMPTY_VIEW_MESSAGE = "_No rows returned._"
SECTION_BREAK = ("", "---", "")

# All sections share one sort key schema; each section populates only the fields it needs.
SORT_KEY = struct_of(amount=LINE_SUM, text=TEXT, id=ID, sub_id=ID)


class Section(NamedTuple):
    """A document section for one view; ``order`` maps :data:`SORT_KEY` fields to SQL expressions."""

    title: str
    view: catalog.View
    order: dict[str, str]


# Document sections, in output order.
SECTIONS = (
    Section("Daily Metrics", catalog.DAILY_METRICS, {"id": "unix_date(date)"}),
    Section(
        "Top 10 Customers by Lifetime Spend",
        catalog.TOP_CUSTOMERS,
        {"amount": "-lifetime_spend", "id": "customer_id"},
    ),
    Section(
        "Top 10 SKUs by Revenue and Units Sold",
        catalog.TOP_SKUS,
        {"amount": "-total_revenue", "text": "sku"},
    ),
    Section(
        "DQ — Duplicate Customers",
        catalog.DUPLICATE_CUSTOMERS,
        {"text": "normalised_email"},
    ),
    Section(
        "DQ — Orphaned Orders (missing customer)",
        catalog.ORPHANED_ORDERS,
        {"id": "order_id"},
    ),
    Section(
        "DQ — Invalid Order Items (qty/price ≤ 0)",
        catalog.INVALID_ORDER_ITEMS,
        {"id": "order_id", "sub_id": "line_no"},
    ),
    Section(
        "DQ — Orders with Unknown Status",
        catalog.INVALID_ORDER_STATUS,
        {"id": "order_id"},
    ),
)

# A section's data rows follow its title, a blank line, the header row and the delimiter row.
_LINES_BEFORE_ROWS = 4


def document_lines(warehouse: Warehouse) -> DataFrame:
    """Return the document as ``section``, ``line_no`` and ``line`` columns, with 1-based numbering.

    Each view is computed independently, so a failure is reported in its section without affecting the others.
    """
    spark = warehouse.spark
    folder = scratch_folder(spark, "sections").path
    jobs = [
        partial(_render, warehouse, section, f"{folder}/section={n}")
        for n, section in enumerate(SECTIONS, 1)
    ]
    header_rows = [
        {"section": section_no, "line_no": line_no, "line": line}
        for section_no, (section, lines) in enumerate(
            zip(SECTIONS, run_concurrently(spark, jobs)), 1
        )
        for line_no, line in enumerate([f"#### {section.title}", "", *lines], 1)
    ]
    rendered_df = spark.read.schema(
        StructType([*SORT_KEY, *struct_of(line=TEXT, section=INT)])
    ).parquet(folder)
    numbered_df = with_row_number(rendered_df, ["section"], SORT_KEY.names, "row")
    body_df = numbered_df.select(
        "section", (col("row") + _LINES_BEFORE_ROWS).alias("line_no"), "line"
    )
    return create_local_dataframe(spark, header_rows, DOCUMENT_LINES).unionByName(
        body_df
    )


def write_document(warehouse: Warehouse) -> DataFrame:
    """Overwrite the warehouse's ``report_data`` text table with the current document and return its lines."""
    lines_df = materialize(document_lines(warehouse), "document")
    needs_section_break = (col("line_no") == 1) & (col("section") > 1)
    line_array = when(
        needs_section_break, array(*map(lit, SECTION_BREAK), "line")
    ).otherwise(array("line"))
    output_df = lines_df.select(
        "section", "line_no", posexplode(line_array).alias("part", "line")
    )
    warehouse.replace(
        REPORT_DATA, output_df.orderBy("section", "line_no", "part").select("line")
    )
    return lines_df


def _render(warehouse: Warehouse, section: Section, folder: str) -> list[str]:
    """Write a view's rows to ``folder`` as Markdown lines with their sort keys.

    Return the table header lines, or a message if the view is empty or fails.
    """
    try:
        view_df = warehouse.read(section.view.name)
        sort_columns = [
            expr(section.order.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in SORT_KEY
        ]
        view_df.select(
            *sort_columns, markdown.format_row(view_df.schema).alias("line")
        ).write.parquet(folder)
    except (PySparkException, Py4JJavaError) as error:
        log.warning("view %s failed", section.view.name, exc_info=True)
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return [
            f"_The view {section.view.name} failed: {cause.strip().splitlines()[0]}_"
        ]
    is_empty = warehouse.spark.read.schema(SORT_KEY).parquet(folder).isEmpty()
    return [EMPTY_VIEW_MESSAGE] if is_empty else markdown.header_lines(view_df.columns)
