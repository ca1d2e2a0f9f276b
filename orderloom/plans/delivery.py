"""Strict, all-or-nothing loading of a file delivery.

Cleaning normalises email case, time zones, unrecognised statuses and price signs, and drops duplicate
customers and orphans. Any other error fails the run before a table is modified: a missing file, a
header mismatch, a malformed line, an unparseable date or timestamp, or a constraint violation in a retained row.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from orderloom.functions.text import MISSING_MARKERS
from orderloom.operators.constraints import ConstraintError, require_no_violations
from orderloom.operators.dedup import keep_first
from orderloom.operators.frames import observe_count, union_all
from orderloom.operators.joins import drop_orphans
from orderloom.plans import cleaning
from orderloom.plans.catalog import create_tables
from orderloom.plans.incremental import validate_and_append
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    POSITION,
    TABLES,
    Frames,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.csv_feed import read_csv
from orderloom.sources.files import OwnedFolder
from orderloom.sources.json_feed import read_jsonl
from orderloom.sources.lines import (
    MALFORMED_LINE,
    DEFAULT_LAYOUT,
    WRONG_HEADER,
    FileLayout,
    Paths,
)
from orderloom.sources.scratch import materialize, scratch_folder
from orderloom.sources.warehouse import StagedData, Warehouse

log = logging.getLogger(__name__)

UNREADABLE_TIME = "unreadable time"


@dataclass(frozen=True)
class Delivery:
    """Input files, directories or globs for the customer (CSV), order (JSON Lines) and order item (CSV) feeds."""

    customers: Paths
    orders: Paths
    order_items: Paths
    layout: FileLayout = DEFAULT_LAYOUT
    missing_markers: Sequence[str] = MISSING_MARKERS


@dataclass(frozen=True)
class LoadReport:
    """The result of a load: ``ok`` with the row count added to each table, or ``failed`` with the cause.

    ``retry`` is true when the failure was not caused by the input, so a retry may succeed.
    """

    status: str
    elapsed_seconds: float
    customers_loaded: int | None = None
    orders_loaded: int | None = None
    order_items_loaded: int | None = None
    cause: str | None = None
    retry: bool = False


def load_delivery(warehouse: Warehouse, delivery: Delivery) -> LoadReport:
    """Read, clean and validate a delivery, then append it to the warehouse, parent tables first.

    Orders and order items must have a parent in the same delivery. Keys are also checked against
    existing rows, so reloading a delivery fails. Any failure, including a storage error, is
    returned as the report's ``cause`` and leaves the tables unchanged.
    """
    start_time = time.perf_counter()
    try:
        create_tables(warehouse)
        with scratch_folder(warehouse.spark, "delivery") as scratch:
            staged, loaded_counts = _stage_clean_rows(
                warehouse, _read_validated_records(delivery, scratch)
            )
        validate_and_append(warehouse, staged)
    except Exception as error:
        is_input_error = isinstance(error, ConstraintError | FileNotFoundError)
        if not is_input_error:
            log.exception("the load broke off")
        return LoadReport(
            "failed",
            round(time.perf_counter() - start_time, 3),
            cause=str(error),
            retry=not is_input_error,
        )
    return LoadReport("ok", round(time.perf_counter() - start_time, 3), *loaded_counts)


def read_delivery(spark: SparkSession, delivery: Delivery) -> Frames:
    """Read and normalise all records, each with its source ``file`` and any ``problem`` that would fail the load."""
    csv_options = {
        "layout": delivery.layout,
        "markers": delivery.missing_markers,
        "with_wrong_headers": True,
    }
    readers = [
        partial(read_csv, spark, delivery.customers, CUSTOMERS, **csv_options),
        partial(read_jsonl, spark, delivery.orders, ORDERS, delivery.layout),
        partial(read_csv, spark, delivery.order_items, ORDER_ITEMS, **csv_options),
    ]
    customers, orders, order_items = run_concurrently(spark, readers)
    return Frames(
        _normalise_with_time_check(
            customers, "signup_date", cleaning.normalise_customers
        ),
        _normalise_with_time_check(orders, "order_ts", cleaning.normalise_orders).drop(
            POSITION
        ),
        cleaning.normalise_order_items(order_items).drop(POSITION, "line_text"),
    )


def file_faults(records: DataFrame, table: Table) -> DataFrame:
    """Convert the errors flagged by :func:`read_delivery` to violations, using the file as the row key."""
    invalid = records.filter(col("problem").isNotNull())
    return invalid.select(lit(table.name), "problem", "file").toDF(
        "table_name", "rule", "row_key"
    )


def audit_files(records: Frames, file_columns: Sequence[str] = ("file",)) -> DataFrame:
    """Summarise record counts and fatal errors per file from the output of :func:`read_delivery`."""
    problem = col("problem")
    feeds = records._asdict().items()
    tagged = union_all(
        df.select(lit(name).alias("feed"), *file_columns, problem) for name, df in feeds
    )
    has_wrong_header = F.max(problem.eqNullSafe(WRONG_HEADER))
    return tagged.groupBy("feed", *file_columns).agg(
        (count("*") - has_wrong_header.cast("int")).alias("records"),
        has_wrong_header.alias("wrong_header"),
        count_if(problem == MALFORMED_LINE).alias("broken_lines"),
        count_if(problem == UNREADABLE_TIME).alias("unreadable_times"),
    )


def _normalise_with_time_check(
    records: DataFrame, time_column: str, normalise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Normalise records and flag a non-null but unparseable ``time_column`` in ``problem``, unless already set."""
    normalised = normalise(
        records.withColumn("time_given", col(time_column).isNotNull())
    )
    parse_error = when(col("time_given") & col(time_column).isNull(), UNREADABLE_TIME)
    return normalised.withColumn("problem", coalesce("problem", parse_error)).drop(
        "time_given", "line_text"
    )


def _read_validated_records(delivery: Delivery, scratch: OwnedFolder) -> Frames:
    """Parse the files once and fail before any shuffle if they contain errors."""
    spark = scratch.spark
    feeds, error_counters = zip(
        *(
            observe_count(feed, col("problem").isNotNull())
            for feed in read_delivery(spark, delivery)
        )
    )
    records = Frames(
        *run_concurrently(
            spark, [partial(materialize, feed, "records", scratch) for feed in feeds]
        )
    )
    if any(get_count() for get_count in error_counters):
        require_no_violations(map(file_faults, records, TABLES))
    return records


def _stage_clean_rows(
    warehouse: Warehouse, records: Frames
) -> tuple[list[StagedData], list[int]]:
    """Deduplicate customers, drop orphans and stage each table. Return the staged data and row counts."""
    customers = keep_first(
        records.customers.select(POSITION, *CUSTOMERS.columns), ["email"]
    )
    staged, counts = [], []
    for table, df in zip(TABLES, records._replace(customers=customers)):
        if table.parent:
            df = drop_orphans(
                df,
                staged[-1].rows.select(*table.parent.key).distinct(),
                table.parent.key,
            )
        df, get_count = observe_count(df.select(*table.columns))
        staged.append(warehouse.stage(table, df, "delivery"))
        counts.append(get_count())
    return staged, counts
