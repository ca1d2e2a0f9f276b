"""Materialize the daily metrics table and keep it in sync as changes are published."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_date

from orderloom.analytics.sales import daily_totals
from orderloom.functions.times import MICROS_PER_DAY, utc_day
from orderloom.operators.joins import drop_orphans, in_range_of, find_orphans
from orderloom.schema import COUNT, DAY, MONEY, ORDER_SUM, ORDERS, Table, struct_of
from orderloom.sources.warehouse import StagedData, Warehouse

SAVED_DAILY_METRICS = Table(
    "daily_metrics",
    struct_of(
        date=DAY, orders_count=COUNT, total_revenue=ORDER_SUM, average_order_value=MONEY
    ),
    key=("date",),
)


def save_daily_metrics(warehouse: Warehouse) -> None:
    """Build the ``daily_metrics`` table from all loaded orders. Later commits keep it in sync; a reset drops it."""
    warehouse.replace(SAVED_DAILY_METRICS, daily_totals(warehouse.read(ORDERS.name)))


def commit(
    warehouse: Warehouse,
    staged: Sequence[StagedData],
    order_times: DataFrame | None = None,
) -> None:
    """Publish staged tables atomically, updating the saved daily metrics, if present, when orders change.

    If given, ``order_times`` holds the ``order_ts`` of every added or removed order; only those days are recomputed.
    """
    orders = next((batch.rows for batch in staged if batch.table is ORDERS), None)
    if orders is not None and warehouse.exists(SAVED_DAILY_METRICS.name):
        metrics = (
            daily_totals(orders)
            if order_times is None
            else _recompute(warehouse, order_times, orders.where)
        )
        staged = [warehouse.stage(SAVED_DAILY_METRICS, metrics), *staged]
    warehouse.publish(*staged)


def refresh_daily_metrics(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Incrementally update the saved daily metrics for cleaned orders that are about to be upserted.

    Only the old and new dates of those orders are recomputed; days left with no orders are removed.
    ``incoming`` is read several times, so materialize it. Returns the table with a ``changed`` flag.
    """
    input_columns = ["order_id", "order_ts", "total_amount"]
    existing, incoming = warehouse.read(ORDERS.name).select(
        *input_columns
    ), incoming.select(*input_columns)
    replaced = drop_orphans(
        existing.filter(in_range_of(incoming, "order_id")), incoming, "order_id"
    )

    def get_merged_orders(date_filter: Column) -> DataFrame:
        return find_orphans(
            existing.filter(date_filter), incoming, "order_id"
        ).unionByName(incoming)

    metrics = _recompute(warehouse, replaced.unionByName(incoming), get_merged_orders)
    return warehouse.replace(SAVED_DAILY_METRICS, metrics).rows


def _recompute(
    warehouse: Warehouse,
    order_times: DataFrame,
    filter_orders: Callable[[Column], DataFrame],
) -> DataFrame:
    """Return the saved metrics with the days in ``order_times`` recomputed and a ``changed`` flag per day."""
    # Safe to collect: at most one value per calendar day, regardless of order volume.
    affected_days = order_times.agg(
        collect_set(unix_date(utc_day("order_ts")))
    ).first()[0]

    def is_affected(day: Column) -> Column:
        return unix_date(day).isin(affected_days)

    min_ts_filter = col("order_ts") >= timestamp_micros(
        lit(min(affected_days, default=0) * MICROS_PER_DAY)
    )
    recomputed = daily_totals(
        filter_orders(min_ts_filter & is_affected(utc_day("order_ts")))
    )
    existing = warehouse.read(SAVED_DAILY_METRICS.name).withColumn(
        "changed", lit(False)
    )
    compared = recomputed.join(existing, SAVED_DAILY_METRICS.columns, "left").fillna(
        {"changed": True}
    )
    return existing.filter(~is_affected(col("date"))).unionByName(compared)
