"""Report the data that loading an extract would drop, without writing to any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from orderloom.functions.money import null_to_zero
from orderloom.functions.text import clean_email
from orderloom.operators.dedup import keep_first, keep_last
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup, find_orphans
from orderloom.plans import cleaning
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, POSITION, Frames, Table
from orderloom.sources.scratch import materialize


def load_reconciliation(raw: Frames) -> DataFrame:
    """Break down each table's raw row count into loaded, orphaned and otherwise dropped rows."""
    customers = materialize(cleaning.clean_customer_ids(raw.customers), "customer-ids")
    orders = materialize(cleaning.clean_order_ids(raw.orders, customers), "order-ids")
    return union_all(
        [
            _reconcile_row_counts(CUSTOMERS, raw.customers, customers),
            _reconcile_row_counts(ORDERS, raw.orders, orders, customers),
            _reconcile_row_counts(
                ORDER_ITEMS,
                raw.order_items,
                cleaning.clean_order_items(raw.order_items, orders),
                orders,
            ),
        ]
    )


def _reconcile_row_counts(
    table: Table, raw: DataFrame, loaded: DataFrame, parents: DataFrame | None = None
) -> DataFrame:
    rows_by_metric = {"rows_read": raw, "rows_loaded": loaded}
    if parents is not None:
        rows_by_metric["rows_orphaned"] = find_orphans(raw, parents, table.parent.key)
    tagged = union_all(
        df.select(lit(name).alias("part")) for name, df in rows_by_metric.items()
    )
    counts = [
        count_if(col("part") == name).alias(name)
        for name in ("rows_read", "rows_loaded", "rows_orphaned")
    ]
    other_count = col("rows_read") - col("rows_loaded") - col("rows_orphaned")
    return tagged.agg(lit(table.name).alias("table_name"), *counts).withColumn(
        "rows_other", other_count
    )


def dropped_duplicate_customers(raw_customers: DataFrame) -> DataFrame:
    """Return each customer record dropped by email deduplication, paired with the retained record."""
    # Cleaned emails are never empty, so the empty string is a safe sentinel for null in the join key.
    dedup_key = coalesce(clean_email(col("email")), lit("")).alias("group")
    records = raw_customers.select(POSITION, "customer_id", dedup_key)
    retained = keep_first(records, ["group"]).toDF(
        "kept_src_pos", "kept_customer_id", "group"
    )
    has_email = col("group") != ""
    return (
        lookup(records, retained, "group")
        .filter(col(POSITION) != col("kept_src_pos"))
        .select(
            POSITION,
            "customer_id",
            when(has_email, col("group")).alias("email"),
            "kept_src_pos",
            "kept_customer_id",
            when(has_email, "same email").otherwise("no valid email").alias("reason"),
        )
    )


def dedup_lost_revenue(raw: Frames) -> DataFrame:
    """Aggregate the orders, revenue and order lines lost for each customer dropped by deduplication."""
    has_email = clean_email(col("email")).isNotNull()
    source_customers = raw.customers.groupBy("customer_id").agg(
        F.max(has_email).alias("had_valid_email")
    )
    dropped_customers = find_orphans(
        source_customers, cleaning.clean_customer_ids(raw.customers), "customer_id"
    )
    valid_orders = cleaning.usable_orders(raw.orders).select(
        POSITION, "order_id", "customer_id", "total_amount"
    )
    dropped_orders = lookup(
        keep_last(valid_orders, ORDERS.key), dropped_customers, "customer_id"
    )
    line_counts = raw.order_items.groupBy("order_id").agg(
        count_distinct("line_no").alias("lines")
    )
    return (
        dropped_orders.join(line_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders_lost"),
            F.sum("total_amount").alias("revenue_lost"),
            null_to_zero(F.sum("lines")).alias("lines_lost"),
            F.max("had_valid_email").alias("had_valid_email"),
        )
    )
