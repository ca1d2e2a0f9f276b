"""Streaming jobs that incrementally maintain the analytical views.

A batch never recomputes a total from history. It adds new records and, when it updates an
order, retracts the previous version's contribution.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, lit, stack, struct
from pyspark.sql.types import StructType

from orderloom.analytics.sales import TOP_N, sku_sales
from orderloom.functions.money import average_sql
from orderloom.functions.times import utc_day
from orderloom.operators.dedup import keep_last
from orderloom.operators.frames import create_local_dataframe, sum_by
from orderloom.plans import cleaning
from orderloom.plans.saved_metrics import SAVED_DAILY_METRICS
from orderloom.schema import (
    COUNT,
    DAY,
    ID,
    LINE_SUM,
    MONEY,
    ORDER_ITEMS,
    ORDER_SUM,
    ORDERS,
    POSITION,
    TEXT,
    struct_of,
)
from orderloom.streaming.job import StreamJob
from orderloom.streaming.tables import (
    BEFORE_FIRST_BATCH,
    RowFilter,
    StreamTable,
    build_batch_key_filter,
)

# What an order contributes to the totals.
CONTRIBUTION_SCHEMA = struct_of(customer_id=ID, date=DAY, total_amount=MONEY)


class OrderLedger:
    """Track each order's contribution so that batches of records can be converted to aggregate deltas.

    ``history`` holds previously loaded orders, each of which counts until a streamed record replaces it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame | None = None
    ):
        schema = struct_of(
            order_id=ID,
            src_pos=ID,
            counted=CONTRIBUTION_SCHEMA,
            withdrawn=CONTRIBUTION_SCHEMA,
        )
        self.versions = StreamTable(
            spark, folder, schema, partial(keep_last, keys=ORDERS.key)
        )
        self.history = history

    def post(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch of raw orders and return signed ``orders`` and ``amount`` deltas with customer and date."""
        contribution = struct(
            "customer_id", utc_day("order_ts").alias("date"), "total_amount"
        )
        latest = keep_last(
            cleaning.usable_orders(batch).drop("status", "currency"), ORDERS.key
        )
        key_filter = build_batch_key_filter(batch, "order_id")
        existing = self.versions.read(before=batch_id, only=key_filter)
        existing = existing.select(
            "order_id",
            col(POSITION).alias("known_pos"),
            col("counted").alias("withdrawn"),
        )
        updates = (
            latest.select("order_id", POSITION, contribution.alias("counted"))
            .join(existing, "order_id", "left")
            .filter(col("known_pos").isNull() | (col(POSITION) > col("known_pos")))
        )
        if self.history is not None:
            loaded = key_filter(self.history).select(
                "order_id", contribution.alias("loaded")
            )
            updates = updates.join(loaded, "order_id", "left").withColumn(
                "withdrawn", coalesce("withdrawn", "loaded")
            )

        written = self.versions.add(batch_id, updates)
        entries = written.select(
            stack(lit(2), lit(1), "counted", lit(-1), "withdrawn").alias(
                "orders", "entry"
            )
        )
        return entries.filter(col("entry").isNotNull()).select(
            "entry.customer_id",
            "entry.date",
            "orders",
            (col("orders") * col("entry.total_amount")).alias("amount"),
        )


class Leaderboard:
    """The top ``n`` rows by ``measure``, with ties broken by ascending ``key``, published after each batch.

    Usually only the previous top rows and the keys that a batch changed are ranked. All other keys
    were below the cutoff, so they need to be ranked only if the cutoff drops.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        measure: str,
        n: int,
    ):
        self.table = StreamTable(spark, folder, schema)
        self.key, self.measure, self.n = key, measure, n

    def publish(
        self,
        batch_id: int,
        changes: DataFrame,
        read_totals: Callable[[RowFilter | None], DataFrame],
    ) -> None:
        """Publish the top ``n`` rows as of this batch.

        ``read_totals`` returns the current rows for the keys that a filter selects, or for all keys if given ``None``.
        """
        previous = self.table.read(before=batch_id)
        old_top, new_top = self._best(previous).collect(), []
        if len(old_top) == self.n:
            candidate_keys = changes.select(self.key).unionByName(
                previous.select(self.key)
            )
            new_top = self._best(
                read_totals(build_batch_key_filter(candidate_keys, self.key))
            ).collect()
        if len(new_top) < self.n or self._place(new_top[-1]) > self._place(old_top[-1]):
            new_top = self._best(read_totals(None)).collect()
        top_df = create_local_dataframe(
            self.table.spark, [row.asDict() for row in new_top], self.table.schema
        )
        self.table.replace(batch_id, self._best(top_df))

    def read(self) -> DataFrame:
        return self._best(self.table.read())

    def _best(self, df: DataFrame) -> DataFrame:
        return df.orderBy(desc(self.measure), self.key).limit(self.n)

    def _place(self, row: Row) -> tuple:
        return -row[self.measure], row[self.key]


class DailyMetrics(StreamJob):
    """Maintain order count, revenue and average order value per UTC day from a stream of raw orders."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = OrderLedger(spark, f"{folder}/ledger")
        self.daily = StreamTable(
            spark, f"{folder}/daily_metrics", SAVED_DAILY_METRICS.schema
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["date", "orders_count", "total_revenue"]
        changes = (
            self.ledger.post(batch, batch_id)
            .select("date", "orders", "amount")
            .toDF(*columns)
        )
        totals = sum_by(
            changes.unionByName(self.daily.read(before=batch_id).select(*columns)),
            ["date"],
        )
        average = expr(average_sql("total_revenue", "orders_count"))
        self.daily.replace(
            batch_id,
            totals.filter(col("orders_count") > 0).withColumn(
                "average_order_value", average
            ),
        )

    def result(self) -> DataFrame:
        return self.daily.read()


class TopCustomers(StreamJob):
    """Publish the top ``n`` of ``customers`` by lifetime spend, applying streamed raw orders on top of ``history``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        history: DataFrame,
        n: int = TOP_N,
    ):
        super().__init__(spark, folder)
        self.customers, self.history = customers, history
        self.ledger = OrderLedger(spark, f"{folder}/ledger", history)
        totals_schema = struct_of(customer_id=ID, orders=COUNT, amount=ORDER_SUM)
        self.spend = StreamTable(
            spark,
            f"{folder}/spend",
            totals_schema,
            partial(sum_by, keys=["customer_id"]),
        )
        ranking_schema = struct_of(
            customer_id=ID, email=TEXT, full_name=TEXT, lifetime_spend=ORDER_SUM
        )
        self.top = Leaderboard(
            spark,
            f"{folder}/top_customers",
            ranking_schema,
            "customer_id",
            "lifetime_spend",
            n,
        )

    def prepare(self) -> None:
        if not self.top.table.exists():
            loaded = self.history.select(
                "customer_id",
                lit(1).alias("orders"),
                col("total_amount").alias("amount"),
            )
            self._add_and_publish(loaded, BEFORE_FIRST_BATCH)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._add_and_publish(self.ledger.post(batch, batch_id).drop("date"), batch_id)

    def result(self) -> DataFrame:
        return self.top.read()

    def _add_and_publish(self, changes: DataFrame, batch_id: int) -> None:
        self.top.publish(
            batch_id,
            self.spend.add(batch_id, sum_by(changes, ["customer_id"])),
            self._standings,
        )

    def _standings(self, key_filter: RowFilter | None) -> DataFrame:
        totals = (
            self.spend.read(only=key_filter)
            .filter(col("orders") > 0)
            .withColumnRenamed("amount", "lifetime_spend")
        )
        return totals.join(self.customers, "customer_id")


class TopSkus(StreamJob):
    """Publish the top ``n`` SKUs by revenue from a stream of raw order items, counting duplicates once.

    A duplicate can arrive arbitrarily late, so the deduplication state must include every item. That
    state is stored in a table: ``dropDuplicates`` would keep the whole feed on the executors' local
    disks, and would shuffle every copy of an item to one task.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int = TOP_N):
        super().__init__(spark, folder)
        item_schema = StructType(
            [ORDER_ITEMS.schema[name] for name in ORDER_ITEMS.required]
        )
        self.counted = StreamTable(spark, f"{folder}/counted_lines", item_schema)
        totals_schema = struct_of(sku=TEXT, total_revenue=LINE_SUM, units_sold=COUNT)
        self.sales = StreamTable(
            spark, f"{folder}/sku_sales", totals_schema, partial(sum_by, keys=["sku"])
        )
        self.top = Leaderboard(
            spark, f"{folder}/top_skus", totals_schema, "sku", "total_revenue", n
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        items = (
            cleaning.usable_order_items(batch).select(*ORDER_ITEMS.required).distinct()
        )
        existing = self.counted.read(
            before=batch_id, only=build_batch_key_filter(batch, "order_id")
        )
        new_items = self.counted.add(
            batch_id, items.join(existing, items.columns, "left_anti")
        )
        changes = self.sales.add(batch_id, sku_sales(new_items))
        self.top.publish(
            batch_id, changes, lambda key_filter: self.sales.read(only=key_filter)
        )

    def result(self) -> DataFrame:
        return self.top.read()
