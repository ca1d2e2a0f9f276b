"""Streaming jobs that ingest feeds into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    lit,
    max_by,
    min_by,
    replace,
    split,
    url_decode,
)
from pyspark.sql.types import StructType

from orderloom.operators.dedup import keep_last
from orderloom.operators.joins import drop_orphans, in_range_of, find_orphans
from orderloom.plans import cleaning
from orderloom.schema import COUNT, ID, ORDER_ITEMS, ORDERS, POSITION, TEXT, struct_of
from orderloom.session import run_concurrently
from orderloom.sources.json_feed import parse_jsonl
from orderloom.streaming.job import StreamJob
from orderloom.streaming.tables import StreamTable, build_batch_key_filter


class OrderFileIngest(StreamJob):
    """Normalise valid orders from incoming JSON Lines files and append them exactly once.

    The stream must have ``delivery`` and ``line_text``; :func:`order_file_stream` creates one from a
    folder. Malformed and incomplete lines go to ``quarantine`` with a reason. Customers are not validated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.orders = StreamTable(
            spark,
            f"{folder}/orders",
            StructType([*struct_of(delivery=TEXT), *ORDERS.schema]),
        )
        quarantine_schema = struct_of(delivery=TEXT, line_text=TEXT, reason=TEXT)
        self.quarantine = StreamTable(spark, f"{folder}/quarantine", quarantine_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_jsonl(stream, ORDERS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.orders.add(batch_id, cleaning.usable_orders(batch_df))
            invalid_orders = cleaning.unusable_orders(batch_df)
            self.quarantine.add(
                batch_id,
                invalid_orders.withColumn("reason", coalesce("problem", "reason")),
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.orders.read()


def order_file_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files in ``<landing_path>/<delivery>/`` as input for :class:`OrderFileIngest`."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        landing_path, recursiveFileLookup=True
    )
    parent_folder = element_at(split("_metadata.file_path", "/"), -2)
    delivery = url_decode(replace(parent_folder, lit("+"), lit("%2B")))
    return lines.select(delivery.alias("delivery"), col("value").alias("line_text"))


class CustomerDedup(StreamJob):
    """Deduplicate raw customers by normalised email, keeping the first record and a record count per email.

    The first record is determined by lowest ``src_pos``, not arrival order, so this uses an aggregation
    instead of ``dropDuplicates``. Each batch writes only the emails that it updated.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = struct_of(
            src_pos=ID, email=TEXT, customer_id=ID, full_name=TEXT, rows_seen=COUNT
        )
        keep_latest_per_email = partial(keep_last, keys=["email"], order="rows_seen")
        self.customers = StreamTable(
            spark, f"{folder}/customers", schema, keep_latest_per_email
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        customers = cleaning.normalise_customers(
            cleaning.nullify_missing_markers(stream)
        )
        first_values = [
            min_by(name, POSITION).alias(name)
            for name in (POSITION, "customer_id", "full_name")
        ]
        return customers.groupBy("email").agg(
            *first_values, count("*").alias("rows_seen")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.customers.read()


class OrderUpsert(StreamJob):
    """Upsert raw orders, keeping the latest valid version of each and counting its ``versions``.

    Invalid records go to ``quarantine`` with a reason. Customers are not validated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        orders_schema = StructType(
            [*ORDERS.schema, *struct_of(src_pos=ID, versions=COUNT)]
        )
        quarantine_schema = StructType(
            [*struct_of(src_pos=ID), *ORDERS.feed_schema, *struct_of(reason=TEXT)]
        )
        self.orders = StreamTable(
            spark, f"{folder}/orders", orders_schema, self._latest_versions
        )
        self.quarantine = StreamTable(spark, f"{folder}/quarantine", quarantine_schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = self._latest_versions(
            cleaning.usable_orders(batch_df).withColumn("versions", lit(1))
        )
        write_tasks = [
            partial(self.orders.add, batch_id, updates_df),
            partial(self.quarantine.add, batch_id, cleaning.unusable_orders(batch_df)),
        ]
        run_concurrently(self.spark, write_tasks)

    def result(self) -> DataFrame:
        return self.orders.read().drop(POSITION)

    @staticmethod
    def _latest_versions(order_versions: DataFrame) -> DataFrame:
        value_columns = [
            name for name in (*ORDERS.columns, POSITION) if name not in ORDERS.key
        ]
        latest_values = [max_by(name, POSITION).alias(name) for name in value_columns]
        return order_versions.groupBy(*ORDERS.key).agg(
            *latest_values, F.sum("versions").alias("versions")
        )


class ItemRelease(StreamJob):
    """Buffer raw order items until any record of their order arrives, with no timeout.

    Start the job with the order stream and the item stream. A stream-stream join without a watermark
    would keep every item in state indefinitely and send all items of a hot order to one task. Instead,
    early items are appended to ``held``, which each batch joins against only its new order IDs.
    Released items are removed from that table during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.arrived = StreamTable(spark, f"{folder}/arrived", struct_of(order_id=ID))
        self.held = StreamTable(
            spark,
            f"{folder}/waiting",
            ORDER_ITEMS.feed_schema,
            still_needed=self._without_order,
        )
        self.released = StreamTable(
            spark, f"{folder}/released", ORDER_ITEMS.feed_schema
        )

    def transform(self, orders: DataFrame, order_items: DataFrame) -> DataFrame:
        items = order_items.withColumn("is_line", lit(True))
        return items.unionByName(
            orders.select("order_id", lit(False).alias("is_line")),
            allowMissingColumns=True,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.filter(col("order_id").isNotNull())
        batch_order_ids = batch_df.filter(~col("is_line")).select("order_id").distinct()
        items = batch_df.filter("is_line").select(*ORDER_ITEMS.columns)
        seen_order_ids = self.arrived.read(
            before=batch_id, only=build_batch_key_filter(batch_df, "order_id")
        )
        new_order_ids = self.arrived.add(
            batch_id, find_orphans(batch_order_ids, seen_order_ids, "order_id")
        )
        unmatched_items = self.held.add(
            batch_id,
            find_orphans(items, seen_order_ids.union(new_order_ids), "order_id"),
        )
        matched_items = find_orphans(
            items, unmatched_items.select("order_id").distinct(), "order_id"
        )
        released_items = drop_orphans(
            self.held.read(before=batch_id).filter(
                in_range_of(new_order_ids, "order_id")
            ),
            new_order_ids,
            "order_id",
        )
        self.released.add(batch_id, matched_items.unionByName(released_items))

    def result(self) -> DataFrame:
        return self.released.read()

    def waiting(self) -> DataFrame:
        """Return the buffered items whose order has not arrived yet."""
        return self._without_order(self.held.read())

    def _without_order(self, items: DataFrame) -> DataFrame:
        return find_orphans(
            items,
            self.arrived.read(only=build_batch_key_filter(items, "order_id")),
            "order_id",
        )
