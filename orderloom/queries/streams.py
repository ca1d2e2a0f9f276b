"""Replay full feeds through the streaming jobs in batches, stopping and restarting between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import run_concurrently
from orderloom.sources.dataset import Dataset
from orderloom.sources.scratch import scratch_folder
from orderloom.streaming.alerts import QualityAlerts
from orderloom.streaming.ingest import (
    CustomerDedup,
    ItemRelease,
    OrderFileIngest,
    OrderUpsert,
)
from orderloom.streaming.load import ReferenceLoad
from orderloom.streaming.metrics import DailyMetrics, TopCustomers, TopSkus
from orderloom.streaming.replay import build_text_backlog, backlog_of_records, replay


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files as they arrive, normalising each valid record and appending it exactly once."""
    lines = Dataset(spark, data_dir).order_jsonl_lines
    return replay(OrderFileIngest(spark, _job_folder(spark)), build_text_backlog(lines))


def stream_customer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally deduplicate the customer stream, keeping the first record per email."""
    customers = Dataset(spark, data_dir).raw_customers
    return replay(
        CustomerDedup(spark, _job_folder(spark)), backlog_of_records(customers)
    )


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch, keeping the latest version of each order."""
    return replay(
        OrderUpsert(spark, _job_folder(spark)),
        backlog_of_records(Dataset(spark, data_dir).raw_orders),
    )


def stream_release_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit order items once their parent order is available, regardless of which arrives first."""
    dataset = Dataset(spark, data_dir)
    backlogs = map(backlog_of_records, (dataset.raw_orders, dataset.raw_order_items))
    return replay(ItemRelease(spark, _job_folder(spark)), *backlogs)


def stream_load_with_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three feeds, buffering child rows until their parents arrive, and return the loaded rows."""
    backlogs = run_concurrently(
        spark,
        [partial(backlog_of_records, feed) for feed in Dataset(spark, data_dir).raw],
    )
    loaded_df = replay(ReferenceLoad(spark, _job_folder(spark)), *backlogs)
    value_columns = (
        "email",
        "order_ts",
        "status",
        "total_amount",
        "sku",
        "quantity",
        "unit_price",
        "category",
    )
    return loaded_df.select(
        "table_name", "customer_id", "order_id", "line_no", *value_columns
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily metrics from new, late-arriving and corrected orders."""
    return replay(
        DailyMetrics(spark, _job_folder(spark)),
        backlog_of_records(Dataset(spark, data_dir).raw_orders),
    )


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten stored customers by spend, applying streamed orders as upserts over the stored ones."""
    dataset = Dataset(spark, data_dir)
    job = TopCustomers(
        spark, _job_folder(spark), dataset.stored_customers, dataset.stored_orders
    )
    return replay(job, backlog_of_records(dataset.raw_orders))


def stream_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten SKUs by revenue in the order item stream, deduplicating redelivered items."""
    return replay(
        TopSkus(spark, _job_folder(spark)),
        backlog_of_records(Dataset(spark, data_dir).raw_order_items),
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid order records per day and flag days where they exceed 20% of records."""
    dataset = Dataset(spark, data_dir)
    known_ids = dataset.raw_customers.select("customer_id").unionByName(
        dataset.stored_customers.select("customer_id")
    )
    return replay(
        QualityAlerts(spark, _job_folder(spark), known_ids),
        backlog_of_records(dataset.raw_orders),
    )


def _job_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream").path
