"""Reporting views over the stored tables and the reports generated from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.analytics import sales, trends
from orderloom.operators.frames import row_counts, union_all
from orderloom.plans import catalog
from orderloom.queries.warehouses import reporting_warehouse
from orderloom.reporting import figures
from orderloom.reporting.document import write_document
from orderloom.reporting.narrative import write_report
from orderloom.sources.dataset import Dataset


def create_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven views and return their row counts, querying each by name through Spark SQL."""
    warehouse = reporting_warehouse(Dataset(spark, data_dir))
    views = {
        view.name: spark.sql(f"SELECT * FROM {warehouse.qualified(view.name)}")
        for view in catalog.VIEWS
    }
    return row_counts(views).toDF("view_name", "row_count")


def report_data_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows of the seven views to one Markdown document and return its lines."""
    return write_document(reporting_warehouse(Dataset(spark, data_dir)))


def report_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business summary report from the seven views and return its lines."""
    return write_report(reporting_warehouse(Dataset(spark, data_dir)))


def report_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, number of days with orders, order count and total revenue."""
    return figures.headline(sales.daily_totals(Dataset(spark, data_dir).stored_orders))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings in each data quality view."""
    stored_tables = Dataset(spark, data_dir).stored
    return figures.quality_summary(
        {view.name: view.over(stored_tables) for view in catalog.QUALITY_VIEWS}
    )


def top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two customers' share of spend and the top SKU's share of order item revenue."""
    dataset = Dataset(spark, data_dir)
    customer_spend = sales.lifetime_spend(
        dataset.stored_customers, dataset.stored_orders
    )
    shares = {
        "customers": figures.top_share(customer_spend, "lifetime_spend", 2),
        "skus": figures.top_share(
            sales.sku_sales(dataset.stored_order_items), "total_revenue", 1
        ),
    }
    return union_all(
        df.select(lit(dimension).alias("dimension"), "*")
        for dimension, df in shares.items()
    )


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with no orders or zero revenue."""
    return trends.daily_anomalies(
        sales.daily_totals(Dataset(spark, data_dir).stored_orders)
    )


def zero_revenue_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs with zero revenue and the number of invalid order items for each."""
    return figures.zero_revenue_skus(Dataset(spark, data_dir).stored_order_items)


def customers_missing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose email is null."""
    return figures.customers_missing_email(Dataset(spark, data_dir).stored_customers)
