"""Predictions from models trained on the stored tables.

Forecasting models predict a ``period`` using only earlier data. If the tables already cover that
period, as they do for the default, the output includes the actual outcome alongside each prediction.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import categories, customers, demand, reversals, suggestions
from orderloom.models.period import Period
from orderloom.sources.dataset import Dataset

SECOND_HALF_OF_2023 = Period(date(2023, 7, 1), months=6)


def sku_demand_forecast(
    spark: SparkSession, data_dir: str, period: Period = SECOND_HALF_OF_2023
) -> DataFrame:
    """Forecast unit sales in the period for each recently sold SKU."""
    dataset = Dataset(spark, data_dir)
    return demand.sku_demand_forecast(
        dataset.stored_orders, dataset.stored_order_items, period
    )


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, period: Period = SECOND_HALF_OF_2023
) -> DataFrame:
    """Forecast daily order counts as a baseline for distinguishing low demand from ingestion failures."""
    return demand.daily_orders_forecast(Dataset(spark, data_dir).stored_orders, period)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, period: Period = SECOND_HALF_OF_2023
) -> DataFrame:
    """Score each recent customer's likelihood of ordering again in the period."""
    dataset = Dataset(spark, data_dir)
    return customers.repeat_purchase_scores(
        dataset.stored_customers, dataset.stored_orders, period
    )


def order_reversal_risk(
    spark: SparkSession, data_dir: str, period: Period = SECOND_HALF_OF_2023
) -> DataFrame:
    """Score the cancellation or refund risk of each order placed on or after the start of the period."""
    return reversals.order_reversal_risk(Dataset(spark, data_dir).stored_orders, period)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    dataset = Dataset(spark, data_dir)
    return customers.customer_segments(dataset.stored_customers, dataset.stored_orders)


def sku_recommendations(
    spark: SparkSession, data_dir: str, period: Period = SECOND_HALF_OF_2023
) -> DataFrame:
    """Recommend ten SKUs to each customer, excluding those they have already purchased."""
    return suggestions.sku_recommendations(Dataset(spark, data_dir).stored, period)


def sku_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each SKU's category from its code, price and co-purchased SKUs."""
    return categories.sku_category_prediction(
        Dataset(spark, data_dir).stored_order_items
    )
