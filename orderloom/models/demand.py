"""Forecast daily orders and units per SKU using all history before the forecast period, and no later data."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    greatest,
    lit,
    sin,
    unix_date,
    when,
)

from orderloom.functions.times import utc_day
from orderloom.models.calendar import DAYS_PER_YEAR, DailyCounts
from orderloom.models.period import Period
from orderloom.operators.frames import create_local_dataframe
from orderloom.operators.joins import lookup
from orderloom.quality.products import most_common_category
from orderloom.schema import COUNT, DAY, NUMBER, struct_of
from orderloom.sources.scratch import materialize

DAILY_FORECAST_SCHEMA = struct_of(date=DAY, actual_orders=COUNT, expected_orders=NUMBER)

# Prior strength: the line count at which a category's or SKU's estimate has the same weight as the global one.
SEASON_PRIOR_LINES = 8
QUANTITY_PRIOR_LINES = 30


def daily_orders_forecast(orders: DataFrame, period: Period) -> DataFrame:
    """Return ``expected_orders`` for each day of the period, with ``actual_orders`` for comparison.

    Days with no orders are excluded from training: they are the ingestion failures the forecast should detect.
    """
    daily_counts = DailyCounts.of(orders, utc_day("order_ts"))
    actual = dict(zip(daily_counts.days.tolist(), daily_counts.counts.tolist()))
    days = period.day_numbers()
    expected = daily_counts.before(days[0]).forecast(days).round(4)
    rows = (
        (day, actual.get(day, 0), forecast)
        for day, forecast in zip(days.tolist(), expected)
    )
    return create_local_dataframe(
        orders.sparkSession,
        [dict(zip(DAILY_FORECAST_SCHEMA.names, row)) for row in rows],
        DAILY_FORECAST_SCHEMA,
    )


def sku_demand_forecast(
    orders: DataFrame,
    order_items: DataFrame,
    period: Period,
    half_life_days: float = 730,
) -> DataFrame:
    """Return ``past_units``, ``actual_units`` and ``predicted_units`` for each SKU sold in the previous period.

    Most SKUs have too few sales to fit their own trend or seasonality, so the forecast multiplies four
    estimates, each made at a grain with enough data: total expected order lines, the SKU's historical
    share of lines, its category's seasonal factor, and its units per line. Historical lines are weighted
    by exponential decay with a half-life of ``half_life_days``.
    """
    day, quantity = col("day"), col("quantity")
    order_dates = orders.select("order_id", utc_day("order_ts").alias("day"))
    sales = lookup(order_items.filter(quantity > 0), order_dates, "order_id").select(
        "sku", "category", "quantity", "day"
    )
    sales = materialize(sales, "sales")
    forecast_days = period.day_numbers()
    history = DailyCounts.of(sales, day).before(forecast_days[0])
    expected = history.forecast(forecast_days)

    weight = when(
        period.starts_after(day),
        F.pow(0.5, period.days_until_start(day) / half_life_days),
    ).otherwise(0)
    angle = math.tau * unix_date(day) / DAYS_PER_YEAR
    measures = {
        "lines": weight,
        "units": weight * quantity,
        "sines": weight * sin(angle),
        "cosines": weight * cos(angle),
        "past_units": when(period.previous.contains(day), quantity).otherwise(0),
        "actual_units": when(period.contains(day), quantity).otherwise(0),
    }
    sku_stats = materialize(
        sales.groupBy(
            "sku", when(period.starts_after(day), col("category")).alias("category")
        )
        .agg(
            count("*").alias("votes"),
            *(F.sum(value).alias(name) for name, value in measures.items()),
        )
        .groupBy("sku")
        .agg(
            array(most_common_category("votes")).alias("shelf"),
            *(F.sum(name).alias(name) for name in measures),
        ),
        "demand",
    )
    total_lines, total_units = (
        total or 1.0 for total in sku_stats.agg(F.sum("lines"), F.sum("units")).first()
    )
    weighted = DailyCounts(
        history.days,
        history.counts * 0.5 ** ((forecast_days[0] - history.days) / half_life_days),
    )
    seasonality = sku_stats.groupBy("shelf").agg(
        _season_factor(weighted, DailyCounts(forecast_days, expected)).alias("season")
    )
    units_per_line = (
        col("units") + QUANTITY_PRIOR_LINES * total_units / total_lines
    ) / (col("lines") + QUANTITY_PRIOR_LINES)
    predicted = (
        float(expected.sum())
        * col("lines")
        / total_lines
        * col("season")
        * units_per_line
    )
    return lookup(sku_stats.filter(col("past_units") > 0), seasonality, "shelf").select(
        "sku",
        "past_units",
        "actual_units",
        F.round(predicted, 4).alias("predicted_units"),
    )


def _season_factor(history: DailyCounts, forecast: DailyCounts) -> Column:
    """Return an aggregate over a category's SKUs: the ratio of its forecast to its historical share of lines.

    The share is regressed on the sine and cosine of the time of year, which requires only their sums over the
    category's lines. Principal components with less variance in the history are shrunk more strongly.
    """

    def encode_cyclically(daily: DailyCounts) -> tuple[np.ndarray, np.ndarray]:
        angles = math.tau * daily.days / DAYS_PER_YEAR
        return np.stack((np.sin(angles), np.cos(angles))), daily.counts / (
            daily.counts.sum() or 1
        )

    features, weights = encode_cyclically(history)
    mean = features @ weights
    variances, components = np.linalg.eigh(
        (features * weights) @ features.T - np.outer(mean, mean)
    )
    lines, factor = F.sum("lines"), lit(1.0)
    for variance, component in zip(variances.tolist(), components.T):
        sin_coef, cos_coef, history_mean, forecast_mean = map(
            float,
            (
                *component,
                component @ mean,
                component @ np.dot(*encode_cyclically(forecast)),
            ),
        )
        centred_sum = (
            sin_coef * F.sum("sines")
            + cos_coef * F.sum("cosines")
            - history_mean * lines
        )
        factor += (
            (forecast_mean - history_mean)
            * centred_sum
            / (variance * lines + SEASON_PRIOR_LINES)
        )
    return greatest(factor, lit(0.0))
