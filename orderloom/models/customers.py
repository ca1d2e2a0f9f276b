"""Repeat purchase prediction and customer segmentation."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from orderloom.functions.times import utc_day
from orderloom.models.calendar import DailyCounts
from orderloom.models.period import Period
from orderloom.models.regression import fit_probability
from orderloom.sources.scratch import materialize

# Training cutoff dates, expressed as cumulative fractions of historical orders.
TRAINING_CUTOFF_FRACTIONS = (0.4, 0.6, 0.8)
# Each half-life produces one exponentially decayed order rate feature per customer.
HALF_LIVES_DAYS = (30, 120, 480)


def repeat_purchase_scores(
    customers: DataFrame, orders: DataFrame, period: Period
) -> DataFrame:
    """Predict the probability that each customer who ordered in the previous period orders again in ``period``.

    The model is trained at cutoff dates within the available history, adjusting for the length of each
    label window. ``ordered_again`` holds the actual outcome alongside the predicted ``score``.
    """
    days = period.day_numbers()
    history = DailyCounts.of(orders, utc_day("order_ts")).before(days[0])
    cdf = np.cumsum(history.counts) / history.counts.sum()
    cutoffs = {
        int(day)
        for fraction in TRAINING_CUTOFF_FRACTIONS
        for day in history.days[cdf >= fraction][:1]
    }
    features_df = _build_order_rate_features(
        orders, history, [*cutoffs, int(days[0])], period
    )
    features_df = materialize(
        features_df.join(customers.select("customer_id"), "customer_id"), "habits"
    )

    rates = [col(f"pace_{half_life}") for half_life in HALF_LIVES_DAYS]
    # The last feature is the expected number of orders since the customer's last order, at their own rate.
    features = [
        *(log1p(rate * len(days)) for rate in rates),
        log1p(rates[-1] * col("idle_days")),
    ]
    is_training = col("cut") < int(days[0])
    score = fit_probability(
        features_df.filter(is_training),
        col("ordered_again"),
        features,
        col("horizon") / len(days),
    )
    scored = features_df.filter(~is_training).withColumn("score", F.round(score, 6))
    return scored.select("customer_id", "past_orders", "ordered_again", "score")


def _build_order_rate_features(
    orders: DataFrame, history: DailyCounts, cutoffs: Iterable[int], period: Period
) -> DataFrame:
    """Compute prior orders per observed day and the repeat order label for each cutoff and recent customer."""
    forecast_days = period.day_numbers()
    lookback_days = len(period.previous.day_numbers())

    def build_cutoff_sql(cutoff: int) -> str:
        ages = cutoff - history.before(cutoff).days
        weighted_days = (
            f"{(0.5 ** (ages / half_life)).sum()}D AS days_{half_life}"
            for half_life in HALF_LIVES_DAYS
        )
        horizon = (
            min(forecast_days[0] - cutoff, len(forecast_days))
            if cutoff < forecast_days[0]
            else len(forecast_days)
        )
        return (
            f"struct({cutoff} AS cut, {horizon} AS horizon, {', '.join(weighted_days)})"
        )

    age = col("cut") - unix_date(utc_day("order_ts"))
    rates = (
        F.sum(
            when(age > 0, try_divide(F.pow(0.5, age / half_life), f"days_{half_life}"))
        ).alias(f"pace_{half_life}")
        for half_life in HALF_LIVES_DAYS
    )
    return (
        orders.select(
            "customer_id",
            "order_ts",
            inline(array(*map(expr, map(build_cutoff_sql, cutoffs)))),
        )
        .groupBy("customer_id", "cut", "horizon")
        .agg(
            count_if(age.between(1, lookback_days)).alias("past_orders"),
            F.min(when(age > 0, age)).alias("idle_days"),
            F.max(age.between(1 - col("horizon"), 0)).alias("ordered_again"),
            *rates,
        )
        .filter(col("past_orders") > 0)
    )


def customer_segments(
    customers: DataFrame, orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return recency, frequency and spend (RFM) and a k-means ``segment`` for each customer with orders.

    Frequency and spend are log-transformed, and all three features are standardised before clustering.
    """
    customer_stats = orders.groupBy("customer_id").agg(
        utc_day(F.max("order_ts")).alias("last_day"),
        count("*").alias("orders_count"),
        F.sum("total_amount").alias("lifetime_spend"),
    )
    recency = datediff(orders.agg(utc_day(F.max("order_ts"))).scalar(), "last_day")
    matched = customer_stats.join(customers.select("customer_id"), "customer_id")
    profiles = matched.select(
        "customer_id", recency.alias("recency_days"), "orders_count", "lifetime_spend"
    )
    profiles = materialize(profiles, "profiles")

    features = [
        col("recency_days"),
        log1p("orders_count"),
        log1p(greatest("lifetime_spend", lit(0))),
    ]
    stats = profiles.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    scaled = {
        f"axis{index}": (feature - mean) / stddev
        for index, (feature, (mean, stddev, has_variance)) in enumerate(
            zip(features, stats)
        )
        if has_variance
    }
    if not scaled:
        return profiles.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        profiles.withColumns(scaled)
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).select(*profiles.columns, "segment")
