"""Predict the probability that an order is cancelled or refunded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from orderloom.functions.money import null_to_zero
from orderloom.functions.times import utc_day, utc_hour
from orderloom.models.period import Period
from orderloom.models.regression import fit_probability
from orderloom.operators.joins import lookup
from orderloom.quality.orders import PURCHASE_MATCH_COLUMNS
from orderloom.schema import KNOWN_STATUSES, REVERSED_STATUSES
from orderloom.sources.scratch import materialize

# Prior strength: the order count at which a customer's reversal rate has the same weight as the global rate.
PRIOR_ORDERS = 10
# The customer order count at which a repeated amount is equally likely to be coincidence or signal.
COINCIDENCE_ORDERS = 100
HOURS_PER_BAND = 3


def order_reversal_risk(orders: DataFrame, period: Period) -> DataFrame:
    """Return the reversal probability ``score`` for each order placed on or after the start of the period.

    Training uses only statuses of orders before the period. The features are the amount, the time of
    day, the customer's reversal rate, and whether the order duplicates an earlier purchase (e.g. a refund
    booked under a new id). ``reversed`` holds the actual outcome, or null if the status is unknown.
    """
    status, label = col("status"), col("label")
    outcome = when(status.isin(*KNOWN_STATUSES), status.isin(*REVERSED_STATUSES))
    is_historical = period.starts_after(utc_day("order_ts"))
    labelled = orders.withColumns(
        {
            "reversed": outcome,
            "label": when(is_historical, outcome).cast("int"),
            "purchase": xxhash64(*PURCHASE_MATCH_COLUMNS),
        }
    )
    customer_stats = labelled.groupBy("customer_id").agg(
        count(label).alias("judged"), null_to_zero(F.sum(label)).alias("reversals")
    )
    purchase_stats = labelled.groupBy("purchase").agg(
        F.min("order_ts").alias("first_ts"), count("*").alias("times")
    )
    with_repeats = lookup(
        labelled, purchase_stats.filter(col("times") > 1), "purchase", "left"
    )
    features_df = lookup(with_repeats, customer_stats, "customer_id").select(
        "order_id",
        "order_ts",
        "total_amount",
        "reversed",
        "label",
        coalesce(col("first_ts") < col("order_ts"), lit(False)).alias("is_repeat"),
        # Exclude the order's own outcome from the customer's history to prevent target leakage.
        (col("judged") - label.isNotNull().cast("int")).alias("other_orders"),
        (col("reversals") - null_to_zero(label)).alias("other_reversals"),
    )
    features_df = materialize(features_df, "evidence")

    base_rate = features_df.agg(
        (null_to_zero(F.sum(label)) + 1) / (count(label) + 2)
    ).first()[0]
    customer_rate = (col("other_reversals") + PRIOR_ORDERS * base_rate) / (
        col("other_orders") + PRIOR_ORDERS
    )
    hour_band = floor(utc_hour("order_ts") / HOURS_PER_BAND)
    features = [
        log1p(greatest("total_amount", lit(0))),
        log(customer_rate / base_rate),
        col("is_repeat").cast("int")
        * COINCIDENCE_ORDERS
        / (col("other_orders") + COINCIDENCE_ORDERS),
        *(hour_band == index for index in range(1, 24 // HOURS_PER_BAND)),
    ]
    score = fit_probability(features_df.filter(label.isNotNull()), label, features)
    return features_df.filter(~is_historical).select(
        "order_id", "reversed", F.round(score, 6).alias("score")
    )
