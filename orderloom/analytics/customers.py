"""Customer spend concentration and signup cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, year

from orderloom.analytics.sales import lifetime_spend
from orderloom.functions.money import null_to_zero, safe_divide
from orderloom.functions.times import utc_month
from orderloom.operators.joins import lookup
from orderloom.operators.running import sum_before, with_row_number
from orderloom.schema import ORDER_SUM
from orderloom.sources.scratch import materialize


def spend_concentration(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank customers with orders by lifetime spend, adding cumulative spend and its share of the total."""
    customer_spend = materialize(
        lifetime_spend(customers, orders).select("customer_id", "lifetime_spend"),
        "spend",
    )
    spend = col("lifetime_spend")
    ranked = with_row_number(
        customer_spend,
        [],
        [-spend, "customer_id"],
        "spend_rank",
        spend_above=sum_before(spend),
    )
    cumulative_spend = (null_to_zero("spend_above") + spend).cast(ORDER_SUM)
    return ranked.select(
        "customer_id",
        "lifetime_spend",
        "spend_rank",
        cumulative_spend.alias("cumulative_spend"),
        safe_divide(cumulative_spend, customer_spend.agg(F.sum(spend)).scalar()).alias(
            "cumulative_share"
        ),
    )


def signup_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return buyer count, revenue and retention by signup month and months since signup."""
    cohort_members = customers.filter(col("signup_date").isNotNull())
    cohort_members = cohort_members.select(
        "customer_id", trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )

    # Pre-aggregate by customer and month to avoid a distinct count of buyers and skewed join keys.
    month = utc_month("order_ts").alias("month")
    monthly_spend = orders.groupBy("customer_id", month).agg(
        F.sum("total_amount").alias("spend")
    )
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    cohort_metrics = (
        lookup(monthly_spend, cohort_members, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("buyers"),
            F.sum("spend").cast(ORDER_SUM).alias("total_revenue"),
        )
    )
    return cohort_metrics.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "buyers",
        "total_revenue",
        safe_divide("buyers", "cohort_size").alias("retention"),
    )
