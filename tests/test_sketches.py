"""Check that sketch estimates stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    rand,
    timestamp_seconds,
    when,
    xxhash64,
)

from orderloom.analytics.sketches import (
    active_customers,
    frequent_values,
    order_value_quantiles,
)
from orderloom.functions.text import MISSING_MARKERS
from orderloom.queries import feed_quality, sales
from orderloom.sources.dataset import Dataset
from tests.support import collect_tuples, values

DATA_DIR_FIXTURES = ["odd_dir", "medium_dir", "empty_dir"]


def check_active_customers(estimates, orders):
    customers_by_day = defaultdict(list)
    for order_ts, customer_id in collect_tuples(
        orders.select("order_ts", "customer_id")
    ):
        customers_by_day[order_ts.date()].append(customer_id)
    rows = collect_tuples(estimates)
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(ids)) for day, ids in customers_by_day.items()
    )
    for day, _, *approx_counts in rows:
        for estimate, window_days in zip(approx_counts, (1, 30)):
            exact = len(
                {
                    c
                    for order_day, ids in customers_by_day.items()
                    if 0 <= (day - order_day).days < window_days
                    for c in ids
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def check_quantiles(estimates, orders):
    groups = defaultdict(list)
    for order_ts, currency, amount in collect_tuples(
        orders.select("order_ts", "currency", "total_amount")
    ):
        groups[order_ts.date().replace(day=1), currency].append(amount)
    rows = collect_tuples(estimates)
    assert len(rows) == len(groups)
    for month, currency, count, *quantiles in rows:
        amounts = groups[month, currency]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for estimate, q in zip(quantiles, (0.5, 0.9, 0.99)):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts) <= (q + 0.005) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts) >= (q - 0.005) * count - 1
            )


def check_frequent_skus(estimates, skus):
    exact_counts = {
        sku: n
        for sku, n in collect_tuples(skus.groupBy("sku").count())
        if sku not in (None, *MISSING_MARKERS)
    }
    total = sum(exact_counts.values())
    approx_counts = dict(collect_tuples(estimates))
    assert {sku for sku, n in exact_counts.items() if n >= 0.002 * total} <= set(
        approx_counts
    )
    for sku, estimate in approx_counts.items():
        assert exact_counts[sku] >= 0.001 * total >= abs(estimate - exact_counts[sku])


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_estimates_are_within_error_bounds(spark, request, folder):
    dataset = Dataset(spark, request.getfixturevalue(folder))
    check_active_customers(
        sales.approx_active_customers(spark, dataset.folder), dataset.stored_orders
    )
    check_quantiles(
        sales.approx_order_value_quantiles(spark, dataset.folder), dataset.stored_orders
    )
    check_frequent_skus(
        feed_quality.approx_frequent_skus(spark, dataset.folder),
        dataset.raw_order_items,
    )


def test_estimates_are_within_error_bounds_when_input_exceeds_sketch_capacity(spark):
    orders = spark.range(60_000).select(
        timestamp_seconds(col("id") * 5).alias("order_ts"),
        pmod(xxhash64("id"), lit(50_000)).alias("customer_id"),
        (F.hash("id") / 100).cast("decimal(12,2)").alias("total_amount"),
        lit("EUR").alias("currency"),
    )
    check_active_customers(active_customers(orders), orders)
    check_quantiles(order_value_quantiles(orders), orders)

    frequent_sku = floor(F.pow(rand(1), 3) * 300)
    sku = when(rand(2) < 0.4, frequent_sku).otherwise(-col("id"))
    skus = spark.range(400_000).select(sku.cast("string").alias("sku"))
    estimates = frequent_values(skus, "sku", 0.002)
    check_frequent_skus(estimates, skus)
    assert len(values(estimates, "sku")) > 20
