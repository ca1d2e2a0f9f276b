"""Data quality checks for the SKUs, categories and prices of loaded order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, trim, upper, when

from orderloom.functions.money import null_to_zero
from orderloom.operators.asof import asof_match
from orderloom.operators.joins import lookup
from orderloom.operators.running import sum_before, with_running_aggregates
from orderloom.sources.scratch import materialize


def most_common_category(count_column: str) -> Column:
    """Aggregate per-category counts to the most frequent non-null category, breaking ties by lowest value."""
    category = col("category")
    return min_by(
        category, when(category.isNotNull(), struct(-col(count_column), category))
    )


def main_categories(order_items: DataFrame) -> DataFrame:
    """Return the most frequent non-null ``category`` for each ``sku``, or null if it has none."""
    category_counts = order_items.groupBy("sku", "category").count()
    return category_counts.groupBy("sku").agg(
        most_common_category("count").alias("category")
    )


def sku_catalog_conflicts(order_items: DataFrame) -> DataFrame:
    """Find SKUs, grouped by trimmed uppercase value, with multiple spellings or without exactly one category."""
    line_counts = (
        order_items.groupBy("sku", "category")
        .count()
        .withColumn("sku_key", upper(trim("sku")))
    )
    variants = line_counts.groupingSets(
        [["sku_key", "sku"], ["sku_key", "category"]], "sku_key", "sku", "category"
    ).agg(F.sum("count").alias("lines"))
    category_line_count = when(col("category").isNotNull(), col("lines"))
    sku_stats = variants.groupBy("sku_key").agg(
        F.sum(when(col("sku").isNotNull(), col("lines"))).alias("line_count"),
        count("sku").alias("spellings"),
        count("category").alias("categories"),
        most_common_category("lines").alias("main_category"),
        null_to_zero(F.sum(category_line_count) - F.max(category_line_count)).alias(
            "disagreeing_lines"
        ),
    )
    return sku_stats.filter((col("spellings") > 1) | (col("categories") != 1))


def backfill_invalid_prices(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """For each line with a non-positive price, propose its SKU's latest valid sale price as of the order time."""
    has_valid_price = col("unit_price") > 0
    candidates = order_items.filter(~has_valid_price | (col("quantity") > 0)).drop(
        "category"
    )
    lines_with_ts = materialize(
        lookup(candidates, orders.select("order_id", "order_ts"), "order_id"),
        "timed-lines",
    )
    invalid_lines = asof_match(
        lines_with_ts,
        is_source=has_valid_price,
        by=["sku"],
        time="order_ts",
        tie_breakers=["order_id", "line_no"],
        take=["unit_price", "order_id"],
    )
    return invalid_lines.select(
        "order_id",
        "line_no",
        "sku",
        col("source.unit_price").alias("proposed_price"),
        col("source.order_id").alias("source_order_id"),
        (col("source.unit_price") * col("quantity")).alias("restored_revenue"),
    )


def median_prices(order_items: DataFrame) -> DataFrame:
    """Compute each SKU's exact lower ``median_price`` from a price histogram instead of collecting its lines."""
    histogram = materialize(
        order_items.groupBy("sku", "unit_price").agg(count("*").alias("lines")),
        "prices",
    )
    cumulative = with_running_aggregates(
        histogram, ["sku"], ["unit_price"], cheaper=sum_before(col("lines"))
    )
    totals = histogram.groupBy("sku").agg(F.sum("lines").alias("total"))
    count_below = null_to_zero("cheaper")
    total = col("total")
    is_median = (2 * count_below < total) & (total <= 2 * (count_below + col("lines")))
    return (
        lookup(cumulative, totals, "sku")
        .filter(is_median)
        .select("sku", col("unit_price").alias("median_price"))
    )


def price_outliers(order_items: DataFrame, factor: int = 10) -> DataFrame:
    """Find lines priced at least ``factor`` times above or below their SKU's median, ignoring non-positive prices."""
    price = col("unit_price")
    median = col("median_price")
    priced_lines = order_items.filter(price > 0).select(
        "order_id", "line_no", "sku", "unit_price"
    )
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    medians = materialize(median_prices(priced_lines), "medians")
    compared = lookup(priced_lines, medians, "sku").withColumn("direction", direction)
    return compared.filter(col("direction").isNotNull())
