"""Market basket analysis. A basket is the set of SKUs with a positive quantity in one order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from orderloom.operators.cooccurrence import frequent_pairs
from orderloom.operators.itemsets import frequent_itemsets
from orderloom.sources.scratch import materialize

MIN_ORDERS = 5
MIN_SHARE = Fraction(1, 1000)


def sku_pair_affinity(
    order_items: DataFrame, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return SKU pairs that co-occur in at least ``min_orders`` baskets, with their ``lift``."""
    basket_items, basket_count = _get_basket_items(order_items)
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "sku_a", "sku_b", "orders_both", "orders_a", "orders_b"
    )
    orders_both, orders_a, orders_b = (
        col(name).cast("double") for name in ("orders_both", "orders_a", "orders_b")
    )
    return pairs.withColumn("lift", orders_both * basket_count / (orders_a * orders_b))


def frequent_sku_sets(
    order_items: DataFrame,
    min_orders: int = MIN_ORDERS,
    min_share: Fraction = MIN_SHARE,
) -> DataFrame:
    """Return bundle candidates: SKU itemsets in at least ``min_orders`` baskets and ``min_share`` of all baskets."""
    basket_items, basket_count = _get_basket_items(order_items)
    itemsets = frequent_itemsets(
        basket_items, max(min_orders, math.ceil(basket_count * min_share))
    )
    return itemsets.select("items", size("items"), "baskets").toDF(
        "skus", "set_size", "orders_count"
    )


def _get_basket_items(order_items: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct ``(basket, item)`` rows and the number of baskets."""
    purchases = (
        order_items.filter(col("quantity") > 0)
        .select("order_id", "sku")
        .toDF("basket", "item")
    )
    basket_items = materialize(purchases.distinct(), "baskets")
    return basket_items, basket_items.select("basket").distinct().count()
