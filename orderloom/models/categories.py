"""Predict each SKU's category using only the categories of other SKUs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    lit,
    log2,
    regexp_extract,
    struct,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
)

from orderloom.operators.joins import lookup
from orderloom.quality.products import most_common_category
from orderloom.sources.scratch import materialize

# Total vote weight of a peer group, by kind. Integer weights keep sums, and therefore ties, exact.
VOTE_WEIGHTS = {
    "spelling": 5_000_000,
    "order": 1_000_000,
    "code_family": 1_000_000,
    "price_band": 250_000,
}


def sku_category_prediction(order_items: DataFrame) -> DataFrame:
    """Return each SKU's ``known_category`` (from its order lines) and ``predicted_category`` (from its peers).

    SKUs are assigned to peer groups by order, normalised code, non-numeric code prefix and price
    band. Each group splits its vote weight across the known categories of its *other* members.
    Groups are aggregated to counts per category to avoid a pairwise self-join, so a SKU's own
    category is subtracted from the counts rather than filtered out.
    """
    price = when(col("unit_price") > 0, col("unit_price"))
    category_stats = order_items.groupBy("sku", "category").agg(
        count("*").alias("lines"),
        F.sum(price).alias("prices"),
        count(price).alias("priced"),
    )
    skus = category_stats.groupBy("sku").agg(
        most_common_category("lines").alias("known_category"),
        try_divide(F.sum("prices"), F.sum("priced")).alias("price"),
    )
    skus = materialize(skus, "skus")
    baskets = order_items.select("sku", "order_id").distinct()

    code = upper(trim("sku"))
    attribute_groups = _assign_peer_groups(
        skus,
        spelling=code,
        code_family=regexp_extract(code, r"^\D*", 0),
        price_band=floor(log2("price")),
    )
    order_groups = _assign_peer_groups(
        lookup(baskets, skus, "sku"), order=col("order_id")
    )
    members = materialize(attribute_groups.unionByName(order_groups), "peers")

    order_counts = (
        members.filter(col("kind") == "order")
        .groupBy("sku")
        .agg(count("*").alias("orders_count"))
    )
    predicted = coalesce("elected", _leave_one_out_mode(skus))
    return (
        skus.join(order_counts, "sku")
        .join(_predict_by_weighted_vote(members), "sku", "left")
        .select(
            "sku",
            "orders_count",
            "known_category",
            predicted.alias("predicted_category"),
        )
    )


def _assign_peer_groups(skus: DataFrame, **keys: Column) -> DataFrame:
    """Return one row per SKU and peer group ``kind``, with the hashed ``group`` key and its weight in ``votes``."""
    groups = [
        struct(lit(kind), xxhash64(lit(kind), key), lit(VOTE_WEIGHTS[kind]))
        for kind, key in keys.items()
    ]
    return skus.select(
        "sku", "known_category", inline(array(*groups)).alias("kind", "group", "votes")
    )


def _predict_by_weighted_vote(members: DataFrame) -> DataFrame:
    """Return the top-voted category as ``elected`` for each SKU that has a peer with a known category."""
    known_category = col("known_category")
    category_counts = (
        members.filter(known_category.isNotNull())
        .groupBy("group", known_category.alias("category"))
        .count()
    )
    group_counts = category_counts.groupBy("group").agg(
        F.sum("count").alias("voters"),
        collect_list(struct("category", "count")).alias("tally"),
    )
    candidates = lookup(members, group_counts, "group").select("*", inline("tally"))
    category_peer_count = col("count") - known_category.eqNullSafe(
        col("category")
    ).cast("int")
    labelled_peer_count = col("voters") - known_category.isNotNull().cast("int")
    weighted_votes = ceil(
        try_divide(col("votes") * category_peer_count, labelled_peer_count)
    )
    totals = (
        candidates.filter(category_peer_count > 0)
        .groupBy("sku", "category")
        .agg(F.sum(weighted_votes).alias("total"))
    )
    return totals.groupBy("sku").agg(most_common_category("total").alias("elected"))


def _leave_one_out_mode(skus: DataFrame) -> Column:
    """Return the most common known category among all other SKUs, which is always one of the overall top two."""
    category = col("known_category")
    top_two = (
        skus.filter(category.isNotNull())
        .groupBy(category)
        .count()
        .orderBy(desc("count"), category)
        .take(2)
    )
    candidates = [
        struct(category.eqNullSafe(name).cast("long") - n, lit(name).alias("name"))
        for name, n in top_two
    ]
    fallback = struct(lit(0).cast("long"), lit(None).cast("string").alias("name"))
    return array_min(array(fallback, *candidates))["name"]
