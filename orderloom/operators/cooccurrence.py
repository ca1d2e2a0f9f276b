"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

A basket of n items has n(n-1)/2 pairs, so the largest basket dominates the cost of a naive
self-join. Three optimisations handle this skew without affecting the counts:

* Items below the minimum support are pruned first.
* Prefix filtering: a pair that shares k baskets still shares one after each item's k-1 largest
  baskets are deferred. Candidates are generated from the remaining baskets, and deferred baskets
  are only probed for those candidates. A basket far larger than all others is never expanded.
* Remaining large baskets are split into tiles of about :data:`TILE` items and distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from orderloom.operators.joins import drop_orphans, lookup, find_orphans
from orderloom.session import shuffle_parallelism
from orderloom.sources.scratch import materialize

TILE = 64


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile: int = TILE
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` has one row per ``basket`` and ``item``, and is scanned several times. The result has
    ``item_a`` < ``item_b``, the pair count ``baskets_both``, and per-item counts ``baskets_a`` and ``baskets_b``.
    """
    support = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > tile)
    )
    support = materialize(support, "items")
    sizes = materialize(sizes, "large-baskets")
    pruned = drop_orphans(basket_items, support, "item")
    small_baskets = find_orphans(pruned, sizes, "basket")
    large_baskets = materialize(lookup(pruned, sizes, "basket"), "members")

    # Spark also applies the row_number limit within each task, so hot items are trimmed before the shuffle.
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred = large_baskets.withColumn("nth", row_number().over(largest_first)).filter(
        col("nth") < min_baskets
    )
    remaining = small_baskets.unionByName(
        find_orphans(large_baskets, deferred, ["basket", "item"]),
        allowMissingColumns=True,
    )

    counts = _add_deferred_counts(
        _count_by_tiles(remaining, tile), deferred, large_baskets, min_baskets
    )
    for side in "ab":
        counts = lookup(
            counts, support.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return counts


def _count_by_tiles(basket_items: DataFrame, tile: int) -> DataFrame:
    """Count item pairs within each tile and across each pair of tiles in the same basket."""
    tiles = (
        basket_items.withColumn("tiles", coalesce(ceil(col("size") / tile), lit(1)))
        .groupBy("basket", "tiles", pmod(xxhash64("item"), col("tiles")).alias("tile"))
        .agg(collect_list("item").alias("items"))
    )
    intra_tile = tiles.select(explode("items").alias("x"), "items").select(
        "x", explode("items").alias("y")
    )

    tile_pairs = (
        tiles.filter(col("tiles") > 1)
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(col("other") != col("tile"))
        .select(
            struct("basket", least("tile", "other"), greatest("tile", "other")).alias(
                "meeting"
            ),
            "items",
        )
        .repartition(shuffle_parallelism(basket_items.sparkSession), "meeting")
        .groupBy("meeting")
        .agg(collect_list("items").alias("two"))
    )
    cross_tile = tile_pairs.select(
        explode(get("two", 0)).alias("x"), get("two", 1).alias("items")
    )
    pairs = intra_tile.filter(col("x") < col("y")).unionByName(
        cross_tile.select("x", explode("items").alias("y"))
    )
    ordered_pairs = pairs.select(
        least("x", "y").alias("item_a"), greatest("x", "y").alias("item_b")
    )
    return ordered_pairs.groupBy("item_a", "item_b").agg(count("*").alias("counted"))


def _add_deferred_counts(
    counts: DataFrame, deferred: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Add co-occurrences from either item's deferred baskets, then apply the ``min_baskets`` threshold."""
    deferred_by_item = deferred.groupBy("item").agg(collect_list("basket"))
    for side in "ab":
        counts = lookup(
            counts,
            deferred_by_item.toDF(f"item_{side}", f"aside_{side}"),
            f"item_{side}",
            "left",
        )
    max_additional = least(
        *(coalesce(array_size(f"aside_{side}"), lit(0)) for side in "ab")
    )
    probes = counts.filter(col("counted") + max_additional >= min_baskets).select(
        "item_a",
        "item_b",
        "counted",
        explode_outer(array_union("aside_a", "aside_b")).alias("basket"),
    )
    for side in "ab":
        membership = large_baskets.select(
            "basket",
            col("item").alias(f"item_{side}"),
            lit(True).alias(f"holds_{side}"),
        )
        probes = lookup(probes, membership, ["basket", f"item_{side}"], "left")
    pair_support = F.max("counted") + count_if(col("holds_a") & col("holds_b"))
    totals = probes.groupBy("item_a", "item_b").agg(pair_support.alias("baskets_both"))
    return totals.filter(col("baskets_both") >= min_baskets)
