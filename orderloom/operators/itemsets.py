"""Frequent itemset mining by pattern growth over projected baskets, with no limit on itemset size.

MLlib's FP-growth holds an FP-tree in each task's memory, and that tree grows with the data. Here
the projections are stored as rows, so they can be merged by aggregation and spill to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    avg,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    getbit,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from orderloom.operators.frames import sum_by, union_all
from orderloom.operators.joins import drop_orphans, lookup
from orderloom.session import shuffle_parallelism
from orderloom.sources.scratch import materialize

# Up to this tail length, enumerating all subsets is cheaper than one pass per remaining itemset size.
SHORT_TAIL = 12
MAX_ENUMERATED_SUBSETS = 64
# Longer tails are projected in tiles of this many items, which can run in separate tasks.
TILE = 64


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find all itemsets of size two or more that occur in at least ``min_baskets`` baskets.

    The result has the columns ``items`` (sorted ascending) and ``baskets`` (the support count).

    ``basket_items`` has one row per ``basket`` and ``item``, and is read twice. Each intermediate
    row is (prefix, tail, baskets), where ``baskets`` counts the baskets that contain the frequent
    itemset ``prefix`` and whose frequent extensions among later items are exactly ``tail``. Tail
    length is therefore bounded by the number of frequent items, regardless of basket size.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    frequent_basket_items = drop_orphans(
        basket_items, materialize(frequent_items, "items"), "item"
    )
    baskets = frequent_basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("tail")
    )
    projections = baskets.select(
        F.slice("tail", 1, 0).alias("prefix"), "tail", lit(1).alias("baskets")
    )

    results = []
    while True:
        projections = materialize(_merge_and_prune(projections), "projections")
        max_tail_size, subsets_per_row = projections.agg(
            F.max(size("tail")), avg(F.pow(2.0, size("tail")))
        ).first()
        if max_tail_size is None or (
            max_tail_size <= SHORT_TAIL and subsets_per_row <= MAX_ENUMERATED_SUBSETS
        ):
            return union_all(
                [
                    *results,
                    _count_all_subsets(projections).filter(
                        col("baskets") >= min_baskets
                    ),
                ]
            )
        extended = _grow_prefixes(_split_into_tiles(projections, max_tail_size))
        support_counts = sum_by(
            extended.select("prefix", explode("tail").alias("item"), "baskets"),
            ["prefix", "item"],
        )
        level_itemsets = materialize(
            support_counts.filter(col("baskets") >= min_baskets), "itemsets"
        )
        results.append(
            level_itemsets.select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        )
        extensions = level_itemsets.groupBy("prefix").agg(
            collect_list("item").alias("extensions")
        )
        projections = lookup(extended, extensions, "prefix").withColumn(
            "tail", array_intersect("tail", "extensions")
        )


def _count_all_subsets(projections: DataFrame) -> DataFrame:
    """Count support for each prefix plus every subset of two or more tail items, enumerated by bitmask."""
    masks = sequence(lit(1), expr("shiftleft(1, size(tail)) - 1"))
    subsets = projections.withColumn("mask", explode(masks)).filter(
        bit_count("mask") > 1
    )
    subset_items = F.filter("tail", lambda _, index: getbit("mask", index) == 1)
    return sum_by(
        subsets.select(concat("prefix", subset_items).alias("items"), "baskets"),
        ["items"],
    )


def _merge_and_prune(projections: DataFrame) -> DataFrame:
    """Merge identical projections and prune those whose tail is too short for an itemset of the next size."""
    return (
        projections.filter(size("tail") > 1)
        .groupBy("prefix", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _split_into_tiles(projections: DataFrame, max_tail_size: int) -> DataFrame:
    """Emit one row per tile of each tail, with its start index in ``first``. Only multi-tile rows are shuffled."""
    tiles = projections.withColumn(
        "first", explode(sequence(lit(0), size("tail") - 1, lit(TILE)))
    )
    if max_tail_size <= TILE:
        return tiles
    is_multi_tile = size("tail") > TILE
    repartitioned = tiles.filter(is_multi_tile).repartition(
        shuffle_parallelism(projections.sparkSession), "prefix", "tail", "first"
    )
    return tiles.filter(~is_multi_tile).unionByName(repartitioned)


def _grow_prefixes(tiles: DataFrame) -> DataFrame:
    """Emit one row per tile item, appending it to the prefix and using the items after it as the new tail."""
    return tiles.select(
        "*", posexplode(F.slice("tail", col("first") + 1, TILE)).alias("index", "item")
    ).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("first") + col("index") + 2, size("tail")).alias("tail"),
        "baskets",
    )
