"""Top-N SKU recommendations for each customer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from orderloom.analytics.sales import TOP_N
from orderloom.functions.times import utc_day
from orderloom.models.period import Period
from orderloom.operators.joins import lookup
from orderloom.operators.running import with_row_number
from orderloom.operators.spread import SaltingPlan, aggregate_by_key, spread_join
from orderloom.quality.products import main_categories
from orderloom.schema import Frames
from orderloom.session import shuffle_parallelism
from orderloom.sources.scratch import materialize, materialize_summary

# Prior strength: global popularity has the same weight as this many SKUs in a customer's purchase history.
PRIOR_SKUS = 6
RANKS_PER_BLOCK = 256


def sku_recommendations(tables: Frames, period: Period, n: int = TOP_N) -> DataFrame:
    """Recommend the top ``n`` unpurchased SKUs for each customer with purchases before the period.

    This is a mixture model: category probabilities come from the customer's history, smoothed towards
    the global distribution, and SKU probabilities from each SKU's share of the category's buyers.
    If a customer has bought k SKUs in a ranking, its top ``n`` unpurchased SKUs are within the first
    k + n. Scoring only those prefixes of the customer's category rankings and the global ranking gives
    the exact result without scoring the whole catalogue.
    """
    purchases = _get_prior_purchases(tables, period)
    popularity = purchases.groupBy("sku").agg(count("*").alias("buyers"))
    skus = materialize(main_categories(purchases).join(popularity, "sku"), "skus")
    # "shelf" is the ranking group: an array of one (nullable) category, or an empty array for the whole catalogue.
    category = array("category")
    sku_groups = skus.select(
        "sku",
        "buyers",
        explode(array(category, F.slice(category, 1, 0))).alias("shelf"),
    )
    group_purchases = lookup(purchases, sku_groups, "sku")
    preferences = materialize(
        SaltingPlan.of(purchases.select("customer_id"), fan_out=2).run(
            _count_category_purchases, group_purchases
        ),
        "tastes",
    )

    # Fan-out: each purchase yields its own row and a candidate in two rankings; each preference row adds n more.
    purchase_count = max(purchases.count(), 1)
    salting_plan = SaltingPlan.of(
        purchases.select("customer_id"),
        fan_out=3 + n * preferences.count() / purchase_count,
    )
    scored = _score_top_candidates(
        preferences, sku_groups, purchase_count, n, salting_plan.tasks
    )
    candidates = scored.unionByName(
        purchases.select("customer_id", "sku"), allowMissingColumns=True
    )
    return salting_plan.run(
        partial(_build_recommendations, n=n),
        preferences.filter(size("shelf") == 0),
        candidates,
    )


def _get_prior_purchases(tables: Frames, period: Period) -> DataFrame:
    """Return the distinct (``customer_id``, ``sku``) purchases before the period, each with a ``category``."""
    prior_orders = tables.orders.filter(
        period.starts_after(utc_day("order_ts"))
    ).select("order_id", "customer_id")
    buyers = spread_join(
        prior_orders,
        tables.customers.select("customer_id"),
        ["customer_id"],
        "left_semi",
    )
    lines = spread_join(
        tables.order_items.filter(col("quantity") > 0),
        materialize(buyers, "buyers"),
        ["order_id"],
    )
    lines = materialize(lines.select("customer_id", "sku", "category"), "lines")
    return materialize(
        aggregate_by_key(
            lines, ["customer_id", "sku"], F.max("category").alias("category")
        ),
        "purchases",
    )


def _count_category_purchases(on_shelves: DataFrame) -> DataFrame:
    return on_shelves.groupBy("customer_id", "shelf").agg(
        count("*").alias("known_skus")
    )


def _score_top_candidates(
    preferences: DataFrame,
    sku_groups: DataFrame,
    purchase_count: int,
    n: int,
    min_tasks: int,
) -> DataFrame:
    """Compute a ``score`` for the top ``known_skus + n`` SKUs per customer and ranking group (``shelf``).

    Ranks past the end of a group have a null SKU and score. Most candidates fall in a group's first block of ranks.
    Those blocks stay small regardless of the SKU count, so they are joined separately, usually without a shuffle.
    """
    group_totals = sku_groups.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    ranked = lookup(
        with_row_number(sku_groups, ["shelf"], [-col("buyers"), "sku"], "rank"),
        group_totals,
        "shelf",
    )
    ranked = materialize(ranked, "ranks")
    in_first_block = col("rank") <= RANKS_PER_BLOCK
    affinity = when(
        size("shelf") > 0, col("known_skus") / col("shelf_buyers")
    ).otherwise(0.0)
    score = col("buyers") * (affinity + PRIOR_SKUS / purchase_count)

    def join_and_score(candidate_ranks: DataFrame, rankings: DataFrame) -> DataFrame:
        # Spark's size estimate ignores the explode; a left join prevents broadcasting the exploded side.
        return lookup(candidate_ranks, rankings, ["shelf", "rank"], "left").select(
            "customer_id", "sku", score.alias("score")
        )

    max_rank = col("known_skus") + n
    head_ranks = explode_ranks(
        preferences, least(max_rank, lit(RANKS_PER_BLOCK)), min_tasks
    )
    tail_ranks = explode_ranks(
        preferences.filter(max_rank > RANKS_PER_BLOCK), max_rank, min_tasks
    ).filter(~in_first_block)
    first_blocks = materialize_summary(ranked.filter(in_first_block), "first-ranks")
    return join_and_score(head_ranks, first_blocks).unionByName(
        join_and_score(tail_ranks, ranked)
    )


def explode_ranks(rows: DataFrame, max_rank: Column, min_tasks: int = 1) -> DataFrame:
    """Repeat each row per ``rank`` from 1 to ``max_rank``, repartitioning blocks of ranks before exploding them."""
    blocks = rows.withColumn(
        "rank", explode(sequence(lit(1), max_rank, lit(RANKS_PER_BLOCK)))
    )
    repartitioned = blocks.repartition(
        max(shuffle_parallelism(rows.sparkSession), min_tasks), *blocks.columns
    )
    return repartitioned.withColumn(
        "rank",
        explode(sequence("rank", least(col("rank") + RANKS_PER_BLOCK - 1, max_rank))),
    )


def _build_recommendations(
    customers: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    with_top_skus = customers.join(
        _top_unseen_skus(candidates, n), "customer_id", "left"
    )
    return with_top_skus.select(
        "customer_id", "known_skus", coalesce("skus", array()).alias("suggested_skus")
    )


def _top_unseen_skus(candidates: DataFrame, n: int) -> DataFrame:
    """Return each customer's top ``n`` ``skus``, excluding pairs with any null score, such as prior purchases."""
    grouped = candidates.groupBy("customer_id", "sku")
    unseen = grouped.agg(
        F.max("score").alias("score"), F.max(col("score").isNull()).alias("out")
    ).filter(~col("out"))
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "sku")
    )
    top_n = unseen.withColumn("place", rank).filter(col("place") <= n)
    return top_n.groupBy("customer_id").agg(
        sort_array(collect_list(struct("place", "sku")))["sku"].alias("skus")
    )
