"""Compare operators with brute-force implementations on random data with skewed keys, ties and nulls."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, row_number

from orderloom.operators.asof import asof_match
from orderloom.operators.components import connected_components
from orderloom.operators.constraints import (
    ConstraintError,
    apply_defaults,
    require_no_violations,
    find_violations,
)
from orderloom.operators.cooccurrence import frequent_pairs
from orderloom.operators.dedup import keep_first, keep_last, deduplicate_non_conflicting
from orderloom.operators.edits import one_edit_pairs
from orderloom.operators.itemsets import frequent_itemsets
from orderloom.operators.joins import drop_orphans, flag_present, find_orphans
from orderloom.operators.merge import get_upsert_changes
from orderloom.operators.running import (
    last_before,
    max_before,
    sum_before,
    with_row_number,
)
from orderloom.schema import CUSTOMERS, ORDERS
from tests.support import to_multiset, create_df, collect_tuples, utc, values


@pytest.mark.parametrize("partition_by", [[], ["shop"], ["shop", "till"]])
def test_running_aggregates_match_native_window_functions(spark, partition_by):
    rng = random.Random(len(partition_by))
    shops = ["hot"] * 6 + [None] * 5 + ['é"\n', "a", "z"]
    timestamps = [None, *(utc(f"2024-04-06 14:00:00.00000{n}") for n in range(5))]
    records = [
        (
            rng.choice(shops),
            rng.choice([None, "hot"]),
            rng.choice(timestamps),
            n,
            rng.choice([None] * 6 + [n % 17 - 8]),
        )
        for n in range(600)
    ]
    df = create_df(
        spark,
        records,
        "shop string, till string, at timestamp, id bigint, value bigint",
    )
    value = col("value")
    order_by = [col("at"), -col("id")]
    aggregates = {
        "total": sum_before(value),
        "highest": max_before(value),
        "latest": last_before(value),
    }

    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    window_cols = [
        aggregate.over(preceding)
        for aggregate in (F.sum(value), F.max(value), last(value, ignorenulls=True))
    ]
    expected = df.select("*", row_number().over(window), *window_cols)
    assert to_multiset(
        with_row_number(df, partition_by, order_by, "number", **aggregates)
    ) == to_multiset(expected)


def test_asof_match_equals_brute_force_search(spark):
    rng = random.Random(2)
    records = [
        (n, rng.choice([1, 1, 1, 2, None]), rng.randint(0, 30), rng.random() < 0.2)
        for n in range(400)
    ]
    df = create_df(spark, records, "id bigint, key int, at int, is_source boolean")
    matched_df = asof_match(df, col("is_source"), ["key"], "at", ["id"], ["id"])

    def find_latest_source_id(key, as_of):
        candidates = [
            (ts, n)
            for n, k, ts, is_source in records
            if is_source and k == key and ts <= as_of
        ]
        return max(candidates)[1] if candidates else None

    assert dict(collect_tuples(matched_df.select("id", "source.id"))) == {
        n: find_latest_source_id(k, ts)
        for n, k, ts, is_source in records
        if not is_source
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, 1001 + n) for n in range(150)]
        + [(-5, -5), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    expected = []
    for edge in ({a, b} for a, b in edges if a != b):
        expected = [c for c in expected if not c & edge] + [
            edge.union(*(c for c in expected if c & edge))
        ]

    actual = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    ):
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_one_edit_pairs_match_brute_force_on_short_strings(spark):
    texts = sorted(
        "".join(chars)
        for length in range(5)
        for chars in product("aé🌿", repeat=length)
    )

    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    ids = {text: -7 * index for index, text in enumerate(texts)}
    actual = one_edit_pairs(
        create_df(spark, list(ids.items()), "text string, id bigint")
    )
    assert to_multiset(actual) == to_multiset(
        [
            (a, b, ids[a], ids[b])
            for a, b in combinations(texts, 2)
            if is_one_edit_apart(a, b)
        ]
    )


def create_basket_items_df(spark, baskets):
    records = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, records, "basket bigint, item string")


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_frequent_pairs_are_exact_when_baskets_exceed_tile_size(spark, min_baskets):
    rng = random.Random(min_baskets)
    items = [f"item{n}" for n in range(40)]
    baskets = [
        rng.sample(items, size)
        for size in [40, 30, 30, 22, 15, 15, 9, 7, 5, *rng.choices(range(1, 5), k=150)]
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert to_multiset(
        frequent_pairs(create_basket_items_df(spark, baskets), min_baskets, tile=4)
    ) == to_multiset(expected)


@pytest.mark.parametrize("limits", [{}, {"TILE": 2, "SHORT_TAIL": 3}])
def test_frequent_itemsets_match_brute_force_for_all_sizes(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"orderloom.operators.itemsets.{name}", value)
    rng = random.Random(4)
    baskets = [list("abcdef")] * 4 + [
        rng.sample("abcdefghijkl", rng.randint(1, 6)) for _ in range(60)
    ]
    itemset_counts = Counter(
        s
        for basket in baskets
        for size in range(2, 7)
        for s in combinations(sorted(basket), size)
    )
    assert to_multiset(
        frequent_itemsets(create_basket_items_df(spark, baskets), 4)
    ) == to_multiset([(s, n) for s, n in itemset_counts.items() if n >= 4])


def test_keep_first_and_keep_last_preserve_whole_rows(spark):
    records = [(4, "a", 1), (2, "a", None), (9, None, 2), (7, None, 3), (8, "b", 4)]
    df = create_df(spark, records, "src_pos bigint, email string, id int").repartition(
        3
    )
    assert to_multiset(keep_first(df, ["email"])) == to_multiset(
        [(2, "a", None), (7, None, 3), (8, "b", 4)]
    )
    assert sorted(values(keep_first(df, ["email"], nulls_equal=False), "src_pos")) == [
        2,
        7,
        8,
        9,
    ]
    assert to_multiset(keep_last(df, ["email"])) == to_multiset(
        [(4, "a", 1), (9, None, 2), (8, "b", 4)]
    )


def test_deduplicate_collapses_exact_duplicates_and_drops_conflicting_keys(spark):
    df = create_df(
        spark,
        [(1, None), (1, None), (2, "x"), (2, None), (3, "x"), (3, "y"), (4, "x")],
        "id int, v string",
    )
    assert to_multiset(deduplicate_non_conflicting(df, ["id"])) == to_multiset(
        [(1, None), (4, "x")]
    )


def test_matched_and_orphan_rows_cover_input_and_null_keys_never_match(spark):
    child_df = create_df(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", None)], "name string, id int"
    )
    parent_df = create_df(spark, [(1,), (1,), (None,)], "id int")
    assert collect_tuples(drop_orphans(child_df, parent_df, "id")) == [
        ("a", 1),
        ("a", 1),
    ]
    assert to_multiset(find_orphans(child_df, parent_df, "id")) == to_multiset(
        [("b", 2), ("c", None)]
    )
    assert sorted(
        values(flag_present(child_df, parent_df, "id", "found"), "found")
    ) == [False, False, True, True]


def test_upsert_replaces_whole_rows_and_uses_null_safe_comparison(spark):
    current_df = create_df(
        spark, [(1, None), (2, "x"), (3, None), (4, "x")], "id int, v string"
    )
    incoming_df = create_df(
        spark, [(1, None), (2, None), (3, "x"), (5, None)], "id int, v string"
    )
    assert sorted(
        collect_tuples(
            get_upsert_changes(current_df, incoming_df, ["id"], remember=["v"])
        )
    ) == [
        (2, None, "updated", {"v": "x"}),
        (3, "x", "updated", {"v": None}),
        (5, None, "inserted", None),
    ]


def test_detects_violations_of_each_constraint(spark):
    order_ts, amount = utc("2024-01-01"), Decimal(1)
    records = [
        (1, 1, order_ts, "placed", amount, "EUR  "),
        (2, 1, order_ts, "unknown", amount, None),
        (3, 404, order_ts, "Placed", amount, "EURO"),
        (None, None, None, None, None, None),
    ]
    orders = create_df(spark, records, ORDERS.schema)
    customers = create_df(spark, [(1,)], "customer_id bigint")
    violations_df = find_violations(
        orders, ORDERS, customers, existing=create_df(spark, [(2,)], "order_id bigint")
    )
    expected = [(f"{name}_not_null", '{"order_id":null}') for name in ORDERS.required]
    expected += [
        (rule, '{"order_id":3}')
        for rule in ("foreign_key", "status_allowed", "currency_length")
    ]
    assert to_multiset(violations_df.drop("table_name")) == to_multiset(
        [*expected, ("primary_key", '{"order_id":2}')]
    )
    with pytest.raises(ConstraintError, match="orders: primary_key"):
        require_no_violations([violations_df])


def test_defaults_apply_only_to_missing_columns(spark):
    missing_column_df = create_df(spark, [(1,)], "customer_id bigint")
    null_value_df = create_df(spark, [(None,)], "is_active boolean")
    assert values(apply_defaults(missing_column_df, CUSTOMERS), "is_active") == [True]
    assert values(apply_defaults(null_value_df, CUSTOMERS), "is_active") == [None]
