import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, lit

from orderloom.llm import queries
from orderloom.llm.sharding import (
    assign_shards,
    shard_bounds,
    prune_shards,
    with_hilbert_index,
    write_shards,
)
from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import to_multiset, create_df, collect_tuples, values


def has_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    return sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{n}" for n in range(dimensions)]
    cells = list(product(range(1 << bits), repeat=dimensions))
    points_df = create_df(
        spark, cells, ", ".join(f"{axis} long" for axis in axes)
    ).withColumn("place", array(*axes))
    path = sorted(
        collect_tuples(
            with_hilbert_index(points_df, axes, bits).select("curve_index", "place")
        )
    )
    assert [index for index, _ in path] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(path)
    )


def test_skewed_grid_produces_square_shards_that_support_pruning(spark, tmp_path):
    rows = [
        (n, 2.0**x, f"name{y:02}")
        for n, (x, y) in enumerate(product(range(32), repeat=2))
    ]
    sharded_df = assign_shards(
        create_df(spark, rows, "doc_id long, size double, name string"),
        ["size", "name"],
        16,
    )
    bounds_df = shard_bounds(sharded_df, ["size", "name"])
    assert prune_shards(bounds_df, {"size": (1.0, 100.0)}).count() == 4
    assert prune_shards(bounds_df, {"name": ("name09", "name10")}).count() == 4
    (matching_shard,) = values(
        prune_shards(bounds_df, {"size": (1.0, 100.0), "name": ("name09", "name10")}),
        "shard",
    )

    write_shards(sharded_df, f"{tmp_path}/shards")
    predicate = "size <= 100 AND name BETWEEN 'name09' AND 'name10'"
    assert (
        spark.read.parquet(f"{tmp_path}/shards/shard={matching_shard}")
        .filter(predicate)
        .count()
        == 14
    )
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(
        rows
    ) and not uses_python_udf(sharded_df)


def test_shard_sizes_differ_by_at_most_one_with_nulls_duplicates_and_skew(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([None, "", "é", "hot", "hot", "hot"]),
            rng.choice([None, 7, 7, 7, n]),
        )
        for n in range(200)
    ]
    rows += [(None, None, None)] * 3 + rows[:10]
    input_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, source string, size long")
    )
    sharded_df = assign_shards(
        input_df.withColumn("shard", lit("theirs")), ["source", "size"], 8
    )
    assignments = collect_tuples(
        sharded_df.orderBy("curve_index", "doc_id", "shard").select("shard", "slot")
    )
    assert to_multiset(sharded_df.drop("curve_index", "shard", "slot")) == to_multiset(
        input_df
    )
    assert set(Counter(shard for shard, _ in assignments).values()) == {
        26,
        27,
    } and has_contiguous_slots(assignments)
    assert all(
        shard <= next_shard for (shard, _), (next_shard, _) in pairwise(assignments)
    )
    assert to_multiset(
        assign_shards(input_df.repartition(7), ["source", "size"], 8)
    ) == to_multiset(sharded_df)


def test_shard_weights_are_balanced_within_max_row_weight(spark):
    rng = random.Random(2)
    rows = [(n, rng.choice([None, 0, rng.randint(1, 100)])) for n in range(900)]
    sharded_df = assign_shards(
        create_df(spark, rows, "doc_id long, size long"), ["size"], 5, weight="size"
    )
    loads = values(
        sharded_df.groupBy("shard").agg(F.sum(greatest("size", lit(1))).alias("load")),
        "load",
    )
    assert len(loads) == 5 and all(abs(load - sum(loads) / 5) <= 100 for load in loads)
    assert has_contiguous_slots(collect_tuples(sharded_df.select("shard", "slot")))


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = assign_shards(spark.range(count), ["id"], 8, key="id")
    assert len(set(values(sharded_df.filter("slot = 0"), "shard"))) == count


def test_query_assigns_every_document_to_a_shard(spark, small_dir):
    rows = collect_tuples(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    sharded_df = queries.hilbert_shards(spark, small_dir)
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for n, text in rows
    ]
    assert to_multiset(
        sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == to_multiset(expected)
    assert sorted(collect_tuples(sharded_df.select("shard", "slot"))) == list(
        product(range(8), range(len(rows) // 8))
    )
