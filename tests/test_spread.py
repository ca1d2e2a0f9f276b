"""Check that partition sizes stay bounded as tables grow and that partitioning does not change results."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from orderloom.models import suggestions
from orderloom.models.period import Period
from orderloom.operators import spread
from orderloom.quality.feeds import missing_parents, repeated_keys
from orderloom.quality.tables import table_violations
from orderloom.schema import TABLES, Frames
from tests.support import to_multiset, values

ROWS_PER_TASK = 1_000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)


def generate_tables(spark, row_counts, **columns):
    """Generate the three tables with the given row counts.

    ``columns`` maps column names to SQL expressions over the row index, ``id``.
    Columns with neither an expression nor a default are null.
    """
    columns = {
        "order_ts": "'2023-01-01'",
        "sku": "'A'",
        "quantity": "1",
        "unit_price": "1",
        **columns,
    }
    return Frames._make(
        spark.range(row_count).select(
            *(
                expr(columns.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
                for f in schema
            )
        )
        for row_count, schema in zip(row_counts, (table.schema for table in TABLES))
    )


def max_partition_row_count(df):
    return max(
        Counter(values(df.withColumn("task", spark_partition_id()), "task")).values()
    )


@pytest.mark.parametrize("size", [4_000, 16_000])
def test_primary_and_foreign_key_checks_keep_partition_size_bounded(
    spark, small_tasks, size
):
    violations_df = table_violations(
        generate_tables(spark, (0, 0, size), order_id="id div 4", line_no="id % 2")
    )
    assert Counter(values(violations_df, "rule")) == {
        "primary_key": size // 2,
        "foreign_key": size,
    }
    assert max_partition_row_count(violations_df) < 1.5 * ROWS_PER_TASK


def test_skewed_and_null_keys_aggregate_and_join_correctly_with_bounded_partitions(
    spark, small_tasks
):
    key = expr("CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END")
    df = spark.range(0, 12_000, numPartitions=12).select("id", key.alias("key"))
    int_keys_df = spark.range(6_000).select(col("id").cast("int").alias("key"))
    assert to_multiset(
        spread.aggregate_by_key(df, ["key"], F.sum("id"))
    ) == to_multiset(df.groupBy("key").sum("id"))
    for how in ("inner", "left_semi", "left_anti"):
        assert to_multiset(
            spread.spread_join(df, int_keys_df, ["key"], how)
        ) == to_multiset(df.join(int_keys_df, "key", how))
    assert (
        max_partition_row_count(spread.apply_by_key(lambda part: part, ["key"], df))
        < 1.5 * ROWS_PER_TASK
    )


def test_recommendations_are_independent_of_partition_size(spark, monkeypatch):
    # Each customer buys five SKUs, except the first, who buys all 1,500.
    columns = {
        "order_id": "id",
        "customer_id": "if(id < 2000, id % 400, 0)",
        "category": "id % 3",
    }
    tables = generate_tables(
        spark, (400, 3_500, 3_500), sku="if(id < 2000, id % 21, id % 1500)", **columns
    )
    period = Period(date(2023, 7, 1), months=6)
    with monkeypatch.context() as single_block_patch:
        single_block_patch.setattr(suggestions, "RANKS_PER_BLOCK", 2_000)
        expected = to_multiset(suggestions.sku_recommendations(tables, period))
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(suggestions, "RANKS_PER_BLOCK", 2)
    recommendations_df = suggestions.sku_recommendations(tables, period)
    assert to_multiset(recommendations_df) == expected and expected.total() == 400
    assert max_partition_row_count(recommendations_df) < 40


@pytest.mark.parametrize("size", [2_000, 8_000])
@pytest.mark.parametrize("check", [repeated_keys, missing_parents])
def test_feed_key_checks_keep_partition_size_bounded(spark, small_tasks, check, size):
    tables = generate_tables(spark, (0, 0, size), order_id="id", line_no="1")
    violations_df = check(tables, tables)
    assert to_multiset(
        violations_df.select("table_name", "incoming_rows", "stored_rows")
    ) == {("order_items", 1, 1): size}
    assert max_partition_row_count(violations_df) < ROWS_PER_TASK
