"""Check the physical plan properties needed to scale to large inputs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from orderloom.operators.joins import lookup
from orderloom.operators.running import with_row_number
from orderloom.plans import cleaning, incremental
from orderloom.queries import loading, reports, sales, table_quality
from orderloom.queries.warehouses import stored_warehouse
from orderloom.schema import ORDER_ITEMS
from orderloom.sources import scratch
from orderloom.sources.scratch import (
    materialize,
    materialize_summary,
    shared_folder,
    short_lived_tables,
)
from orderloom.streaming.load import ReferenceLoad
from tests.support import physical_plan, settings, values

# Makes a few thousand rows behave like a table that is too large to broadcast or to process in one task.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def half_on_one_key(spark):
    with settings(spark, LARGE_SCALE_CONF):
        key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
        yield spark.range(0, 20_000, numPartitions=8).select(
            xxhash64("id").alias("id"), key.alias("key")
        )


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is written or collected."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        return lambda df: plans.append(physical_plan(df)) or action(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        yield plans


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_when_right_side_is_aggregated(half_on_one_key, how):
    joined_df = lookup(
        half_on_one_key, half_on_one_key.groupBy("key").count(), "key", how
    )
    joined_df.collect()
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_row_numbering_distributes_skewed_group_across_partitions(
    half_on_one_key, partition_by
):
    numbered_df = with_row_number(
        half_on_one_key, partition_by, ["id"], "number"
    ).filter(col("number") > 0)
    partition_sizes = numbered_df.groupBy(spark_partition_id()).count()
    assert max(values(partition_sizes, "count")) < 20_000 / 5


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "PushedFilters: [Or(LessThanOrEqual(quantity,0)" in physical_plan(
            table_quality.dq_invalid_order_items(spark, small_dir)
        )
        assert (
            "ReadSchema: struct<order_ts:timestamp,total_amount:decimal(12,2)>"
            in physical_plan(sales.daily_metrics(spark, small_dir))
        )


def test_top_n_queries_avoid_global_sort(spark, small_dir):
    for query in (sales.top_customers, sales.top_skus):
        assert "TakeOrderedAndProject" in physical_plan(query(spark, small_dir))


def test_cleaning_parses_timestamps_once_and_uses_partial_aggregation(odd):
    plan = physical_plan(cleaning.clean_orders(odd.raw_orders, odd.stored_customers))
    assert plan.count("yyyyMMdd") == 1
    assert "partial_max_by" in plan


def test_load_parses_feed_once_for_table_and_quarantine(spark, odd_dir, plans_run):
    loading.load_orders(spark, odd_dir)
    assert "".join(plans_run).count("yyyyMMdd") == 1
    loading.load_order_items(spark, odd_dir)
    assert "".join(plans_run).count("abs(unit_price") == 1


def test_micro_batch_is_read_and_parsed_once_per_feed(spark, odd, tmp_path, plans_run):
    job = ReferenceLoad(spark, str(tmp_path))
    # Like a streaming micro-batch, a checkpoint blocks predicate pushdown.
    job.write_batch(job.transform(*odd.raw).localCheckpoint(), 0)
    assert "".join(plans_run).count("Scan ExistingRDD") == 3
    # Parsed once for signup dates and once for order timestamps.
    assert "".join(plans_run).count("yyyyMMdd") == 2


def test_upsert_shuffles_incoming_rows_once_and_copies_other_rows_without_shuffle(
    spark, odd, plans_run
):
    with settings(spark, LARGE_SCALE_CONF):
        incoming_df = cleaning.clean_order_items(odd.raw_order_items, odd.stored_orders)
        incremental.upsert(
            stored_warehouse(odd), ORDER_ITEMS, incoming_df, odd.raw_order_items
        )
    # The text before the first FileScan is the plan's main branch, from the root down to its scan.
    merge_plan, copy_plan = (
        plan.partition("FileScan")[0]
        for plan in plans_run
        if "stored_order_items.parquet" in plan
    )
    assert (merge_plan.count("Exchange"), copy_plan.count("Exchange")) == (1, 0)


def test_report_scans_each_table_at_most_three_times(spark, odd_dir, plans_run):
    reports.report_narrative(spark, odd_dir)
    scan_counts = [
        "".join(plans_run).count(f"stored_{name}.parquet")
        for name in ("customers", "orders", "order_items")
    ]
    assert scan_counts == [3, 3, 2]


def test_summary_is_broadcast_only_below_size_threshold(half_on_one_key, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 50_000)
    for num_keys, expect_broadcast in ((100, True), (20_000, False)):
        summary_df = materialize_summary(
            half_on_one_key.sparkSession.range(num_keys).toDF("key"), "test"
        )
        assert (
            "BroadcastHashJoin"
            in physical_plan(lookup(half_on_one_key, summary_df, "key"))
        ) == expect_broadcast


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with short_lived_tables(spark):
        scoped_files = materialize(spark.range(3), "test").inputFiles()
    unscoped_files = materialize(spark.range(3), "test").inputFiles()
    assert [
        Path(paths[0].removeprefix("file:")).exists()
        for paths in (scoped_files, unscoped_files)
    ] == [False, True]


def test_intermediate_results_are_written_to_shared_directory(spark):
    paths = materialize(spark.range(3), "test").inputFiles()
    assert paths and all(
        shared_folder(spark).removeprefix("file:") in path for path in paths
    )


def test_cluster_without_shared_directory_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
