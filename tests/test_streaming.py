"""Streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, struct, to_json

from orderloom.operators.frames import sum_by
from orderloom.plans import cleaning
from orderloom.quality.tables import table_violations
from orderloom.queries import loading_sql, streams_sql
from orderloom.schema import COUNT, ORDER_ITEMS, ORDERS, TABLES, TEXT, Frames, struct_of
from orderloom.streaming import load, tables
from orderloom.streaming.alerts import QualityAlerts
from orderloom.streaming.ingest import (
    CustomerDedup,
    ItemRelease,
    OrderFileIngest,
    OrderUpsert,
    order_file_stream,
)
from orderloom.streaming.load import ReferenceLoad
from orderloom.streaming.metrics import DailyMetrics, TopCustomers, TopSkus
from orderloom.streaming.replay import build_text_backlog, backlog_of_records, replay
from orderloom.streaming.tables import StreamTable
from tests.support import (
    to_multiset,
    create_df,
    run_sql,
    collect_tuples,
    values,
    write_dataset,
)


def run_with_crash_recovery(job, *backlogs):
    """Process one micro-batch, crash between writing and checkpointing the next, then restart and finish."""

    def land_and_run():
        for backlog in backlogs:
            backlog.land_next()
        job.start(*(backlog.stream() for backlog in backlogs)).awaitTermination()

    def write_then_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    land_and_run()
    write_batch, job.write_batch = job.write_batch, write_then_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        land_and_run()
    job.write_batch = write_batch
    land_and_run()
    return to_multiset(replay(job, *backlogs))


def in_thirds(records):
    return backlog_of_records(records, instalments=3)


def query_expected_rows(dataset, sql):
    return to_multiset(run_sql(dataset.folder, sql))


def test_order_file_ingest(spark, odd, tmp_path):
    job = OrderFileIngest(spark, str(tmp_path))
    backlog = build_text_backlog(odd.order_jsonl_lines, instalments=3)
    assert run_with_crash_recovery(job, backlog) == query_expected_rows(
        odd, streams_sql.INGESTED_ORDERS
    )
    reasons = [
        "bad order_ts",
        "bad total_amount",
        *["broken line"] * 3,
        "missing customer_id",
        "missing order_id",
    ]
    assert sorted(values(job.quarantine.read(), "reason")) == reasons


def test_customer_dedup(spark, odd, tmp_path):
    job = CustomerDedup(spark, str(tmp_path))
    assert run_with_crash_recovery(
        job, in_thirds(odd.raw_customers)
    ) == query_expected_rows(odd, streams_sql.DEDUPLICATED_CUSTOMERS)


def test_order_upsert_accounts_for_every_record(spark, odd, tmp_path):
    job = OrderUpsert(spark, str(tmp_path))
    assert run_with_crash_recovery(
        job, in_thirds(odd.raw_orders)
    ) == query_expected_rows(odd, streams_sql.CURRENT_ORDERS)
    assert (
        sum(values(job.result(), "versions")) + job.quarantine.read().count()
        == odd.raw_orders.count()
    )


def test_order_items_are_buffered_until_their_order_arrives(spark, odd, tmp_path):
    job = ItemRelease(spark, str(tmp_path))
    released = run_with_crash_recovery(
        job, in_thirds(odd.raw_orders), in_thirds(odd.raw_order_items)
    )
    assert released == query_expected_rows(odd, streams_sql.RELEASED_ITEMS)
    assert sorted(values(job.waiting(), "order_id")) == [-1, 11, 11, 104, 104]


def test_batch_does_not_rewrite_buffered_items_and_compaction_drops_released_items(
    spark, tmp_path
):
    job = ItemRelease(spark, str(tmp_path))
    job.held.compact_every = 4

    def run_batch(batch_id, orders, items):
        orders = create_df(spark, zip(orders), "order_id long")
        items = create_df(
            spark,
            [(order_id, 1, "A", 1, "1", None) for order_id in items],
            "raw_order_items",
        )
        job.write_batch(job.transform(orders, items), batch_id)
        written_df = spark.read.parquet(
            f"{tmp_path}/waiting/batches_{batch_id}_{batch_id}-*"
        )
        return sorted(values(written_df, "order_id")), sorted(
            values(job.result(), "order_id")
        )

    assert run_batch(0, [], [1, 1, 2]) == ([1, 1, 2], [])
    assert run_batch(1, [9], [3]) == ([3], [])
    assert run_batch(2, [1], [9]) == ([], [1, 1, 9])
    assert run_batch(3, [1, 3], []) == run_batch(3, [1, 3], []) == ([], [1, 1, 3, 9])
    assert values(job.held.read(), "order_id") == [2]


def test_streaming_load_of_three_feeds_matches_batch_load(spark, odd, tmp_path):
    job = ReferenceLoad(spark, str(tmp_path))
    run_with_crash_recovery(job, *map(in_thirds, odd.raw))
    batch_queries = (
        loading_sql.LOADED_CUSTOMERS,
        loading_sql.LOADED_ORDERS,
        loading_sql.LOADED_ORDER_ITEMS,
    )
    assert [to_multiset(df) for df in job.tables()] == [
        query_expected_rows(odd, sql) for sql in batch_queries
    ]
    assert sorted(values(job.held_back(ORDERS), "order_id")) == [21, 22, 42, 44, 49]
    assert values(job.held_back(ORDER_ITEMS).filter("order_id = 40"), "line_no") == [
        2,
        2,
    ]
    quarantine_counts = dict(
        collect_tuples(job.quarantine.read().groupBy("feed").count())
    )
    assert quarantine_counts == {"customers": 1, "orders": 6, "order_items": 9}


def test_child_rows_are_loaded_only_while_their_parent_exists(spark, tmp_path):
    job, seen = ReferenceLoad(spark, str(tmp_path)), ([], [], [])
    order_versions = [
        (5, 70, 2, "20240101", None, "1", None),
        (6, 70, 1, "20240102", None, "2", None),
    ]
    # Emails are synthetic. Customer 3 arrives after customer 1 but has an earlier source position, so it replaces it.
    batches = [
        ([], order_versions, [(70, 1, "A", 1, "1", "")]),
        ([(8, 1, "a@example.com", None, None, None, None)], [], []),
        ([(4, 3, "A@example.com", None, None, None, None)], [], []),
        (
            [(9, 2, "b@example.com", None, None, None, None)],
            [],
            [(70, 2, "B", 1, "1", ""), (70, 1, "A", 2, "1", "")],
        ),
    ]

    def create_feeds(records):
        return Frames(
            *(
                create_df(spark, rows, f"raw_{table.name}")
                for table, rows in zip(TABLES, records)
            )
        )

    row_counts = []
    for batch_id, records in enumerate(batches):
        job.write_batch(job.transform(*create_feeds(records)), batch_id)
        seen = [old + new for old, new in zip(seen, records)]
        row_counts.append([df.count() for df in job.tables()])
    assert row_counts == [[0, 0, 0], [1, 1, 1], [1, 0, 0], [2, 1, 1]]
    assert table_violations(job.tables()).isEmpty()
    expected_orders = cleaning.clean_orders(
        create_feeds(seen).orders, job.tables().customers
    )
    assert to_multiset(job.tables().orders) == to_multiset(
        expected_orders.select(*ORDERS.columns)
    )


def test_tables_match_batch_load_after_each_micro_batch_with_superseded_records(
    spark, tmp_path, monkeypatch
):
    randrange = random.Random(3).randrange
    # Emails are synthetic. Source positions decrease so that later batches supersede already loaded customers.
    feeds = {
        "raw_customers": [
            (-n, randrange(12), f"{randrange(10)}@example.com", None, None, None, None)
            for n in range(24)
        ],
        "raw_orders": [
            (n * 7 % 80, randrange(40), randrange(12), "20240101", None, str(n), None)
            for n in range(80)
        ],
        "raw_order_items": [
            (randrange(40), randrange(3), "A", 1, "1112x"[randrange(5)], None)
            for _ in range(240)
        ],
    }
    job = ReferenceLoad(spark, str(tmp_path / "job"))
    for table in (*job.records.values(), *job.states.values()):
        table.compact_every = 2
    batch_queries = (
        loading_sql.LOADED_CUSTOMERS,
        loading_sql.LOADED_ORDERS,
        loading_sql.LOADED_ORDER_ITEMS,
    )
    for batch_id, max_keys in ((0, 0), (1, 1_000), (1, 0), (2, 1_000), (3, 0)):
        monkeypatch.setattr(load, "MAX_KEYS_BY_NAME", max_keys)
        seen = {
            name: rows[: len(rows) // 4 * (batch_id + 1)]
            for name, rows in feeds.items()
        }
        batch_dfs = (
            create_df(spark, seen[name][-len(rows) // 4 :], name)
            for name, rows in feeds.items()
        )
        job.write_batch(job.transform(*batch_dfs), batch_id)
        seen_dir = write_dataset(tmp_path / "seen", **seen)
        assert [to_multiset(df) for df in job.tables()] == [
            to_multiset(run_sql(seen_dir, sql)) for sql in batch_queries
        ]
    invalid_items = cleaning.unusable_order_items(
        create_df(spark, feeds["raw_order_items"], "raw_order_items")
    )
    raw_json = to_json(struct(*ORDER_ITEMS.columns))
    assert to_multiset(job.quarantine.read()) == to_multiset(
        invalid_items.select(lit("order_items"), raw_json, "reason")
    )


def test_daily_metrics_with_compaction_in_replayed_batch(spark, odd, tmp_path):
    job = DailyMetrics(spark, str(tmp_path))
    job.ledger.versions.compact_every = 2
    assert run_with_crash_recovery(
        job, in_thirds(odd.raw_orders)
    ) == query_expected_rows(odd, streams_sql.CURRENT_DAILY_METRICS)


def test_top_customers(spark, odd, tmp_path):
    job = TopCustomers(spark, str(tmp_path), odd.stored_customers, odd.stored_orders)
    assert run_with_crash_recovery(
        job, in_thirds(odd.raw_orders)
    ) == query_expected_rows(odd, streams_sql.CURRENT_TOP_CUSTOMERS)


def test_top_skus(spark, odd, tmp_path):
    job = TopSkus(spark, str(tmp_path))
    assert run_with_crash_recovery(
        job, in_thirds(odd.raw_order_items)
    ) == query_expected_rows(odd, streams_sql.CURRENT_TOP_SKUS)


def test_quality_alerts(spark, odd, tmp_path):
    known_customer_ids = odd.raw_customers.select("customer_id").union(
        odd.stored_customers.select("customer_id")
    )
    job = QualityAlerts(spark, str(tmp_path), known_customer_ids)
    assert run_with_crash_recovery(
        job, in_thirds(odd.raw_orders)
    ) == query_expected_rows(odd, streams_sql.DAILY_QUALITY)


def test_order_correction_reassigns_spend_and_stale_version_is_ignored(
    spark, odd, tmp_path
):
    job = TopCustomers(
        spark,
        str(tmp_path),
        odd.stored_customers,
        odd.stored_orders.filter("order_id = 10"),
    )
    job.prepare()
    rankings = [collect_tuples(job.result().select("customer_id", "lifetime_spend"))]
    for batch_id, (src_pos, customer_id, amount) in enumerate(
        [(5, 2, "7"), (4, 3, "99"), (6, 4, "0")]
    ):
        batch_df = create_df(
            spark,
            [(src_pos, 10, customer_id, "20240101", None, amount, None)],
            "raw_orders",
        )
        job.write_batch(batch_df, batch_id)
        rankings.append(
            collect_tuples(job.result().select("customer_id", "lifetime_spend"))
        )
    assert rankings == [[(1, 10)], [(2, 7)], [(2, 7)], [(4, 0)]]


def test_top_skus_promotes_unchanged_sku_when_a_top_sku_drops(spark, tmp_path):
    job = TopSkus(spark, str(tmp_path), n=2)
    batches = [
        {"a": 9, "b": 7, "c": 5, "d": 1},
        {"d": 6},
        {"a": -4, "d": -2},
        {"a": -1},
    ]
    rankings = []
    for batch_id, units_by_sku in enumerate(batches):
        items = [
            (batch_id, 1, sku, quantity, "1", None)
            for sku, quantity in units_by_sku.items()
        ]
        job.write_batch(create_df(spark, items, "raw_order_items"), batch_id)
        rankings.append("".join(values(job.result(), "sku")))
    assert rankings == ["ab", "ab", "ba", "bc"]


def test_file_stream_discovers_files_in_delivery_subfolders(spark, tmp_path):
    job = OrderFileIngest(spark, str(tmp_path / "job"))
    line = (
        '{"order_id": 1, "customer_id": 2, "order_ts": "20240101", "total_amount": 3}'
    )
    for delivery in ("web", "shop 1+2"):
        (tmp_path / "inbox" / delivery).mkdir(parents=True)
        (tmp_path / "inbox" / delivery / "a.jsonl").write_text(line)
    job.start(
        order_file_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
    ).awaitTermination()
    assert sorted(values(job.result(), "delivery")) == ["shop 1+2", "web"]


def test_merged_table_is_idempotent_on_replay_and_cleans_up_old_folders(
    spark, tmp_path
):
    schema = struct_of(name=TEXT, total=COUNT)
    table = StreamTable(
        spark, str(tmp_path), schema, partial(sum_by, keys=["name"]), compact_every=2
    )
    for batch_id in [0, 0, 1, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10]:
        table.add(batch_id, create_df(spark, [("a", 10**batch_id)], schema))
        assert collect_tuples(table.read()) == [("a", int("1" * (batch_id + 1)))]
    assert collect_tuples(table.read(before=9)) == [("a", 111_111_111)]
    retained_folders = sorted(
        path.name.split("-")[0] for path in Path(tmp_path).glob("batches_*")
    )
    assert retained_folders == [
        "batches_0_7",
        "batches_10_10",
        "batches_8_8",
        "batches_8_9",
        "batches_9_9",
    ]


def test_folder_count_is_bounded_across_instances_and_previous_run_folders_are_listed(
    spark, tmp_path, monkeypatch
):
    schema = struct_of(total=COUNT)

    def overwrite_per_batch(batch_ids):
        for batch_id in batch_ids:
            table = StreamTable(spark, str(tmp_path), schema, compact_every=2)
            table.replace(batch_id, create_df(spark, [(batch_id,)], schema))
        return table

    assert overwrite_per_batch(range(12)).retired_folders() == []
    first_run_folders = {str(path) for path in tmp_path.glob("**/batches_*")}
    assert len(first_run_folders) == 2 * 4

    # Simulate a process restart by clearing the in-memory state.
    monkeypatch.setattr(tables, "_written", {})
    table = overwrite_per_batch(range(12, 20))
    assert set(table.retired_folders()) == first_run_folders and collect_tuples(
        table.read()
    ) == [(19,)]


def test_bom_prefixed_line_is_quarantined_regardless_of_position(spark, tmp_path):
    line_template = (
        '{"order_id": %d, "customer_id": 2, "order_ts": "20240101", "total_amount": 3}'
    )
    delivery = "поставка" * 25
    jsonl_rows = [
        (n, delivery, "a", "\ufeff" * (n < 6) + line_template % n) for n in range(7)
    ]
    job = OrderFileIngest(spark, str(tmp_path))
    loaded_df = replay(
        job, build_text_backlog(create_df(spark, jsonl_rows, "order_jsonl_lines"))
    )
    assert collect_tuples(loaded_df.select("delivery", "order_id")) == [(delivery, 6)]
    assert values(job.quarantine.read(), "reason") == ["broken line"] * 6
