"""Tests for changes to populated tables: file rewrites, constraint enforcement and atomicity on failure."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from orderloom.analytics.sales import daily_totals
from orderloom.plans import catalog, incremental
from orderloom.plans.edits import Delete, Insert, Update, apply_changes
from orderloom.plans.remediation import AUDIT, remediate
from orderloom.plans.saved_metrics import save_daily_metrics
from orderloom.queries.warehouses import stored_warehouse
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES
from orderloom.sources import buckets
from tests.support import (
    to_multiset,
    collect_warehouse_rows,
    failing_once,
    create_df,
    collect_tuples,
    utc,
    values,
)


def generate_customers(spark, start_id, end_id, files=1, name="old"):
    rows = [(n, None, name, None, None, True) for n in range(start_id, end_id)]
    return create_df(spark, rows, "stored_customers").repartitionByRange(
        files, "customer_id"
    )


def get_customer_files(warehouse):
    return set(warehouse.read("customers").inputFiles())


def test_upsert_rewrites_only_affected_bucket(spark, warehouse):
    warehouse.replace(CUSTOMERS, generate_customers(spark, 0, 120, files=12))
    original_files = get_customer_files(warehouse)
    for upsert_count, customer_id in enumerate([5, 77], 1):
        incoming_df = generate_customers(
            spark, customer_id, customer_id + 1, name="new"
        )
        merged_df = incremental.upsert(warehouse, CUSTOMERS, incoming_df, incoming_df)
        assert dict(collect_tuples(merged_df.groupBy("action").count())) == {
            "updated": 1,
            "unchanged": 119,
        }
        assert len(original_files & get_customer_files(warehouse)) == 12 - upsert_count
    names_by_id = dict(
        collect_tuples(warehouse.read("customers").select("customer_id", "full_name"))
    )
    assert names_by_id == {n: "new" if n in (5, 77) else "old" for n in range(120)}
    assert warehouse.read("customers").count() == 120


def test_adjacent_files_share_bucket_when_max_buckets_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_BUCKETS", 5)
    warehouse.replace(CUSTOMERS, generate_customers(spark, 0, 90, files=30))
    original_files = get_customer_files(warehouse)
    Update(CUSTOMERS, {"full_name": "'new'"}, "customer_id = 0").apply(warehouse)
    assert len(original_files & get_customer_files(warehouse)) == 20
    assert sorted(values(warehouse.read("customers"), "customer_id")) == list(range(90))


def test_small_appends_are_compacted_without_rewriting_original_files(
    spark, warehouse, monkeypatch
):
    warehouse.replace(CUSTOMERS, generate_customers(spark, 0, 500, files=2))
    monkeypatch.setattr(
        buckets, "MAX_GLOB_LENGTH", len(warehouse.folder_of(CUSTOMERS)) + 130
    )
    original_files = get_customer_files(warehouse)
    for customer_id in range(500, 512):
        warehouse.append(
            warehouse.stage(
                CUSTOMERS, generate_customers(spark, customer_id, customer_id + 1)
            )
        )
    assert sorted(values(warehouse.read("customers"), "customer_id")) == list(
        range(512)
    )
    assert (
        original_files < get_customer_files(warehouse)
        and len(get_customer_files(warehouse)) <= 8
    )
    active_paths = " ".join(get_customer_files(warehouse))
    assert not any(
        folder.rpartition("/")[2] in active_paths
        for folder in warehouse.retired_folders(CUSTOMERS)
    )


def test_append_is_atomic_across_tables_and_retryable(odd):
    warehouse = stored_warehouse(odd)
    extract = odd.raw._replace(customers=odd.raw_customers.filter("customer_id > 29"))
    before = collect_warehouse_rows(warehouse)
    for table in TABLES:
        with failing_once(warehouse, "attach", table), pytest.raises(OSError):
            incremental.append_extract(warehouse, extract)
        assert collect_warehouse_rows(warehouse) == before
    assert sorted(
        values(incremental.append_extract(warehouse, extract), "rows_after")
    ) == [15, 19, 30]


@pytest.mark.parametrize("step", ["stage", "attach"])
def test_delete_is_atomic_and_retryable(odd, step):
    warehouse = stored_warehouse(odd)
    change = Delete(CUSTOMERS, "customer_id = 2")
    before = collect_warehouse_rows(warehouse)
    with failing_once(warehouse, step, CUSTOMERS), pytest.raises(OSError):
        change.apply(warehouse)
    assert collect_warehouse_rows(warehouse) == before
    assert collect_tuples(apply_changes(warehouse, [change])) == [
        (1, "applied", 9, 12, 19)
    ]


def test_change_is_rejected_by_first_violated_constraint(spark, odd):
    def create_order_df(order_id, customer_id, status="placed", amount=Decimal(1)):
        return create_df(
            spark,
            [(order_id, customer_id, utc("2024-01-01"), status, amount, None)],
            "stored_orders",
        )

    item_df = create_df(
        spark, [(500, 1, "A", 1, Decimal(1), None)], "stored_order_items"
    )
    new_customer_df = create_df(spark, [(50,)], "customer_id int")
    cases = [
        (Insert({ORDERS: create_order_df(10, 404, "lost", None)}), "not_null"),
        (Insert({ORDERS: create_order_df(10, 404, "lost")}), "check"),
        (Insert({ORDERS: create_order_df(10, 404)}), "primary_key"),
        (
            Insert({ORDER_ITEMS: item_df, ORDERS: create_order_df(500, 50)}),
            "foreign_key",
        ),
        (Update(CUSTOMERS, {"country_code": "'DEU'"}, "customer_id = 6"), "check"),
        (Update(CUSTOMERS, {"customer_id": "7"}, "customer_id = 6"), "primary_key"),
        (Update(CUSTOMERS, {"customer_id": "60"}, "customer_id = 1"), "foreign_key"),
        (Update(ORDERS, {"customer_id": "404"}, "order_id = 10"), "foreign_key"),
        (Update(ORDERS, {"status": "'lost'"}, "false"), "applied"),
    ]
    warehouse = stored_warehouse(odd)
    log_df = apply_changes(warehouse, [change for change, _ in cases])
    assert collect_tuples(log_df) == [
        (change_no, outcome, 10, 15, 28)
        for change_no, (_, outcome) in enumerate(cases, 1)
    ]
    assert collect_warehouse_rows(warehouse) == [to_multiset(df) for df in odd.stored]

    valid_changes = [
        Insert(
            {
                ORDER_ITEMS: item_df,
                ORDERS: create_order_df(500, 50),
                CUSTOMERS: new_customer_df,
            }
        ),
        # Customers 6 and 7 have no orders, so they can swap IDs. Neither update sets customer 2's uppercase email.
        Update(
            CUSTOMERS, {"customer_id": 13 - col("customer_id")}, "customer_id IN (6, 7)"
        ),
        Update(
            CUSTOMERS,
            {"full_name": "'Ann'", "customer_id": "customer_id"},
            "customer_id = 2",
        ),
    ]
    assert collect_tuples(apply_changes(warehouse, valid_changes)) == [
        (change_no, "applied", 11, 16, 29) for change_no in (1, 2, 3)
    ]
    changed_df = (
        warehouse.read("customers")
        .filter("customer_id IN (2, 7, 50)")
        .select("full_name", "is_active")
    )
    assert to_multiset(changed_df) == to_multiset(
        [("Ann", False), ("Never Orders", True), (None, True)]
    )
    with pytest.raises(ValueError, match="no column colour"):
        Update(CUSTOMERS, {"colour": "1"}).apply(warehouse)


def test_remediation_uses_latest_valid_value_and_is_idempotent(spark, odd):
    # The email addresses are synthetic.
    emails = [
        (1, 5, "old@example.com"),
        (2, 5, "New@Example.com"),
        (3, 5, "junk"),
        (4, 6, " a@b.cd"),
        (5, 7, "a@b.cd"),
    ]
    statuses = [
        (1, 17, "placed"),
        (2, 17, "shipped"),
        (3, 17, "Refunded"),
        (4, 20, "unknown"),
        (5, 21, "placed"),
    ]
    source_dfs = (
        create_df(spark, emails, "src_pos long, customer_id long, email string"),
        create_df(spark, statuses, "src_pos long, order_id long, status string"),
    )
    expected_changes = [
        ("customers", 5, None, None, "new@example.com"),
        ("orders", 17, None, "unknown", "shipped"),
        ("order_items", 15, 9, "0.00", "20.00"),
        ("order_items", 17, 1, "-1.00", "20.00"),
    ]
    warehouse = stored_warehouse(odd)
    assert to_multiset(remediate(warehouse, *source_dfs)) == to_multiset(
        expected_changes
    )
    remediated = collect_warehouse_rows(warehouse)
    assert [
        (rows - to_multiset(stored_df)).total()
        for rows, stored_df in zip(remediated, odd.stored)
    ] == [1, 1, 2]
    assert [rows.total() for rows in remediated] == [10, 15, 28] and (
        17,
        1,
        "A-1",
        -2,
        20,
        "Pots",
    ) in remediated[2]
    assert remediate(warehouse, *source_dfs).isEmpty()
    assert collect_warehouse_rows(warehouse) == remediated and to_multiset(
        warehouse.read(AUDIT.name)
    ) == to_multiset(expected_changes)
