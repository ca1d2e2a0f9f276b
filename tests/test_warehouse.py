"""Tests for the side effects of load and maintenance operations on warehouse state."""

from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from orderloom.analytics.sales import daily_totals
from orderloom.operators.constraints import ConstraintError
from orderloom.plans import catalog, cleaning, incremental, maintenance
from orderloom.plans.saved_metrics import save_daily_metrics
from orderloom.queries import loading_sql
from orderloom.queries.warehouses import reporting_warehouse, stored_warehouse
from orderloom.schema import CUSTOMERS, ORDERS, TABLES
from orderloom.sources.warehouse import Warehouse
from tests import odd_rows
from tests.support import (
    to_multiset,
    collect_warehouse_rows,
    create_df,
    collect_tuples,
    utc,
    values,
)

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
LOADED_TABLES_SQL = (
    loading_sql.LOADED_CUSTOMERS,
    loading_sql.LOADED_ORDERS,
    loading_sql.LOADED_ORDER_ITEMS,
)


@pytest.fixture(autouse=True)
def input_stays_untouched(odd_dir):
    before = {path: path.read_bytes() for path in Path(odd_dir).iterdir()}
    yield
    assert {path: path.read_bytes() for path in Path(odd_dir).iterdir()} == before


def test_reset_is_idempotent_and_leaves_empty_typed_tables(odd):
    warehouse = reporting_warehouse(odd)
    catalog.create_views(warehouse)
    assert warehouse.view_names() == sorted(view.name for view in catalog.VIEWS)
    for _ in range(2):
        catalog.reset(warehouse)
        assert warehouse.view_names() == []
        assert [
            (df.schema.simpleString(), df.count()) for df in warehouse.tables()
        ] == [(table.schema.simpleString(), 0) for table in TABLES]


def test_rejects_sql_injection_in_name_and_allows_special_characters_in_location(
    spark, odd, tmp_path
):
    with pytest.raises(ValueError):
        Warehouse(spark, "x`; DROP DATABASE y")
    warehouse = Warehouse(spark, "oddly_placed", str(tmp_path / "it's 100%, here"))
    for _ in range(2):
        warehouse.append(warehouse.stage(CUSTOMERS, odd.stored_customers, "first"))
    assert warehouse.labels_of(CUSTOMERS) == {"first"}
    assert to_multiset(warehouse.read("customers")) == to_multiset(
        odd_rows.STORED_CUSTOMERS * 2
    )


def test_validate_and_append_checks_foreign_keys_against_existing_rows(spark, odd):
    warehouse = stored_warehouse(odd)

    def append_order(order_id, customer_id):
        raw_df = create_df(
            spark,
            [(order_id, customer_id, "20240101", "placed", "1.005", "X")],
            ORDERS.feed_schema,
        )
        incremental.validate_and_append(
            warehouse,
            [warehouse.stage(ORDERS, cleaning.conform_to_schema(raw_df, ORDERS))],
        )

    append_order(500, 6)
    with pytest.raises(
        ConstraintError, match="orders: foreign_key.*orders: primary_key"
    ):
        append_order(500, 404)
    appended_df = warehouse.read("orders").filter("order_id = 500")
    assert collect_tuples(appended_df) == [
        (500, 6, utc("2024-01-01"), "placed", Decimal("1.01"), "X  ")
    ]


def test_append_without_conflicts_is_idempotent(odd):
    warehouse = stored_warehouse(odd)
    extract = odd.raw._replace(
        customers=odd.raw_customers.filter("customer_id BETWEEN 30 AND 39")
    )
    first_run = sorted(collect_tuples(incremental.append_extract(warehouse, extract)))
    assert first_run == [
        ("customers", 5, 0, 15),
        ("order_items", 2, 0, 30),
        ("orders", 4, 0, 19),
    ]
    second_run = sorted(collect_tuples(incremental.append_extract(warehouse, extract)))
    assert second_run == [
        (name, incoming, incoming, total) for name, incoming, _, total in first_run
    ]


def test_upsert_is_idempotent_and_keeps_daily_metrics_consistent(odd):
    warehouse = stored_warehouse(odd)
    save_daily_metrics(warehouse)
    assert set(values(incremental.upsert_extract(warehouse, odd.raw), "action")) == {
        "inserted",
        "updated",
        "unchanged",
    }
    first_snapshot = collect_warehouse_rows(warehouse), to_multiset(
        warehouse.read("daily_metrics")
    )
    assert first_snapshot[1] == to_multiset(daily_totals(warehouse.read("orders")))
    assert set(values(incremental.upsert_extract(warehouse, odd.raw), "action")) == {
        "unchanged"
    }
    assert (
        collect_warehouse_rows(warehouse),
        to_multiset(warehouse.read("daily_metrics")),
    ) == first_snapshot


def test_cascade_delete_removes_only_matching_and_dependent_rows(odd):
    warehouse = stored_warehouse(odd)
    maintenance.cascade_delete(warehouse, CUSTOMERS, "NOT is_active")
    deleted_df = maintenance.cascade_delete(warehouse, ORDERS, col("order_id") == 23)
    assert to_multiset(deleted_df) == to_multiset(
        [("orders", 1, 23, None), ("order_items", 1, 23, 1)]
    )
    deleted_order_ids = {14, 15, 16, 21, 23}
    assert collect_warehouse_rows(warehouse) == [
        to_multiset([row for row in odd_rows.STORED_CUSTOMERS if row[0] not in (2, 5)]),
        to_multiset(
            [row for row in odd_rows.STORED_ORDERS if row[0] not in deleted_order_ids]
        ),
        to_multiset(
            [
                row
                for row in odd_rows.STORED_ORDER_ITEMS
                if row[0] not in deleted_order_ids
            ]
        ),
    ]


def test_merge_duplicate_customers_preserves_all_orders(odd):
    warehouse = stored_warehouse(odd)
    maintenance.merge_duplicate_customers(warehouse)
    duplicate_ids = (2, odd_rows.LARGE_INT)
    assert collect_warehouse_rows(warehouse)[:2] == [
        to_multiset(
            [row for row in odd_rows.STORED_CUSTOMERS if row[0] not in duplicate_ids]
        ),
        to_multiset(
            [
                (order_id, 1 if customer_id in duplicate_ids else customer_id, *rest)
                for order_id, customer_id, *rest in odd_rows.STORED_ORDERS
            ]
        ),
    ]
