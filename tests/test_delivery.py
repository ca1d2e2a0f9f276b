"""End-to-end tests of the sample delivery's load, views and report against hand-calculated expected values."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from orderloom.plans import catalog
from orderloom.plans.delivery import load_delivery
from orderloom.queries.warehouses import stored_warehouse
from orderloom.reporting.narrative import write_report
from orderloom.schema import TABLES
from orderloom.sources.warehouse import Warehouse
from tests.sample_delivery import write_delivery
from tests.support import (
    collect_warehouse_rows,
    failing_once,
    collect_tuples,
    utc,
    values,
)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("delivery"))


@pytest.fixture(scope="module")
def first_load(spark, delivery):
    warehouse = Warehouse.scratch(spark)
    catalog.reset(warehouse)
    # Create the views before loading to verify that they reflect later changes to their tables.
    catalog.create_views(warehouse)
    return warehouse, load_delivery(warehouse, delivery)


@pytest.fixture
def loaded(first_load):
    return first_load[0]


def test_loaded_row_counts(first_load):
    warehouse, report = first_load
    assert (
        report.status,
        report.customers_loaded,
        report.orders_loaded,
        report.order_items_loaded,
    ) == ("ok", 6, 7, 9)
    assert report.elapsed_seconds > 0
    assert [table.count() for table in warehouse.tables()] == [6, 7, 9]


def test_daily_metrics(loaded):
    assert collect_tuples(loaded.read("vw_daily_metrics")) == [
        (date(2025, 10, 29), 3, Decimal("461.66"), Decimal("153.89")),
        (date(2025, 11, 1), 2, 0, 0),
        (date(2025, 11, 3), 2, Decimal("127.35"), Decimal("63.68")),
    ]


def test_top_customers_and_skus(loaded):
    customers_df = loaded.read("vw_top_customers")
    assert values(customers_df, "customer_id") == [62, 21, 90, 58, 47]
    assert list(map(str, values(customers_df, "lifetime_spend"))) == [
        "512.00",
        "64.80",
        "27.35",
        "18.46",
        "-33.60",
    ]
    assert values(customers_df, "email")[1::2] == [None, "odile.marchetti@example.org"]
    assert [
        (sku, str(revenue), units)
        for sku, revenue, units in collect_tuples(loaded.read("vw_top_skus"))
    ] == [
        ("SPADE-ASH", "390.00", 10),
        ("TWINE-50", "100.00", 25),
        ("SEED-KALE", "53.20", 22),
        ("BULB-TULIP", "18.46", 2),
        ("CATALOGUE", "0.00", 25),
        ("CLOCHE", "0.00", 0),
    ]


def test_quality_views(loaded):
    assert loaded.read("vw_dq_duplicate_customers").isEmpty()
    assert loaded.read("vw_dq_orphaned_orders").isEmpty()
    assert sorted(
        collect_tuples(
            loaded.read("vw_dq_invalid_order_items").select(
                "order_id", "line_no", "reason"
            )
        )
    ) == [
        (7312, 5, "invalid unit_price"),
        (7341, 1, "invalid quantity"),
    ]
    assert sorted(collect_tuples(loaded.read("vw_dq_invalid_order_status"))) == [
        (7312, 62, utc("2025-10-29 00:00"), "unknown"),
        (7360, 62, utc("2025-11-03 23:59:59"), "unknown"),
    ]


def test_report_contains_expected_metrics(loaded, tmp_path):
    lines_df = write_report(loaded, str(tmp_path / "report.md"))
    text = Path(tmp_path, "report.md").read_text(encoding="utf-8")
    assert values(lines_df.orderBy("line_no"), "line") == text.splitlines()
    for phrase in (
        "From 2025-10-29 to 2025-11-03, **7** orders on 3 days brought in **589.01**",
        "2025-11-03 | 2 | 127.35 | 63.68",
        "Quality findings number **4**",
        "The top two customers hold **97.9%**",
        "SPADE-ASH alone earns **69.4%**",
        "Days without orders or revenue: **4**, including 2025-10-30 and 2025-11-02",
        "SKUs that earned nothing: **2**",
        "Customers without an email: **1**, including 21.",
    ):
        assert phrase in text


def test_duplicate_load_fails_and_leaves_tables_unchanged(loaded, delivery):
    report = load_delivery(loaded, delivery)
    assert report.status == "failed" and "customers: primary_key (6" in report.cause
    assert [table.count() for table in loaded.tables()] == [6, 7, 9]


def test_parse_errors_fail_load_even_in_rows_that_would_be_dropped(warehouse, tmp_path):
    delivery = write_delivery(
        tmp_path,
        orders=[(1, 999, "11:30:00", "placed", 1)],
        order_items=[(404, 1, "short")],
    )
    report = load_delivery(warehouse, delivery)
    assert (report.status, report.orders_loaded) == ("failed", None)
    assert "orders: unreadable time" in report.cause
    assert "order_items: broken line" in report.cause and "lines.csv" in report.cause
    assert all(table.isEmpty() for table in warehouse.tables())


def test_missing_file_fails_load(warehouse, delivery):
    report = load_delivery(
        warehouse, replace(delivery, orders=f"{delivery.orders}.gone")
    )
    assert report.status == "failed" and report.cause.endswith("purchases.jsonl.gone")


def test_constraints_skip_dropped_rows_and_child_violation_leaves_parent_tables_empty(
    warehouse, tmp_path
):
    delivery = write_delivery(
        tmp_path,
        customers=[(47, "ruta@example.lt", "Dropped Duplicate", "", "TOO LONG", "")],
        orders=[(7305, 999, None, "placed", "free")],
        order_items=[(7326, 1, "", 1, "1", ""), (7305, 2, "X", 1, "1e10", "")],
    )
    report = load_delivery(warehouse, delivery)
    assert (
        report.cause
        == 'order_items: unit_price_not_null (1, such as {"order_id":7305,"line_no":2})'
    )
    assert all(table.isEmpty() for table in warehouse.tables())


@pytest.mark.parametrize("filled", [False, True])
def test_storage_failure_on_any_table_is_reported_rolled_back_and_retryable(
    warehouse, odd, delivery, filled
):
    warehouse = stored_warehouse(odd) if filled else warehouse
    catalog.create_tables(warehouse)
    before = collect_warehouse_rows(warehouse)
    for table in TABLES:
        with failing_once(warehouse, "attach", table):
            report = load_delivery(warehouse, delivery)
        assert (report.status, report.cause, report.retry) == (
            "failed",
            "storage is down",
            True,
        )
        assert collect_warehouse_rows(warehouse) == before
    assert load_delivery(warehouse, delivery).status == "ok"
    assert [
        (new - old).total()
        for old, new in zip(before, collect_warehouse_rows(warehouse))
    ] == [6, 7, 9]
