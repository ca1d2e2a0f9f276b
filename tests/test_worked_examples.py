"""Check query results and schemas against hand-computed expectations for edge cases.

All names and email addresses are synthetic, and malformed values are intentional.
"""

from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampType

from orderloom.plans import catalog
from orderloom.plans.refresh import full_refresh
from orderloom.queries import feed_quality, files, sales, table_quality
from orderloom.reporting.document import REPORT_DATA
from orderloom.sources.dataset import Dataset
from tests.support import (
    SCHEMAS,
    to_multiset,
    collect_warehouse_rows,
    utc,
    write_dataset,
)

TYPE_CONVERTERS = {
    DateType: date.fromisoformat,
    DecimalType: lambda value: Decimal(str(value)),
    TimestampType: utc,
}


def cast_rows(rows, schema):
    converters = [
        TYPE_CONVERTERS.get(type(field.dataType), lambda value: value)
        for field in schema
    ]
    return [
        tuple(
            None if v is None else convert(v)
            for convert, v in zip(converters, row, strict=True)
        )
        for row in rows
    ]


def assert_result(result, expected_ddl, expected_rows):
    schema = StructType.fromDDL(expected_ddl)
    assert result.schema.simpleString() == schema.simpleString()
    assert to_multiset(result) == to_multiset(cast_rows(expected_rows, schema))


@pytest.fixture
def folder_of(tmp_path):
    folders = (tmp_path / str(index) for index in count())
    return lambda **tables: write_dataset(
        next(folders),
        **{name: cast_rows(rows, SCHEMAS[name]) for name, rows in tables.items()},
    )


@pytest.fixture
def run(spark, folder_of):
    return lambda query, **tables: query(spark, folder_of(**tables))


def customer(customer_id, signup_date=None, country=None):
    return (customer_id, None, None, signup_date, country, None)


def order(
    order_id, customer_id=1, at="2024-01-01", amount=1, status="placed", currency=None
):
    return (order_id, customer_id, at, status, amount, currency)


def line(order_id, line_no, sku="A", quantity=1, price=1, category=None):
    return (order_id, line_no, sku, quantity, price, category)


def raw_customer(src_pos, customer_id, email=None, signup_date=None, country=None):
    return (src_pos, customer_id, email, None, signup_date, country, None)


def raw_order(
    src_pos,
    order_id,
    customer_id=1,
    at="2024-01-01",
    amount="1",
    status="placed",
    currency=None,
):
    return (src_pos, *order(order_id, customer_id, at, amount, status, currency))


def raw_line(order_id, line_no, sku="A", quantity=1, price="1", category=None):
    return line(order_id, line_no, sku, quantity, price, category)


# Customers 1 and 2 share an email, and customer 4 is the second without a valid email. Order 10 appears three times.
EXTRACT = {
    "raw_customers": [
        raw_customer(1, 1, "A@x.org"),
        raw_customer(2, 2, "a@x.org"),
        raw_customer(3, None, "a@x"),
        raw_customer(4, 4),
    ],
    "raw_orders": [
        raw_order(1, 10, 1, amount="9"),
        raw_order(2, 10, 1, "2024-01-02T00:30:00+01:00", "0.015"),
        raw_order(3, 10, 2, amount="5"),
        raw_order(4, 11, 1, amount="0.03"),
        raw_order(5, 11, 1, "never"),
        raw_order(6, 12, 4, amount="-7"),
        raw_order(7, 13, None),
    ],
    "raw_order_items": [
        raw_line(10, 1, price="2"),
        raw_line(10, 1, price="-2.00"),
        raw_line(10, 2),
        raw_line(10, 2, category="x"),
        raw_line(10, None),
        raw_line(None, 1),
        raw_line(13, 1),
    ],
}


def test_full_refresh(spark, warehouse, folder_of):
    raw = Dataset(spark, folder_of(**EXTRACT)).raw
    assert_result(
        full_refresh(warehouse, raw),
        "date date, orders_count long, total_revenue decimal(22,2), average_order_value decimal(12,2)",
        [("2024-01-01", 2, 0.05, 0.03)],
    )
    assert warehouse.view_names() == sorted(view.name for view in catalog.VIEWS)
    assert (
        warehouse.read("vw_dq_duplicate_customers").isEmpty()
        and warehouse.read("vw_dq_orphaned_orders").isEmpty()
    )
    part_files = sorted(
        Path(warehouse.folder_of(REPORT_DATA).removeprefix("file:")).glob("part-*")
    )
    report = "".join(path.read_text() for path in part_files)
    assert report.count("#### ") == 7 and "2024-01-01 | 2 | 0.05 | 0.03" in report
    first_snapshot = collect_warehouse_rows(warehouse)
    full_refresh(warehouse, raw)
    assert collect_warehouse_rows(warehouse) == first_snapshot and [
        rows.total() for rows in first_snapshot
    ] == [1, 2, 1]


def test_customer_orders(run):
    customer_row = (1, "a@x.org", "A", "2020-02-29", "NA", None)
    orders = [order(5, 1, status="cancelled"), order(6, 3)]
    assert_result(
        run(
            sales.customer_orders,
            stored_customers=[customer_row, customer(2)],
            stored_orders=orders,
        ),
        "order_id long, customer_id long, order_ts timestamp, status string,"
        "total_amount decimal(12,2), currency string,"
        "email string, full_name string, signup_date date, country_code string, is_active boolean",
        [(*orders[0], *customer_row[1:])],
    )


def test_daily_order_trends(run):
    orders = [
        order(1, at="2024-01-01 23:59:59", amount=5),
        order(2, amount=-1),
        order(3, at="2024-01-08", amount=10),
    ]
    assert_result(
        run(sales.daily_order_trends, stored_orders=orders),
        "date date, orders_count long, total_revenue decimal(22,2), orders_7d long, revenue_7d decimal(22,2),"
        "revenue_change decimal(22,2), running_revenue decimal(22,2)",
        [
            ("2024-01-01", 2, 4, 2, 4, None, 4),
            *((f"2024-01-0{day}", 0, 0, 2, 4, None, 4) for day in range(2, 8)),
            ("2024-01-08", 1, 10, 1, 10, 6, 14),
        ],
    )


def test_net_revenue_by_currency(run):
    statuses = [
        "placed",
        "processing",
        "shipped",
        "cancelled",
        "refunded",
        "unknown",
        "Placed",
    ]
    orders = [
        order(n, 1, "2024-01-31 23:59:59", 2**n, status)
        for n, status in enumerate(statuses)
    ]
    assert_result(
        run(
            sales.net_revenue_by_currency,
            stored_orders=[*orders, order(9, at="2024-02-01", currency="eur")],
        ),
        "month date, currency string, orders_count long, gross_revenue decimal(22,2), net_revenue decimal(22,2),"
        "cancelled_amount decimal(22,2), refunded_amount decimal(22,2), unknown_amount decimal(22,2)",
        [
            ("2024-01-01", None, 7, 127, 7, 8, 16, 96),
            ("2024-02-01", "eur", 1, 1, 1, 0, 0, 0),
        ],
    )


def test_revenue_in_base_currency(run):
    rates = [
        (2, "EUR", "2024-01-02", 1.5),
        (1, "EUR", "2024-01-02", 9),
        (3, "EUR", "2024-01-03", 0),
    ]
    rates += [(4, "EUR", "2025-01-01", 9), (5, "USD", "2024-01-01", 2)]
    orders = [order(1, at="2024-01-01 23:59:59", currency="EUR")]
    orders += [
        order(n, at="2024-01-02", amount=0.01, currency=code)
        for n, code in enumerate(["EUR", "EUR", "USD"], 2)
    ]
    orders += [
        order(n, at="2024-12-31", amount=-0.01, currency=code)
        for n, code in enumerate(["EUR", "eur", None], 5)
    ]
    assert_result(
        run(sales.revenue_in_base_currency, stored_orders=orders, exchange_rates=rates),
        "date date, orders_count long, unconverted_orders long, base_revenue decimal(33,2)",
        [
            ("2024-01-01", 1, 1, 0),
            ("2024-01-02", 3, 0, 0.05),
            ("2024-12-31", 3, 2, -0.02),
        ],
    )


def test_spend_concentration(run):
    expected_ddl = (
        "customer_id long, lifetime_spend decimal(22,2), spend_rank long, cumulative_spend decimal(22,2),"
        "cumulative_share double"
    )
    customers = [customer(n) for n in (1, 2, 3, 4)]
    orders = [
        order(1, 2, amount=5),
        order(2, 1, amount=2),
        order(3, 1, amount=3),
        order(4, 3, amount=-2),
        order(5, 9),
    ]
    result = run(
        sales.spend_concentration, stored_customers=customers, stored_orders=orders
    )
    assert_result(
        result,
        expected_ddl,
        [(1, 5, 1, 5, 0.625), (2, 5, 2, 10, 1.25), (3, -2, 3, 8, 1.0)],
    )
    result = run(
        sales.spend_concentration,
        stored_customers=customers,
        stored_orders=[order(1, amount=0)],
    )
    assert_result(result, expected_ddl, [(1, 0, 1, 0, None)])


def test_signup_cohort_retention(run):
    customers = [customer(1, "2024-01-31"), customer(2, "2024-01-01"), customer(3)]
    orders = [
        order(1, 1, "2024-02-01"),
        order(2, 1, "2024-02-29"),
        order(3, 2, "2023-12-31 23:59:59"),
    ]
    orders += [order(4, 1), order(5, 2), order(6, 3), order(7, 9)]
    assert_result(
        run(
            sales.signup_cohort_retention,
            stored_customers=customers,
            stored_orders=orders,
        ),
        "cohort_month date, months_since int, cohort_size long, buyers long,"
        "total_revenue decimal(22,2), retention double",
        [
            ("2024-01-01", -1, 2, 1, 1, 0.5),
            ("2024-01-01", 0, 2, 2, 2, 1.0),
            ("2024-01-01", 1, 2, 1, 2, 0.5),
        ],
    )


def test_revenue_by_month_country_category(run):
    assert_result(
        run(
            sales.revenue_by_month_country_category,
            stored_customers=[customer(1), customer(2, country="de")],
            stored_orders=[order(1, 1), order(2, 2, "2024-02-01"), order(3, 9)],
            stored_order_items=[
                line(1, 1, "A", 2, 3),
                line(1, 2, "A", -1, 1, "Tea"),
                *(line(n, 1) for n in (2, 3, 4)),
            ],
        ),
        "level int, month date, country_code string, category string, total_revenue decimal(33,2), units_sold long,"
        "orders_count long, customers_count long",
        [
            (3, "2024-01-01", None, None, 6, 2, 1, 1),
            (3, "2024-01-01", None, "Tea", -1, -1, 1, 1),
            *((level, "2024-01-01", None, None, 5, 1, 1, 1) for level in (1, 2)),
            *((level, "2024-02-01", "de", None, 1, 1, 1, 1) for level in (2, 3)),
            (1, "2024-02-01", None, None, 1, 1, 1, 1),
            (0, None, None, None, 6, 2, 2, 2),
        ],
    )


def test_top_skus_per_category(run):
    # "dear" ranks first by revenue and "many" by units. "z" ties with ten SKUs and loses the tie-break in both rankings.
    items = [line(1, n, f"s{n}", 2, 5) for n in range(10)]
    items += [
        line(2, 1, "z", 2, 5),
        line(2, 2, "dear", 1, 99),
        line(2, 3, "many", 9, 0),
        line(2, 4, "z", -1, 1, "Tea"),
    ]
    assert_result(
        run(sales.top_skus_per_category, stored_order_items=items),
        "category string, sku string, total_revenue decimal(33,2), units_sold long, revenue_rank long, units_rank long",
        [
            (None, "dear", 99, 1, 1, 13),
            (None, "many", 0, 9, 13, 1),
            *((None, f"s{n}", 10, 2, n + 2, n + 2) for n in range(9)),
            ("Tea", "z", -1, -1, 1, 1),
        ],
    )


def test_reconcile_order_totals(run):
    assert_result(
        run(
            table_quality.reconcile_order_totals,
            stored_orders=[
                order(1, amount=4),
                order(2, amount=1.01),
                order(3, amount=0),
            ],
            stored_order_items=[
                line(1, 1, "A", 3, 2),
                line(1, 2, "A", -1, 2),
                line(2, 1),
                line(4, 1, price=7),
            ],
        ),
        "order_id long, finding string, total_amount decimal(12,2), line_count long, lines_amount decimal(33,2),"
        "difference decimal(33,2)",
        [
            (2, "amount differs", 1.01, 1, 1, 0.01),
            (3, "no lines", 0, 0, 0, 0),
            (4, "no order", None, 1, 7, -7),
        ],
    )


def test_double_submitted_orders(run):
    times = ["00:00", "00:00", "00:10", "00:20:00.000001", "00:20:01.9"]
    orders = [order(n, at=f"2024-01-01 {time}") for n, time in enumerate(times, 1)]
    orders += [
        order(6, at="2024-01-01 00:15", status="refunded"),
        order(7, currency="EUR"),
        order(8, 2),
    ]
    assert_result(
        run(table_quality.double_submitted_orders, stored_orders=orders),
        "order_id long, customer_id long, total_amount decimal(12,2), previous_order_id long, gap_seconds long",
        [(2, 1, 1, 1, 0), (3, 1, 1, 2, 600), (5, 1, 1, 4, 1)],
    )


def test_match_refunds_to_orders(run):
    orders = [
        order(1, at="2024-01-01 23:59"),
        order(9, at="2024-01-01 23:59"),
        order(2, at="2024-01-03"),
    ]
    orders += [
        order(3, at="2024-01-02", status="cancelled"),
        order(4, at="2024-01-02", currency="EUR"),
    ]
    refunds = {5: "2024-01-01 23:58", 6: "2024-01-01 23:59", 7: "2024-01-02 00:01"}
    orders += [
        order(order_id, at=ts, status="refunded") for order_id, ts in refunds.items()
    ]
    assert_result(
        run(table_quality.match_refunds_to_orders, stored_orders=orders),
        "order_id long, customer_id long, total_amount decimal(12,2), original_order_id long, days_between int",
        [(5, 1, 1, None, None), (6, 1, 1, 9, 0), (7, 1, 1, 9, 1)],
    )


def test_sku_catalog_conflicts(run):
    sku_categories = [
        ("A", "tea"),
        (" a", "Tea"),
        ("A", None),
        ("B", None),
        ("C", "Pots"),
        ("C", None),
        ("d", "X"),
        ("D", "X"),
    ]
    items = [
        line(1, n, sku, category=category)
        for n, (sku, category) in enumerate(sku_categories)
    ]
    assert_result(
        run(table_quality.sku_catalog_conflicts, stored_order_items=items),
        "sku_key string, line_count long, spellings long, categories long, main_category string,"
        "disagreeing_lines long",
        [("A", 3, 2, 2, "Tea", 1), ("B", 1, 1, 0, None, 0), ("D", 2, 2, 1, "X", 0)],
    )


def test_backfill_invalid_prices(run):
    items = [
        line(1, 1, "A", -3, 0),
        line(1, 9, price=4),
        line(2, 1, price=5),
        line(2, 2, price=6),
    ]
    items += [
        line(2, 3, "A", 0, 7),
        line(3, 1, price=8),
        line(3, 2, "a", 1, -1),
        line(4, 1, price=0),
    ]
    assert_result(
        run(
            table_quality.backfill_invalid_prices,
            stored_orders=[order(1), order(2), order(3, at="2024-01-01 00:00:01")],
            stored_order_items=items,
        ),
        "order_id long, line_no long, sku string, proposed_price decimal(12,2), source_order_id long,"
        "restored_revenue decimal(23,2)",
        [(1, 1, "A", 6, 2, -18), (3, 2, "a", None, None, None)],
    )


def test_price_outliers(run):
    prices = [0, -50, 1, 1.01, 10, 12, 99.99, 100]
    assert_result(
        run(
            table_quality.price_outliers,
            stored_order_items=[line(1, n, "A", n, p) for n, p in enumerate(prices)],
        ),
        "order_id long, line_no long, sku string, unit_price decimal(12,2),"
        "median_price decimal(12,2), direction string",
        [(1, 2, "A", 1, 10, "low"), (1, 7, "A", 100, 10, "high")],
    )


def test_check_not_null(run):
    assert_result(
        run(
            feed_quality.check_not_null,
            raw_customers=[raw_customer(1, None), raw_customer(2, 5)],
            raw_orders=[raw_order(3, 7, None, "", "NA", None)],
            raw_order_items=[raw_line(8, 2, "NA", price="free")] * 2,
        ),
        "table_name string, column_name string, src_pos long, key_id long, line_no long",
        [
            ("customers", "customer_id", 1, None, None),
            *(("orders", column, 3, 7, None) for column in ("customer_id", "status")),
            *[("order_items", "sku", None, 8, 2)] * 2,
        ],
    )


def test_check_primary_keys(run):
    assert_result(
        run(
            feed_quality.check_primary_keys,
            raw_customers=[
                raw_customer(n, customer_id)
                for n, customer_id in enumerate([None, None, 1, 2])
            ],
            stored_customers=[customer(1), customer(3)],
            raw_orders=[raw_order(1, 7), raw_order(2, 7)],
            raw_order_items=[raw_line(7, line_no) for line_no in (1, 1, 2, None, None)],
            stored_order_items=[line(7, 1)],
        ),
        "table_name string, key_id long, line_no long, incoming_rows long, stored_rows long",
        [
            ("customers", 1, None, 1, 1),
            ("orders", 7, None, 2, 0),
            ("order_items", 7, 1, 2, 1),
        ],
    )


def test_check_foreign_keys(run):
    assert_result(
        run(
            feed_quality.check_foreign_keys,
            raw_customers=[raw_customer(1, 1)],
            stored_customers=[customer(2)],
            raw_orders=[
                raw_order(1, 7, 2, "never"),
                raw_order(2, 8, None),
                raw_order(3, None, 3),
            ],
            stored_orders=[order(5, 1), order(6, 3)],
            raw_order_items=[raw_line(order_id, 1) for order_id in (6, 9, 9, None)],
            stored_order_items=[line(7, 1)],
        ),
        "table_name string, missing_id long, incoming_rows long, stored_rows long",
        [("orders", 3, 1, 1), ("order_items", 9, 2, 0)],
    )


def test_check_value_rules(run):
    customers = [
        raw_customer(1, 1, "É@x", country=" DE"),
        raw_customer(2, 2, "NULL", country="N/A"),
    ]
    customers += [raw_customer(3, 3, "junk", country="🌿🌿  ")]
    orders = [
        raw_order(1, 1, status="unknown", currency="EUR  "),
        raw_order(2, 2, status="", currency="NULL"),
    ]
    orders += [raw_order(3, 3, status=None)]
    assert_result(
        run(feed_quality.check_value_rules, raw_customers=customers, raw_orders=orders),
        "table_name string, rule string, src_pos long, raw_value string",
        [
            ("customers", "email_lowercase", 1, "É@x"),
            ("customers", "country_code_length", 1, " DE"),
            ("orders", "status_allowed", 2, ""),
            ("orders", "currency_length", 2, "NULL"),
        ],
    )


def test_cleaning_repairs(run):
    customers = [
        raw_customer(1, 1, "A@x.org", "soon", "D"),
        raw_customer(2, 2, "JUNK", "NA", "DEU"),
    ]
    assert_result(
        run(
            feed_quality.cleaning_repairs,
            raw_customers=[*customers, raw_customer(3, 3, "N/A", "20240101", "DE ")],
            raw_orders=[
                raw_order(n, n, status=status)
                for n, status in enumerate([None, "Placed", "unknown"])
            ],
            raw_order_items=[
                raw_line(1, 1, price=price) for price in ("-0.01", "-0.004", "-x")
            ],
        ),
        "table_name string, column_name string, repair string, row_count long",
        [
            ("customers", "email", "lower-cased", 1),
            *(
                ("customers", column, "set to null", 1)
                for column in ("email", "signup_date", "country_code")
            ),
            ("customers", "country_code", "padded or trimmed", 2),
            ("orders", "status", "set to unknown", 2),
            *(
                ("orders", "currency", repair, 0)
                for repair in ("padded or trimmed", "set to null")
            ),
            ("order_items", "unit_price", "sign dropped", 1),
        ],
    )


def test_order_corrections(run):
    orders = [
        raw_order(1, 7, amount="2"),
        raw_order(2, 7, at="20240101", amount="2.001"),
    ]
    orders += [
        raw_order(3, 7, at="never"),
        raw_order(4, 8),
        raw_order(5, 7, currency="E"),
    ]
    assert_result(
        run(feed_quality.order_corrections, raw_orders=orders),
        "src_pos long, order_id long, previous_src_pos long, changed_columns string, amount_change decimal(13,2)",
        [(5, 7, 2, "total_amount,currency", -1)],
    )


def test_unknown_status_values(run):
    order_statuses = [
        (1, " Placed"),
        (2, "placed"),
        (1, " Placed"),
        (None, " Placed"),
        (None, None),
        (3, ""),
        (4, "unknown"),
    ]
    orders = [
        raw_order(n, order_id, status=status)
        for n, (order_id, status) in enumerate(order_statuses)
    ]
    assert_result(
        run(feed_quality.unknown_status_values, raw_orders=orders),
        "raw_status string, row_count long, order_count long, first_src_pos long,"
        "last_src_pos long, likely_status string",
        [
            (" Placed", 3, 1, 0, 3, "placed"),
            (None, 1, 0, 4, 4, None),
            ("", 1, 1, 5, 5, None),
            ("unknown", 1, 1, 6, 6, None),
        ],
    )


def test_profile_raw_columns(run):
    orders = [
        raw_order(1, 5, None, "", "NA", "é🌿"),
        raw_order(2, 5, None, None, "NA", "É🌿 "),
    ]
    items = [raw_line(1, None, "NA", 0, "", "na")]
    assert_result(
        run(feed_quality.profile_raw_columns, raw_orders=orders, raw_order_items=items),
        "table_name string, column_name string, row_count long, missing_count long, distinct_count long,"
        "min_length int, max_length int",
        [
            *(
                ("customers", name, 0, 0, 0, None, None)
                for name in SCHEMAS["stored_customers"].names
            ),
            ("orders", "order_id", 2, 0, 1, None, None),
            *(
                ("orders", name, 2, 2, 0, None, None)
                for name in ("customer_id", "currency")
            ),
            ("orders", "order_ts", 2, 1, 1, 0, 0),
            ("orders", "status", 2, 0, 2, 2, 3),
            ("orders", "total_amount", 2, 0, 1, 2, 2),
            *(
                ("order_items", name, 1, 0, 1, None, None)
                for name in ("order_id", "quantity")
            ),
            *(
                ("order_items", name, 1, 1, 0, None, None)
                for name in ("line_no", "sku", "unit_price")
            ),
            ("order_items", "category", 1, 0, 1, 2, 2),
        ],
    )


def test_late_order_arrivals(run):
    timestamps = [
        "2024-01-03",
        "2024-01-02",
        "never",
        "2024-01-01 23:59:59.5",
        "2024-01-05",
        "2024-01-04T01:00:00+02:00",
    ]
    assert_result(
        run(
            feed_quality.late_order_arrivals,
            raw_orders=[raw_order(n, None, at=ts) for n, ts in enumerate(timestamps)],
        ),
        "src_pos long, order_id long, order_ts timestamp, latest_seen timestamp, seconds_late long",
        [
            (3, None, "2024-01-01 23:59:59.5", "2024-01-03", 86_400),
            (5, None, "2024-01-03 23:00", "2024-01-05", 90_000),
        ],
    )


def test_load_reconciliation(run):
    assert_result(
        run(feed_quality.load_reconciliation, **EXTRACT),
        "table_name string, rows_read long, rows_loaded long, rows_orphaned long, rows_other long",
        [
            ("customers", 4, 1, 0, 3),
            ("orders", 7, 2, 3, 2),
            ("order_items", 7, 1, 2, 4),
        ],
    )


def test_dropped_duplicate_customers(run):
    assert_result(
        run(feed_quality.dropped_duplicate_customers, **EXTRACT),
        "src_pos long, customer_id long, email string, kept_src_pos long, kept_customer_id long, reason string",
        [
            (2, 2, "a@x.org", 1, 1, "same email"),
            (4, 4, None, 3, None, "no valid email"),
        ],
    )


def test_dedup_lost_revenue(run):
    assert_result(
        run(feed_quality.dedup_lost_revenue, **EXTRACT),
        "customer_id long, orders_lost long, revenue_lost decimal(22,2), lines_lost long, had_valid_email boolean",
        [(2, 1, 5, 2, True), (4, 1, -7, 0, False)],
    )


def test_approx_orphan_screen(run):
    order_ids = [None, -64, 0, 63, 2**63 - 1]
    referenced_ids = [None, -64, -1, 0, 62, 62, 63, 64, 2**63 - 1, -(2**63)]
    assert_result(
        run(
            feed_quality.approx_orphan_screen,
            raw_orders=[
                raw_order(n, order_id, at="never")
                for n, order_id in enumerate(order_ids)
            ],
            raw_order_items=[raw_line(order_id, 1) for order_id in referenced_ids],
        ),
        "order_id long, item_rows long",
        [(-1, 1), (62, 2), (64, 1), (-(2**63), 1)],
    )


def test_delivery_file_audit(run):
    header = "customer_id,email,full_name,signup_date,country_code"
    csv_lines = [
        ("a.csv", text) for text in ("", header, "1,,,soon,", "2,,,NA,", "x,,,,")
    ] + [("b.csv", "id")]
    assert_result(
        run(
            files.delivery_file_audit,
            customer_csv_lines=[
                (n, "web", *csv_line) for n, csv_line in enumerate(csv_lines)
            ],
            order_jsonl_lines=[
                (1, "web", "o", '{"order_ts": ""}'),
                (2, "web", "o", "{}"),
                (3, "web", "o", "[]"),
            ],
        ),
        "feed string, delivery string, file_name string, records long, wrong_header boolean, broken_lines long,"
        "unreadable_times long",
        [
            ("customers", "web", "a.csv", 3, False, 1, 1),
            ("customers", "web", "b.csv", 0, True, 0, 0),
            ("orders", "web", "o", 3, False, 1, 1),
        ],
    )
