"""Tests for the generated data document and business report."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import Row

from orderloom.analytics.sales import TOP_N
from orderloom.queries import reports, sales
from orderloom.queries.warehouses import reporting_warehouse
from orderloom.reporting.document import REPORT_DATA, write_document
from orderloom.reporting.narrative import (
    DAYS_SHOWN,
    SEE_DATA,
    Finding,
    ReportFacts,
    compose_report,
)
from tests.support import collect_tuples, values

HEADINGS = [
    "## Executive Summary",
    "## Key Metrics",
    "## Data Quality Findings",
    "## Notable Observations",
]


def collect_sections(lines_df):
    rows = sorted(collect_tuples(lines_df))
    return [
        "\n".join(line for section, _, line in rows if section == section_no)
        for section_no in range(1, 8)
    ]


def read_report_text(warehouse):
    part_files = sorted(
        Path(warehouse.folder_of(REPORT_DATA).removeprefix("file:")).glob("part-*")
    )
    return "".join(part_file.read_text(encoding="utf-8") for part_file in part_files)


def test_document_is_overwritten_in_order_and_view_failures_are_isolated(odd):
    warehouse = reporting_warehouse(odd)
    before = collect_sections(write_document(warehouse))
    assert read_report_text(warehouse) == "\n\n---\n\n".join(before) + "\n"

    warehouse.drop_view("vw_top_customers")
    failing_sql = f"SELECT order_id, string(raise_error('lost file')) AS status FROM {warehouse.qualified('orders')}"
    warehouse.create_view("vw_dq_orphaned_orders", failing_sql)
    after = collect_sections(write_document(warehouse))
    assert read_report_text(warehouse) == "\n\n---\n\n".join(after) + "\n"
    assert [
        section_no
        for section_no, (old, new) in enumerate(zip(before, after), 1)
        if old != new
    ] == [2, 5]
    assert "vw_top_customers failed" in after[1] and "lost file" in after[4]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir", "empty_dir"])
def test_report_has_four_sections_and_stays_under_word_limit(spark, request, folder):
    lines = values(
        reports.report_narrative(spark, request.getfixturevalue(folder)).orderBy(
            "line_no"
        ),
        "line",
    )
    assert [line for line in lines if line.startswith("## ")] == HEADINGS
    text = "\n".join(lines)
    assert max(len(text.split()), len(re.findall(r"\w+", text))) < 600
    if folder == "odd_dir":
        assert "1 | Ann \\| Trade Desk | 41.00" in lines


def test_report_shows_latest_days_top_customers_and_top_skus_without_truncation(
    spark, medium_dir
):
    lines = values(reports.report_narrative(spark, medium_dir), "line")
    first_cells = [line.split(" | ")[0] for line in lines]
    expected_keys = [
        *values(sales.daily_metrics(spark, medium_dir), "date")[-DAYS_SHOWN:],
        *values(sales.top_customers(spark, medium_dir), "customer_id"),
        *values(sales.top_skus(spark, medium_dir), "sku"),
    ]
    assert len(expected_keys) == 27 and all(
        str(key) in first_cells for key in expected_keys
    )
    assert not any("…" in line or SEE_DATA in line for line in lines)


def test_report_stays_under_word_limit_with_all_checks_failing_and_long_names():
    day = date(2024, 1, 1)
    large_count = 10**12
    large_amount = Decimal(10**15)
    long_name = "a b " * 1000
    totals = {"orders_count": large_count, "total_revenue": large_amount}
    facts = ReportFacts(
        Row(first_day=day, last_day=day, days_with_orders=9999, **totals),
        Row(date=day, **totals),
        Row(
            last_orders=large_count,
            last_revenue=large_amount,
            previous_orders=large_count,
            previous_revenue=large_amount,
        ),
        [Row(date=day, average_order_value=large_amount, **totals)] * DAYS_SHOWN,
        [Row(customer_id=large_count, full_name=long_name, lifetime_spend=large_amount)]
        * TOP_N,
        [Row(sku=long_name, total_revenue=large_amount, units_sold=large_count)]
        * TOP_N,
        0.5,
        0.5,
        *[Finding(large_count, long_name, long_name.upper())] * 7,
    )
    assert len(compose_report(facts).split()) < 600
