"""Tests for invariants that must hold for any input."""

import pytest
from pyspark.sql.functions import col, date_format, translate, xxhash64

from orderloom.analytics import sales
from orderloom.plans import cleaning
from orderloom.quality.tables import duplicate_customers, table_violations
from orderloom.schema import DAY, INSTANT, MONEY, Frames
from orderloom.sources.dataset import Dataset
from orderloom.sources.scratch import materialize
from tests.support import to_multiset, values


def clean_tables(raw):
    customers_df = materialize(cleaning.clean_customers(raw.customers), "test")
    orders_df = materialize(cleaning.clean_orders(raw.orders, customers_df), "test")
    return Frames(
        customers_df,
        orders_df,
        materialize(cleaning.clean_order_items(raw.order_items, orders_df), "test"),
    )


def collect_table_rows(tables):
    return [to_multiset(df) for df in tables]


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return Dataset(spark, small_dir).raw


@pytest.fixture(scope="module")
def clean(raw):
    return clean_tables(raw)


def test_cleaned_tables_have_no_constraint_violations_or_duplicate_emails(clean):
    assert table_violations(clean).isEmpty()
    assert duplicate_customers(clean.customers).isEmpty()


def test_cleaning_is_idempotent(clean):
    def to_raw_feed(df):
        string_casts = {
            f.name: col(f.name).cast("string")
            for f in df.schema
            if f.dataType in (DAY, MONEY)
        }
        timestamp_cols = [f.name for f in df.schema if f.dataType == INSTANT]
        return df.withColumns(
            string_casts
            | {
                name: date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
                for name in timestamp_cols
            }
        )

    assert collect_table_rows(
        clean_tables(Frames(*map(to_raw_feed, clean)))
    ) == collect_table_rows(clean)


def test_cleaning_is_independent_of_partitioning_and_email_case(raw, clean):
    mixed_case_df = raw.customers.withColumn(
        "email", translate("email", "aeioust", "AEIOUST")
    )
    repartitioned_dfs = (
        df.repartition(7, xxhash64(*df.columns))
        for df in raw._replace(customers=mixed_case_df)
    )
    assert collect_table_rows(
        clean_tables(Frames(*repartitioned_dfs))
    ) == collect_table_rows(clean)


def test_cleaned_and_rejected_records_reconcile_with_source(raw, clean):
    rejected_dfs = (
        cleaning.clean_customers_with_rejects(raw.customers).rejected,
        cleaning.clean_orders_with_rejects(
            raw.orders, raw.customers, clean.customers
        ).rejected,
    )
    for raw_df, clean_df, rejected_df in zip(raw, clean, rejected_dfs):
        assert sorted(
            values(clean_df, "src_pos") + values(rejected_df, "src_pos")
        ) == sorted(values(raw_df, "src_pos"))


def test_daily_revenue_reconciles_with_customer_spend(clean):
    daily_revenue = values(sales.daily_metrics(clean.orders), "total_revenue")
    assert (
        sum(daily_revenue)
        == sum(
            values(
                sales.lifetime_spend(clean.customers, clean.orders), "lifetime_spend"
            )
        )
        > 0
    )
