"""Compare every query that has an exact result with its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.queries import (
    changes,
    changes_sql,
    feed_quality,
    feed_quality_sql,
    files,
    files_sql,
    loading,
    loading_sql,
    reports,
    reports_sql,
    sales,
    sales_sql,
    streams,
    streams_sql,
    table_quality,
    table_quality_sql,
)
from tests.support import to_multiset, physical_plan, run_sql

REFERENCE_SQL = {
    files.read_customers_csv: files_sql.CUSTOMER_FILE_RECORDS,
    files.read_orders_jsonl: files_sql.ORDER_FILE_RECORDS,
    files.read_order_items_csv: files_sql.ITEM_FILE_RECORDS,
    files.etl_run: files_sql.DELIVERY_OUTCOMES,
    files.delivery_file_audit: files_sql.FILE_AUDIT,
    loading.load_customers: loading_sql.LOADED_CUSTOMERS,
    loading.load_orders: loading_sql.LOADED_ORDERS,
    loading.load_order_items: loading_sql.LOADED_ORDER_ITEMS,
    loading.quarantine_customers: loading_sql.QUARANTINED_CUSTOMERS,
    loading.quarantine_orders: loading_sql.QUARANTINED_ORDERS,
    loading.quarantine_order_items: loading_sql.QUARANTINED_ORDER_ITEMS,
    loading.full_refresh: loading_sql.REFRESHED_DAILY_METRICS,
    loading.resume_stopped_load: loading_sql.LOADED_TOTALS,
    loading.reset_and_reload: loading_sql.RESET_STAGES,
    loading.export_to_database: loading_sql.EXPORTED_TOTALS,
    changes.append_all_or_nothing: changes_sql.APPEND_OUTCOME,
    changes.upsert_customers: changes_sql.MERGED_CUSTOMERS,
    changes.upsert_orders: changes_sql.MERGED_ORDERS,
    changes.upsert_order_items: changes_sql.MERGED_ORDER_ITEMS,
    changes.upsert_extract: changes_sql.MERGE_ACTIONS,
    changes.refresh_daily_metrics: changes_sql.UPDATED_DAILY_METRICS,
    changes.cascade_delete_customers: changes_sql.DELETED_ROWS,
    changes.merge_duplicate_customers: changes_sql.MOVED_ORDERS,
    changes.remediate_quality_findings: changes_sql.REPAIRED_VALUES,
    sales.daily_metrics: sales_sql.DAILY_METRICS,
    sales.top_customers: sales_sql.TOP_CUSTOMERS,
    sales.top_skus: sales_sql.TOP_SKUS,
    sales.customer_orders: sales_sql.CUSTOMER_ORDERS,
    sales.lifetime_spend: sales_sql.LIFETIME_SPEND,
    sales.sku_sales: sales_sql.SKU_SALES,
    sales.daily_order_trends: sales_sql.DAILY_ORDER_TRENDS,
    sales.net_revenue_by_currency: sales_sql.NET_REVENUE_BY_CURRENCY,
    sales.revenue_in_base_currency: sales_sql.DAILY_BASE_REVENUE,
    sales.spend_concentration: sales_sql.SPEND_CONCENTRATION,
    sales.signup_cohort_retention: sales_sql.SIGNUP_COHORT_RETENTION,
    sales.revenue_by_month_country_category: sales_sql.REVENUE_ROLLUP,
    sales.top_skus_per_category: sales_sql.TOP_SKUS_PER_CATEGORY,
    sales.sku_pair_affinity: sales_sql.SKU_PAIR_AFFINITY,
    sales.frequent_sku_sets: sales_sql.FREQUENT_SKU_SETS,
    table_quality.dq_duplicate_customers: table_quality_sql.DUPLICATE_CUSTOMERS,
    table_quality.dq_orphaned_orders: table_quality_sql.ORPHANED_ORDERS,
    table_quality.dq_invalid_order_items: table_quality_sql.INVALID_ORDER_ITEMS,
    table_quality.dq_invalid_order_status: table_quality_sql.INVALID_ORDER_STATUS,
    table_quality.check_loaded_tables: table_quality_sql.TABLE_VIOLATIONS,
    table_quality.reconcile_order_totals: table_quality_sql.ORDER_TOTAL_DIFFERENCES,
    table_quality.double_submitted_orders: table_quality_sql.DOUBLE_SUBMITTED_ORDERS,
    table_quality.match_refunds_to_orders: table_quality_sql.MATCHED_REFUNDS,
    table_quality.sku_catalog_conflicts: table_quality_sql.SKU_CATALOG_CONFLICTS,
    table_quality.backfill_invalid_prices: table_quality_sql.PROPOSED_PRICES,
    table_quality.price_outliers: table_quality_sql.PRICE_OUTLIERS,
    table_quality.near_duplicate_emails: table_quality_sql.NEAR_DUPLICATE_EMAILS,
    table_quality.customer_identity_clusters: table_quality_sql.IDENTITY_CLUSTERS,
    feed_quality.check_not_null: feed_quality_sql.MISSING_REQUIRED_VALUES,
    feed_quality.check_primary_keys: feed_quality_sql.DUPLICATE_KEYS,
    feed_quality.check_foreign_keys: feed_quality_sql.MISSING_PARENTS,
    feed_quality.check_value_rules: feed_quality_sql.VALUE_RULE_VIOLATIONS,
    feed_quality.parse_mixed_timestamps: feed_quality_sql.PARSED_TIMES,
    feed_quality.conform_money_values: feed_quality_sql.PARSED_MONEY,
    feed_quality.cleaning_repairs: feed_quality_sql.CLEANING_REPAIRS,
    feed_quality.order_corrections: feed_quality_sql.ORDER_CORRECTIONS,
    feed_quality.unknown_status_values: feed_quality_sql.UNKNOWN_STATUS_VALUES,
    feed_quality.profile_raw_columns: feed_quality_sql.COLUMN_PROFILE,
    feed_quality.late_order_arrivals: feed_quality_sql.LATE_ORDER_ARRIVALS,
    feed_quality.load_reconciliation: feed_quality_sql.LOAD_RECONCILIATION,
    feed_quality.dropped_duplicate_customers: feed_quality_sql.DROPPED_DUPLICATE_CUSTOMERS,
    feed_quality.dedup_lost_revenue: feed_quality_sql.REVENUE_LOST_TO_DEDUP,
    feed_quality.approx_orphan_screen: feed_quality_sql.MISSING_ORDERS,
    reports.create_views: reports_sql.VIEW_ROW_COUNTS,
    reports.report_data_document: reports_sql.DOCUMENT_LINES,
    reports.report_headline: reports_sql.HEADLINE_METRICS,
    reports.quality_summary: reports_sql.QUALITY_SUMMARY,
    reports.top_share: reports_sql.TOP_SHARES,
    reports.daily_anomalies: reports_sql.DAILY_ANOMALIES,
    reports.zero_revenue_skus: reports_sql.ZERO_REVENUE_SKUS,
    reports.customers_missing_email: reports_sql.CUSTOMERS_MISSING_EMAIL,
    streams.stream_order_files: streams_sql.INGESTED_ORDERS,
    streams.stream_customer_dedup: streams_sql.DEDUPLICATED_CUSTOMERS,
    streams.stream_order_upsert: streams_sql.CURRENT_ORDERS,
    streams.stream_release_items: streams_sql.RELEASED_ITEMS,
    streams.stream_load_with_references: streams_sql.ROWS_OF_ALL_TABLES,
    streams.stream_daily_metrics: streams_sql.CURRENT_DAILY_METRICS,
    streams.stream_top_customers: streams_sql.CURRENT_TOP_CUSTOMERS,
    streams.stream_top_skus: streams_sql.CURRENT_TOP_SKUS,
    streams.stream_quality_alerts: streams_sql.DAILY_QUALITY,
}

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def runs(spark, request):
    """Submit the selected test cases to a thread pool, since one query on tiny inputs underutilizes Spark."""

    def run_query(query, data_dir):
        result = query(spark, data_dir)
        return result.toArrow(), physical_plan(result)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["folder"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", "empty_dir"])
def test_query_matches_sql(runs, request, folder, query):
    result, plan = runs[query, folder].result()
    expected = run_sql(request.getfixturevalue(folder), REFERENCE_SQL[query])
    assert result.column_names == expected.column_names
    assert to_multiset(result) == to_multiset(expected)
    assert not [name for name in SLOW_OPERATORS if name in plan]


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_reference_sql_returns_rows_on_edge_case_data(odd_dir, query):
    assert run_sql(odd_dir, REFERENCE_SQL[query]).num_rows > 0
