"""DuckDB reference queries for the exact results of :mod:`orderloom.queries.reports`."""

from orderloom.queries import sales_sql as sales
from orderloom.queries import table_quality_sql as quality
from orderloom.queries.cleaning_sql import LINE_AMOUNT, STORED_ORDERS

_QUALITY_VIEWS = {
    "vw_dq_duplicate_customers": quality.DUPLICATE_CUSTOMERS,
    "vw_dq_orphaned_orders": quality.ORPHANED_ORDERS,
    "vw_dq_invalid_order_items": quality.INVALID_ORDER_ITEMS,
    "vw_dq_invalid_order_status": quality.INVALID_ORDER_STATUS,
}
_SALES_VIEWS = {
    "vw_daily_metrics": sales.DAILY_METRICS,
    "vw_top_customers": sales.TOP_CUSTOMERS,
    "vw_top_skus": sales.TOP_SKUS,
}


def _counts(views: dict[str, str], count_column: str) -> str:
    queries = (
        f"SELECT '{name}' AS view_name, count(*) AS {count_column} FROM ({sql})"
        for name, sql in views.items()
    )
    return " UNION ALL ".join(queries)


VIEW_ROW_COUNTS = _counts(_SALES_VIEWS | _QUALITY_VIEWS, "row_count")
QUALITY_SUMMARY = _counts(_QUALITY_VIEWS, "findings")


def _section(number: int, title: str, view_sql: str, columns: str, order: str) -> str:
    def format_cell_sql(column: str) -> str:
        text = (
            "strftime(order_ts, '%Y-%m-%d %H:%M:%S+00:00')"
            if column == "order_ts"
            else f"CAST({column} AS VARCHAR)"
        )
        return rf"coalesce(regexp_replace(replace({text}, '|', '\|'), '[\r\n]', ' ', 'g'), 'NULL')"

    column_names = columns.split()
    header_sql = (
        f"['{' | '.join(column_names)}', '{' | '.join('---' for _ in column_names)}']"
    )
    row_sql = " || ' | ' || ".join(map(format_cell_sql, column_names))
    return f"""
        SELECT {number} AS section, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (
            SELECT ['#### {title}', ''] || CASE WHEN count(*) = 0 THEN ['_No rows returned._']
                                                ELSE {header_sql} || list({row_sql} ORDER BY {order}) END AS lines
            FROM ({view_sql})
        )"""


_ORDER_COLUMNS = "order_id customer_id order_ts status"
_SECTIONS = (
    (
        "Daily Metrics",
        sales.DAILY_METRICS,
        "date orders_count total_revenue average_order_value",
        "date",
    ),
    (
        "Top 10 Customers by Lifetime Spend",
        sales.TOP_CUSTOMERS,
        "customer_id email full_name lifetime_spend",
        "lifetime_spend DESC, customer_id",
    ),
    (
        "Top 10 SKUs by Revenue and Units Sold",
        sales.TOP_SKUS,
        "sku total_revenue units_sold",
        "total_revenue DESC, sku",
    ),
    (
        "DQ — Duplicate Customers",
        quality.DUPLICATE_CUSTOMERS,
        "normalised_email occurrences customer_ids",
        "normalised_email",
    ),
    (
        "DQ — Orphaned Orders (missing customer)",
        quality.ORPHANED_ORDERS,
        _ORDER_COLUMNS,
        "order_id",
    ),
    (
        "DQ — Invalid Order Items (qty/price ≤ 0)",
        quality.INVALID_ORDER_ITEMS,
        "order_id line_no sku quantity unit_price reason",
        "order_id, line_no",
    ),
    (
        "DQ — Orders with Unknown Status",
        quality.INVALID_ORDER_STATUS,
        _ORDER_COLUMNS,
        "order_id",
    ),
)
DOCUMENT_LINES = " UNION ALL ".join(
    _section(number, *section) for number, section in enumerate(_SECTIONS, 1)
)

HEADLINE_METRICS = f"""
    WITH {STORED_ORDERS}
    SELECT min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_with_orders,
           count(*) AS orders_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22, 2)) AS total_revenue
    FROM (SELECT CAST(order_ts AS DATE) AS day, total_amount FROM loaded_orders)
"""

TOP_SHARES = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {n} AS top_n,
               CAST(coalesce(sum({measure}) FILTER (place <= {n}), 0) AS DECIMAL(33, 2)) AS top_amount,
               CAST(coalesce(sum({measure}), 0) AS DECIMAL(33, 2)) AS whole_amount,
               CAST(top_amount AS DOUBLE) / CAST(nullif(whole_amount, 0) AS DOUBLE) AS share
        FROM (SELECT *, row_number() OVER (ORDER BY {measure} DESC) AS place FROM ({totals_sql}))"""
    for dimension, n, totals_sql, measure in (
        ("customers", 2, sales.LIFETIME_SPEND, "lifetime_spend"),
        ("skus", 1, sales.SKU_SALES, "total_revenue"),
    )
)

DAILY_ANOMALIES = f"""
    SELECT date, orders_count, CASE WHEN orders_count > 0 THEN 'zero revenue' ELSE 'no orders' END AS anomaly
    FROM ({sales.GAP_FILLED_DAILY_METRICS}) WHERE orders_count = 0 OR total_revenue = 0
"""

ZERO_REVENUE_SKUS = f"""
    SELECT sku, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
           count(*) FILTER (least(quantity, unit_price) <= 0) AS flagged_lines
    FROM stored_order_items GROUP BY sku HAVING sum({LINE_AMOUNT}) = 0
"""

CUSTOMERS_MISSING_EMAIL = (
    "SELECT * EXCLUDE (email) FROM stored_customers WHERE email IS NULL"
)
