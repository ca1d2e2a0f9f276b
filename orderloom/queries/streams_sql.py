"""DuckDB reference queries for the final results of :mod:`orderloom.queries.streams`, computed in a single batch."""

from orderloom.queries.cleaning_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_ROWS,
    LATEST_PER_ORDER,
    USABLE_ITEMS,
    USABLE_ORDERS,
    code,
    daily_metrics_sql,
    instant,
    status,
)
from orderloom.queries.files_sql import ORDER_RECORDS
from orderloom.queries.sales_sql import LINE_TOTALS

_LATEST_ORDERS = f"{USABLE_ORDERS}, latest_orders AS (SELECT * FROM usable_orders {LATEST_PER_ORDER})"

INGESTED_ORDERS = f"""
    WITH {ORDER_RECORDS}
    SELECT * FROM (
        SELECT delivery, order_id, customer_id, {instant("order_ts")} AS order_ts, {status("status")} AS status,
               total_amount, {code("currency", 3)} AS currency
        FROM order_records
    )
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL AND total_amount IS NOT NULL
"""

DEDUPLICATED_CUSTOMERS = f"""
    WITH {CLEAN_CUSTOMERS}
    SELECT src_pos, email, customer_id, full_name, count(*) OVER (PARTITION BY email) AS rows_seen
    FROM typed_customers QUALIFY src_pos = min(src_pos) OVER (PARTITION BY email)
"""

CURRENT_ORDERS = f"""
    WITH {USABLE_ORDERS}
    SELECT * EXCLUDE (src_pos), count(*) OVER (PARTITION BY order_id) AS versions FROM usable_orders {LATEST_PER_ORDER}
"""

RELEASED_ITEMS = (
    "SELECT * FROM raw_order_items WHERE order_id IN (SELECT order_id FROM raw_orders)"
)

ROWS_OF_ALL_TABLES = f"""
    WITH {CLEAN_ROWS}
    SELECT table_name, customer_id, order_id, line_no, email, order_ts, status, total_amount,
           sku, quantity, unit_price, category
    FROM (
        SELECT 'customers' AS table_name, * FROM kept_customers
        UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM kept_orders
        UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM kept_items
    )
"""

CURRENT_DAILY_METRICS = f"WITH {_LATEST_ORDERS} {daily_metrics_sql('latest_orders')}"

CURRENT_TOP_CUSTOMERS = f"""
    WITH {_LATEST_ORDERS}
    SELECT customer_id, email, full_name, CAST(sum(total_amount) AS DECIMAL(22, 2)) AS lifetime_spend
    FROM (
        SELECT customer_id, total_amount FROM latest_orders
        UNION ALL SELECT customer_id, total_amount FROM stored_orders ANTI JOIN latest_orders USING (order_id)
    )
    JOIN stored_customers USING (customer_id)
    GROUP BY ALL ORDER BY lifetime_spend DESC, customer_id LIMIT 10
"""

CURRENT_TOP_SKUS = f"""
    WITH {USABLE_ITEMS}
    SELECT sku, {LINE_TOTALS} FROM (SELECT DISTINCT * EXCLUDE (category) FROM usable_items)
    GROUP BY sku ORDER BY total_revenue DESC, sku LIMIT 10
"""

DAILY_QUALITY = f"""
    WITH {USABLE_ORDERS},
    judged AS (
        SELECT CAST(order_ts AS DATE) AS date, status = 'unknown' AS odd_status, total_amount IS NULL AS odd_amount,
               (customer_id IN (SELECT customer_id FROM raw_customers UNION SELECT customer_id FROM stored_customers))
                   IS NOT TRUE AS odd_customer
        FROM typed_orders
    )
    SELECT date, count(*) AS row_count, count(*) FILTER (odd_status) AS unknown_status,
           count(*) FILTER (odd_amount) AS bad_amount, count(*) FILTER (odd_customer) AS unknown_customer,
           count(*) FILTER (odd_status OR odd_amount OR odd_customer) AS faulty_rows,
           5 * faulty_rows > row_count AS alert
    FROM judged GROUP BY date
"""
