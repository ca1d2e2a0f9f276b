"""DuckDB reference queries for :mod:`orderloom.queries.loading`."""

from orderloom.queries.cleaning_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_ROWS,
    LINE_AMOUNT,
    daily_metrics_sql,
    parse_money_sql,
    present,
)

LOADED_CUSTOMERS = f"WITH {CLEAN_CUSTOMERS} SELECT * FROM kept_customers"
LOADED_ORDERS = f"WITH {CLEAN_ROWS} SELECT * EXCLUDE (src_pos) FROM kept_orders"
LOADED_ORDER_ITEMS = f"WITH {CLEAN_ROWS} SELECT * FROM kept_items"
REFRESHED_DAILY_METRICS = f"WITH {CLEAN_ROWS} {daily_metrics_sql('kept_orders')}"

QUARANTINED_CUSTOMERS = f"""
    WITH {CLEAN_CUSTOMERS}
    SELECT *, CASE WHEN src_pos NOT IN (SELECT src_pos FROM first_customers) THEN 'duplicate email'
                   WHEN customer_id IS NULL THEN 'missing customer_id' ELSE 'superseded' END AS reason
    FROM raw_customers
    WHERE src_pos NOT IN (SELECT max(src_pos) FROM first_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

QUARANTINED_ORDER_ITEMS = f"""
    WITH {CLEAN_ROWS}
    SELECT * FROM (
        SELECT r.*,
               CASE WHEN order_id IS NULL OR line_no IS NULL OR {present("r.sku")} IS NULL OR r.quantity IS NULL
                         OR {parse_money_sql("r.unit_price")} IS NULL THEN 'incomplete line'
                    WHEN order_id NOT IN (SELECT order_id FROM kept_orders) THEN 'unknown order'
                    WHEN k.sku IS NULL THEN 'conflicting line' END AS reason
        FROM raw_order_items r LEFT JOIN kept_items k USING (order_id, line_no)
    )
    WHERE reason IS NOT NULL
"""

QUARANTINED_ORDERS = f"""
    WITH {CLEAN_ROWS}
    SELECT r.*,
           CASE WHEN t.order_id IS NULL THEN 'missing order_id'
                WHEN t.order_ts IS NULL THEN 'bad order_ts'
                WHEN t.total_amount IS NULL THEN 'bad total_amount'
                WHEN t.customer_id IN (SELECT customer_id FROM kept_customers) THEN 'superseded'
                WHEN t.customer_id IN (SELECT customer_id FROM raw_customers) THEN 'duplicate customer'
                ELSE 'unknown customer' END AS reason
    FROM raw_orders r JOIN typed_orders t USING (src_pos)
    WHERE src_pos NOT IN (SELECT src_pos FROM kept_orders)
"""

LOADED_TOTALS = f"""
    WITH {CLEAN_ROWS}
    SELECT table_name, row_count, CAST(amount AS DECIMAL(33, 2)) AS amount
    FROM (
        SELECT 'customers' AS table_name, count(*) AS row_count, NULL AS amount FROM kept_customers
        UNION ALL SELECT 'orders', count(*), coalesce(sum(total_amount), 0) FROM kept_orders
        UNION ALL SELECT 'order_items', count(*), coalesce(sum({LINE_AMOUNT}), 0) FROM kept_items
    )
"""

RESET_STAGES = """
    SELECT stage,
           filled * (SELECT count(*) FROM stored_customers) AS customer_rows,
           filled * (SELECT count(*) FROM stored_orders) AS order_rows,
           filled * (SELECT count(*) FROM stored_order_items) AS order_item_rows,
           view_count
    FROM (VALUES ('before', 1, 7), ('reset', 0, 0), ('reloaded', 1, 0)) AS stages (stage, filled, view_count)
"""

EXPORTED_TOTALS = f"""
    WITH o AS (SELECT * FROM stored_orders SEMI JOIN stored_customers USING (customer_id)),
         i AS (SELECT * FROM stored_order_items SEMI JOIN o USING (order_id))
    SELECT table_name, row_count, null_cells, CAST(coalesce(characters, 0) AS BIGINT) AS text_characters,
           CAST(amount AS DECIMAL(33, 2)) AS amount
    FROM (
        SELECT 'customers' AS table_name, count(*) AS row_count,
               5 * count(*) - count(email) - count(full_name) - count(signup_date) - count(country_code)
                   - count(is_active) AS null_cells,
               sum(length(concat(email, full_name, country_code))) AS characters, NULL AS amount
        FROM stored_customers
        UNION ALL
        SELECT 'orders', count(*), count(*) - count(currency), sum(length(concat(status, currency))),
               coalesce(sum(total_amount), 0)
        FROM o
        UNION ALL
        SELECT 'order_items', count(*), count(*) - count(category), sum(length(concat(sku, category))),
               coalesce(sum({LINE_AMOUNT}), 0)
        FROM i
    )
"""
