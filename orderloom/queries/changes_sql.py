"""DuckDB reference queries for :mod:`orderloom.queries.changes`."""

from orderloom.queries.cleaning_sql import (
    UNIQUE_LINE_KEY_FILTER,
    CLEAN_ROWS,
    KNOWN_STATUSES,
    LATEST_PER_ORDER,
    STORED_ORDERS,
    daily_metrics_sql,
    email,
)

_INCOMING_ROWS = f"""{CLEAN_ROWS}, {STORED_ORDERS},
    incoming_orders AS (
        SELECT * EXCLUDE (src_pos) FROM usable_orders
        WHERE customer_id IN (SELECT customer_id FROM kept_customers UNION SELECT customer_id FROM stored_customers)
        {LATEST_PER_ORDER}
    ),
    incoming_items AS (
        SELECT * FROM usable_items
        WHERE order_id IN (SELECT order_id FROM incoming_orders UNION SELECT order_id FROM stored_orders)
        {UNIQUE_LINE_KEY_FILTER}
    )"""


def _upsert_sql(target: str, source: str, merge_key: str) -> str:
    changed_rows = (
        f"(SELECT * FROM {source} EXCEPT SELECT * FROM {target}) AS differing"
    )
    return f"""
        SELECT *, 'inserted' AS action FROM {changed_rows} ANTI JOIN {target} USING ({merge_key})
        UNION ALL SELECT *, 'updated' FROM {changed_rows} SEMI JOIN {target} USING ({merge_key})
        UNION ALL SELECT *, 'unchanged' FROM {target} ANTI JOIN {changed_rows} USING ({merge_key})"""


_UPSERTED_CUSTOMERS = _upsert_sql("stored_customers", "kept_customers", "customer_id")
_UPSERTED_ORDERS = _upsert_sql("loaded_orders", "incoming_orders", "order_id")
_UPSERTED_ITEMS = _upsert_sql(
    "stored_order_items", "incoming_items", "order_id, line_no"
)

MERGED_CUSTOMERS = f"WITH {_INCOMING_ROWS} {_UPSERTED_CUSTOMERS}"
MERGED_ORDERS = f"WITH {_INCOMING_ROWS} {_UPSERTED_ORDERS}"
MERGED_ORDER_ITEMS = f"WITH {_INCOMING_ROWS} {_UPSERTED_ITEMS}"

MERGE_ACTIONS = f"""
    WITH {_INCOMING_ROWS}
    SELECT 'customers' AS table_name, action, count(*) AS row_count FROM ({_UPSERTED_CUSTOMERS}) GROUP BY action
    UNION ALL SELECT 'orders', action, count(*) FROM ({_UPSERTED_ORDERS}) GROUP BY action
    UNION ALL SELECT 'order_items', action, count(*) FROM ({_UPSERTED_ITEMS}) GROUP BY action
"""

UPDATED_DAILY_METRICS = f"""
    WITH {_INCOMING_ROWS},
    earlier AS ({daily_metrics_sql("loaded_orders")}),
    later AS ({daily_metrics_sql(f"({_UPSERTED_ORDERS})")})
    SELECT later.*, earlier.average_order_value IS NULL AS changed
    FROM later LEFT JOIN earlier USING (date, orders_count, total_revenue)
"""

APPEND_OUTCOME = f"""
    WITH {CLEAN_ROWS},
    offers AS (
        SELECT 'customers' AS table_name, (SELECT count(*) FROM kept_customers) AS offered_rows,
               (SELECT count(*) FROM kept_customers JOIN stored_customers USING (customer_id)) AS key_conflicts,
               (SELECT count(*) FROM stored_customers) AS rows_before
        UNION ALL
        SELECT 'orders', (SELECT count(*) FROM kept_orders),
               (SELECT count(*) FROM kept_orders JOIN stored_orders USING (order_id)),
               (SELECT count(*) FROM stored_orders)
        UNION ALL
        SELECT 'order_items', (SELECT count(*) FROM kept_items),
               (SELECT count(*) FROM kept_items JOIN stored_order_items USING (order_id, line_no)),
               (SELECT count(*) FROM stored_order_items)
    )
    SELECT table_name, offered_rows, key_conflicts,
           rows_before + CASE WHEN sum(key_conflicts) OVER () = 0 THEN offered_rows ELSE 0 END AS rows_after
    FROM offers
"""

DELETED_ROWS = """
    WITH c AS (SELECT customer_id FROM stored_customers WHERE is_active = false),
         o AS (SELECT customer_id, order_id FROM stored_orders JOIN c USING (customer_id))
    SELECT 'order_items' AS table_name, customer_id, order_id, line_no FROM stored_order_items JOIN o USING (order_id)
    UNION ALL SELECT 'orders', customer_id, order_id, NULL FROM o
    UNION ALL SELECT 'customers', customer_id, NULL, NULL FROM c
"""

MOVED_ORDERS = """
    SELECT order_id, customer_id AS old_customer_id, new_customer_id
    FROM stored_orders JOIN (
        SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(email)) AS new_customer_id
        FROM stored_customers WHERE email IS NOT NULL
    ) USING (customer_id)
    WHERE customer_id <> new_customer_id
"""

REPAIRED_VALUES = f"""
    WITH timed AS (SELECT * FROM stored_order_items JOIN stored_orders USING (order_id))
    SELECT 'customers' AS table_name, customer_id AS key_id, CAST(NULL AS BIGINT) AS line_no,
           loaded.email AS old_value, arg_max(lower(sent.email), src_pos) AS new_value
    FROM stored_customers loaded JOIN raw_customers sent USING (customer_id)
    WHERE loaded.email IS NULL AND {email("sent.email")} IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'orders', order_id, NULL, loaded.status, arg_max(sent.status, src_pos)
    FROM stored_orders loaded JOIN raw_orders sent USING (order_id)
    WHERE loaded.status = 'unknown' AND sent.status IN {KNOWN_STATUSES} GROUP BY ALL
    UNION ALL
    SELECT 'order_items', line.order_id, line.line_no, CAST(line.unit_price AS VARCHAR),
           CAST(arg_max(sale.unit_price, (sale.order_ts, sale.order_id, sale.line_no)) AS VARCHAR)
    FROM timed line JOIN timed sale ON sale.sku = line.sku AND sale.order_ts <= line.order_ts
    WHERE line.unit_price <= 0 AND sale.unit_price > 0 AND sale.quantity > 0 GROUP BY ALL
"""
