"""DuckDB SQL equivalents of the queries in :mod:`orderloom.queries.table_quality`."""

from orderloom.queries.cleaning_sql import (
    KNOWN_STATUSES,
    LINE_AMOUNT,
    STORED_ORDERS,
    email,
)

DUPLICATE_CUSTOMERS = """
    SELECT normalised_email, len(customer_ids) AS occurrences, customer_ids
    FROM (SELECT lower(email) AS normalised_email, list_sort(list(customer_id)) AS customer_ids
          FROM stored_customers GROUP BY 1)
    WHERE normalised_email IS NOT NULL AND len(customer_ids) > 1
"""

_ORDERS_WHERE = f"WITH {STORED_ORDERS} SELECT * EXCLUDE (total_amount, currency) FROM loaded_orders WHERE"
ORPHANED_ORDERS = (
    f"{_ORDERS_WHERE} customer_id NOT IN (SELECT customer_id FROM stored_customers)"
)
INVALID_ORDER_STATUS = f"{_ORDERS_WHERE} status = 'unknown'"

INVALID_ORDER_ITEMS = """
    SELECT * EXCLUDE (category),
           CASE WHEN quantity > 0 THEN 'invalid unit_price' WHEN unit_price > 0 THEN 'invalid quantity'
                ELSE 'invalid quantity and unit_price' END AS reason
    FROM stored_order_items WHERE least(quantity, unit_price) <= 0
"""

# Stored tables satisfy unique key and NOT NULL constraints by construction, so only these rules are checked.
_RULES = {
    ("customers", "customer_id"): {
        "email_lowercase": "email <> lower(email)",
        "country_code_length": "length(rtrim(country_code, ' ')) > 2",
    },
    ("orders", "order_id"): {
        "status_allowed": f"status NOT IN {KNOWN_STATUSES} AND status <> 'unknown'",
        "currency_length": "length(rtrim(currency, ' ')) > 3",
        "foreign_key": "customer_id NOT IN (SELECT customer_id FROM stored_customers)",
    },
    ("order_items", "order_id, line_no"): {
        "foreign_key": "order_id NOT IN (SELECT order_id FROM stored_orders)"
    },
}
TABLE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(to_json(struct_pack({key})) AS VARCHAR) AS row_key
        FROM stored_{table} WHERE {violation_condition}"""
    for (table, key), rules in _RULES.items()
    for rule, violation_condition in rules.items()
)

ORDER_TOTAL_DIFFERENCES = f"""
    SELECT order_id,
           CASE WHEN total_amount IS NULL THEN 'no order' WHEN count(line_no) = 0 THEN 'no lines'
                WHEN total_amount <> sum({LINE_AMOUNT}) THEN 'amount differs' END AS finding,
           total_amount, count(line_no) AS line_count,
           CAST(coalesce(sum({LINE_AMOUNT}), 0) AS DECIMAL(33, 2)) AS lines_amount,
           CAST(coalesce(total_amount, 0) - lines_amount AS DECIMAL(33, 2)) AS difference
    FROM (SELECT * FROM stored_orders FULL JOIN stored_order_items USING (order_id))
    GROUP BY order_id, total_amount HAVING finding IS NOT NULL
"""

DOUBLE_SUBMITTED_ORDERS = """
    SELECT order_id, customer_id, total_amount, previous_order_id, gap // 1000000 AS gap_seconds
    FROM (
        SELECT *, lag(order_id) OVER alike AS previous_order_id,
               epoch_us(order_ts) - lag(epoch_us(order_ts)) OVER alike AS gap
        FROM stored_orders WHERE status <> 'refunded'
        WINDOW alike AS (PARTITION BY customer_id, total_amount, currency ORDER BY order_ts, order_id)
    )
    WHERE gap <= 600000000
"""

MATCHED_REFUNDS = f"""
    WITH {STORED_ORDERS}
    SELECT r.order_id, r.customer_id, r.total_amount, p.order_id AS original_order_id,
           CAST(CAST(r.order_ts AS DATE) - CAST(p.order_ts AS DATE) AS INT) AS days_between
    FROM (SELECT * FROM loaded_orders WHERE status = 'refunded') r
    LEFT JOIN (SELECT * FROM loaded_orders WHERE status IN ('placed', 'processing', 'shipped')) p
      ON p.customer_id = r.customer_id AND p.total_amount = r.total_amount
     AND p.currency IS NOT DISTINCT FROM r.currency AND p.order_ts <= r.order_ts
    QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY p.order_ts DESC, p.order_id DESC) = 1
"""

SKU_CATALOG_CONFLICTS = """
    WITH keyed AS (SELECT upper(trim(sku, ' ')) AS sku_key, sku, category FROM stored_order_items),
    main AS (
        SELECT sku_key, category AS main_category FROM keyed WHERE category IS NOT NULL GROUP BY sku_key, category
        QUALIFY row_number() OVER (PARTITION BY sku_key ORDER BY count(*) DESC, category) = 1
    )
    SELECT sku_key, count(*) AS line_count, count(DISTINCT sku) AS spellings, count(DISTINCT category) AS categories,
           main_category, count(*) FILTER (category <> main_category) AS disagreeing_lines
    FROM keyed LEFT JOIN main USING (sku_key)
    GROUP BY sku_key, main_category HAVING spellings > 1 OR categories <> 1
"""

PROPOSED_PRICES = """
    WITH timed AS (SELECT * FROM stored_order_items JOIN stored_orders USING (order_id)),
    sales AS (
        SELECT * FROM timed WHERE unit_price > 0 AND quantity > 0
        QUALIFY row_number() OVER (PARTITION BY sku, order_ts ORDER BY order_id DESC, line_no DESC) = 1
    )
    SELECT t.order_id, t.line_no, t.sku, s.unit_price AS proposed_price, s.order_id AS source_order_id,
           CAST(s.unit_price * t.quantity AS DECIMAL(23, 2)) AS restored_revenue
    FROM (SELECT * FROM timed WHERE unit_price <= 0) t
    ASOF LEFT JOIN sales s ON t.sku = s.sku AND t.order_ts >= s.order_ts
"""

PRICE_OUTLIERS = """
    WITH priced AS (SELECT order_id, line_no, sku, unit_price FROM stored_order_items WHERE unit_price > 0),
    medians AS (SELECT sku, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY sku)
    SELECT *, CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
    FROM priced JOIN medians USING (sku)
    WHERE unit_price >= 10 * median_price OR 10 * unit_price <= median_price
"""

# A single edit leaves the first or last half of the shorter address unchanged, so the halves serve as join keys.
# Stripping the common prefix then shows whether the addresses differ by a single code point.
NEAR_DUPLICATE_EMAILS = """
    WITH addresses AS (
        SELECT lower(email) AS e, min(customer_id) AS id FROM stored_customers WHERE email IS NOT NULL GROUP BY 1
    ),
    halves AS (
        SELECT e, id, shorter, unnest(['<' || left(e, shorter // 2), '>' || right(e, shorter - shorter // 2)]) AS half
        FROM (SELECT *, unnest([length(e), length(e) - 1]) AS shorter FROM addresses)
    ),
    candidates AS (
        SELECT DISTINCT a.e AS email_a, b.e AS email_b, a.id AS customer_id_a, b.id AS customer_id_b
        FROM halves a JOIN halves b USING (shorter, half) WHERE a.e < b.e AND levenshtein(a.e, b.e) <= 4
    ),
    compared AS (
        SELECT *, [i FOR i IN range(1, length(email_a) + 2) IF email_a[i] <> email_b[i]][1] AS first_difference
        FROM candidates
    )
    SELECT * EXCLUDE (first_difference) FROM compared
    WHERE substr(email_a, first_difference + CAST(length(email_a) >= length(email_b) AS INT))
        = substr(email_b, first_difference + CAST(length(email_b) >= length(email_a) AS INT))
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE holders AS (
        SELECT DISTINCT customer_id, {email("email")} AS email
        FROM (SELECT customer_id, email FROM raw_customers UNION ALL SELECT customer_id, email FROM stored_customers)
        WHERE customer_id IS NOT NULL
    ),
    spokes AS (
        SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY email) AS b FROM holders WHERE email IS NOT NULL
    ),
    links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reached (origin, customer_id) AS (
        SELECT customer_id, customer_id FROM holders WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
        UNION
        SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE b > origin
    )
    SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY customer_id
"""
