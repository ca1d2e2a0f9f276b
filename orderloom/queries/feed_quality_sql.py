"""DuckDB reference queries for the exact results of :mod:`orderloom.queries.feed_quality`."""

from orderloom.queries.cleaning_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_ROWS,
    KNOWN_STATUSES,
    LATEST_PER_ORDER,
    MISSING_MARKERS,
    NUMBER_PATTERN,
    USABLE_ORDERS,
    code,
    email,
    parse_decimal_sql,
    instant,
    parse_money_sql,
    present,
    status,
)

_UNION = "\nUNION ALL\n"

MISSING_REQUIRED_VALUES = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {id_columns} FROM raw_{table}
        WHERE {present(column) if column in ("sku", "unit_price") else column} IS NULL"""
    for table, id_columns, required_columns in (
        (
            "customers",
            "src_pos, customer_id AS key_id, CAST(NULL AS BIGINT) AS line_no",
            "customer_id",
        ),
        (
            "orders",
            "src_pos, order_id, NULL",
            "order_id customer_id order_ts status total_amount",
        ),
        (
            "order_items",
            "NULL, order_id, line_no",
            "order_id line_no sku quantity unit_price",
        ),
    )
    for column in required_columns.split()
)


def _union_raw_and_stored(table: str, columns: str) -> str:
    return f"(SELECT {columns}, true AS sent FROM raw_{table} UNION ALL SELECT {columns}, false FROM stored_{table})"


_ROW_COUNTS_BY_SOURCE = (
    "count(*) FILTER (sent) AS incoming_rows, count(*) FILTER (NOT sent) AS stored_rows"
)

DUPLICATE_KEYS = f"""
    SELECT 'order_items' AS table_name, order_id AS key_id, line_no, {_ROW_COUNTS_BY_SOURCE}
    FROM {_union_raw_and_stored("order_items", "order_id, line_no")}
    WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY order_id, line_no HAVING count(*) > 1
    UNION ALL
    SELECT 'orders', order_id, NULL, {_ROW_COUNTS_BY_SOURCE} FROM {_union_raw_and_stored("orders", "order_id")}
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
    UNION ALL
    SELECT 'customers', customer_id, NULL, {_ROW_COUNTS_BY_SOURCE} FROM {_union_raw_and_stored("customers", "customer_id")}
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""

MISSING_PARENTS = _UNION.join(
    f"""SELECT '{child}' AS table_name, {key} AS missing_id, {_ROW_COUNTS_BY_SOURCE}
        FROM {_union_raw_and_stored(child, key)} AS children ANTI JOIN {_union_raw_and_stored(parent, key)} AS parents USING ({key})
        WHERE {key} IS NOT NULL GROUP BY {key}"""
    for child, parent, key in (
        ("orders", "customers", "customer_id"),
        ("order_items", "orders", "order_id"),
    )
)

VALUE_RULE_VIOLATIONS = f"""
    SELECT 'customers' AS table_name, 'email_lowercase' AS rule, src_pos, email AS raw_value FROM raw_customers
    WHERE {present("email")} <> lower(email)
    UNION ALL SELECT 'customers', 'country_code_length', src_pos, country_code FROM raw_customers
    WHERE length(rtrim({present("country_code")}, ' ')) > 2
    UNION ALL SELECT 'orders', 'status_allowed', src_pos, status FROM raw_orders
    WHERE status NOT IN {KNOWN_STATUSES} AND status <> 'unknown'
    UNION ALL SELECT 'orders', 'currency_length', src_pos, currency FROM raw_orders
    WHERE length(rtrim(currency, ' ')) > 3
"""

PARSED_TIMES = f"""
    SELECT column_name, src_pos, instant, CAST(instant AS DATE) AS utc_day,
           CASE WHEN instant IS NOT NULL THEN 'ok' WHEN written IS NULL THEN 'missing' ELSE 'unreadable' END AS outcome
    FROM (
        SELECT *, {instant("written")} AS instant
        FROM (SELECT 'order_ts' AS column_name, src_pos, order_ts AS written FROM raw_orders
              UNION ALL SELECT 'signup_date', src_pos, {present("signup_date")} FROM raw_customers)
    )
"""

PARSED_MONEY = f"""
    SELECT column_name, raw_value, amount,
           CASE WHEN written IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(trim(written, ' '), '{NUMBER_PATTERN}') THEN 'unreadable'
                WHEN amount IS NULL THEN 'overflow'
                WHEN amount = {parse_decimal_sql("written")} THEN 'exact' ELSE 'rounded' END AS outcome,
           count(*) AS row_count
    FROM (
        SELECT *, {parse_money_sql("written")} AS amount
        FROM (SELECT 'total_amount' AS column_name, total_amount AS raw_value, total_amount AS written FROM raw_orders
              UNION ALL SELECT 'unit_price', unit_price, {present("unit_price")} FROM raw_order_items)
    )
    GROUP BY ALL
"""

_COUNTRY = present("country_code")

CLEANING_REPAIRS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{repair}' AS repair, count(*) AS row_count
        FROM raw_{table} WHERE {condition}"""
    for table, column, repair, condition in (
        ("customers", "email", "lower-cased", f"{email('email')} <> email"),
        (
            "customers",
            "email",
            "set to null",
            f"email NOT IN {MISSING_MARKERS} AND {email('email')} IS NULL",
        ),
        (
            "customers",
            "signup_date",
            "set to null",
            f"signup_date NOT IN {MISSING_MARKERS} AND {instant('signup_date')} IS NULL",
        ),
        (
            "customers",
            "country_code",
            "padded or trimmed",
            f"{code(_COUNTRY, 2)} <> country_code",
        ),
        (
            "customers",
            "country_code",
            "set to null",
            f"length(rtrim({_COUNTRY}, ' ')) > 2",
        ),
        (
            "orders",
            "status",
            "set to unknown",
            f"{status('status')} IS DISTINCT FROM status",
        ),
        (
            "orders",
            "currency",
            "padded or trimmed",
            f"{code('currency', 3)} <> currency",
        ),
        ("orders", "currency", "set to null", "length(rtrim(currency, ' ')) > 3"),
        (
            "order_items",
            "unit_price",
            "sign dropped",
            f"{parse_money_sql('unit_price')} < 0",
        ),
    )
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN later.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in ("customer_id", "order_ts", "status", "total_amount", "currency")
)

ORDER_CORRECTIONS = f"""
    WITH {USABLE_ORDERS}
    SELECT later.src_pos, later.order_id, earlier.src_pos AS previous_src_pos,
           concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
           later.total_amount - earlier.total_amount AS amount_change
    FROM usable_orders later
    ASOF JOIN usable_orders earlier ON later.order_id = earlier.order_id AND later.src_pos > earlier.src_pos
    WHERE changed_columns <> ''
"""

UNKNOWN_STATUS_VALUES = f"""
    SELECT status AS raw_status, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
           min(src_pos) AS first_src_pos, max(src_pos) AS last_src_pos,
           CASE WHEN lower(trim(status, ' ')) IN {KNOWN_STATUSES} THEN lower(trim(status, ' ')) END AS likely_status
    FROM raw_orders WHERE status IS NULL OR status NOT IN {KNOWN_STATUSES} GROUP BY status
"""


def _profile(table: str, column: str, is_text: bool) -> str:
    value = present(column) if is_text and table != "orders" else column
    length = f"CAST({f'length({value})' if is_text else 'NULL'} AS INT)"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({value}) AS missing_count, count(DISTINCT {value}) AS distinct_count,
               min({length}) AS min_length, max({length}) AS max_length
        FROM raw_{table}"""


COLUMN_PROFILE = _UNION.join(
    _profile(table, column, column in text_columns.split())
    for table, text_columns, other_columns in (
        (
            "customers",
            "email full_name signup_date country_code",
            "customer_id is_active",
        ),
        ("orders", "order_ts status total_amount currency", "order_id customer_id"),
        ("order_items", "sku unit_price category", "order_id line_no quantity"),
    )
    for column in f"{text_columns} {other_columns}".split()
)

LATE_ORDER_ARRIVALS = f"""
    WITH {USABLE_ORDERS}
    SELECT *, (epoch_us(latest_seen) - epoch_us(order_ts)) // 1000000 AS seconds_late
    FROM (
        SELECT src_pos, order_id, order_ts,
               max(order_ts) OVER (ORDER BY src_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen
        FROM typed_orders WHERE order_ts IS NOT NULL
    )
    WHERE order_ts < latest_seen - INTERVAL 24 HOURS
"""

LOAD_RECONCILIATION = f"""
    WITH {CLEAN_ROWS}
    SELECT *, rows_read - rows_loaded - rows_orphaned AS rows_other
    FROM (
        SELECT 'customers' AS table_name, (SELECT count(*) FROM raw_customers) AS rows_read,
               (SELECT count(*) FROM kept_customers) AS rows_loaded, 0 AS rows_orphaned
        UNION ALL
        SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM kept_orders),
               (SELECT count(*) FROM raw_orders ANTI JOIN kept_customers USING (customer_id))
        UNION ALL
        SELECT 'order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM kept_items),
               (SELECT count(*) FROM raw_order_items ANTI JOIN kept_orders USING (order_id))
    )
"""

DROPPED_DUPLICATE_CUSTOMERS = f"""
    WITH {CLEAN_CUSTOMERS}
    SELECT src_pos, customer_id, email, first_value(src_pos) OVER same AS kept_src_pos,
           first_value(customer_id) OVER same AS kept_customer_id,
           CASE WHEN email IS NULL THEN 'no valid email' ELSE 'same email' END AS reason
    FROM typed_customers WINDOW same AS (PARTITION BY email ORDER BY src_pos) QUALIFY src_pos > kept_src_pos
"""

REVENUE_LOST_TO_DEDUP = f"""
    WITH {CLEAN_ROWS},
    lost AS (
        SELECT customer_id, count(email) > 0 AS had_valid_email
        FROM typed_customers ANTI JOIN kept_customers USING (customer_id) GROUP BY customer_id
    ),
    latest AS (SELECT * FROM usable_orders {LATEST_PER_ORDER})
    SELECT customer_id, count(*) AS orders_lost, CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue_lost,
           sum((SELECT count(DISTINCT line_no) FROM raw_order_items i WHERE i.order_id = latest.order_id))::BIGINT
               AS lines_lost,
           had_valid_email
    FROM latest JOIN lost USING (customer_id) GROUP BY customer_id, had_valid_email
"""

MISSING_ORDERS = """
    SELECT order_id, count(*) AS item_rows
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id) WHERE order_id IS NOT NULL GROUP BY order_id
"""
