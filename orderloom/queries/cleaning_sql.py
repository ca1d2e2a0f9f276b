"""DuckDB SQL for parsing raw values and cleaning the feeds, shared by the other ``*_sql`` modules.

Timestamps are returned as naive UTC values, so no query depends on DuckDB's session time zone.
"""

MISSING_MARKERS = """('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
KNOWN_STATUSES = "('placed', 'processing', 'shipped', 'cancelled', 'refunded')"
# Widen the decimal first; DuckDB would otherwise limit the product to 18 digits of precision.
LINE_AMOUNT = "CAST(unit_price AS DECIMAL(23, 2)) * quantity"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def present(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_MARKERS} THEN {expr} END"


def email(expr: str) -> str:
    email_pattern = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\n?"
    return f"CASE WHEN regexp_full_match(lower({expr}), '{email_pattern}') THEN lower({expr}) END"


def code(expr: str, width: int) -> str:
    return f"CASE WHEN length(rtrim({expr}, ' ')) <= {width} THEN rpad(rtrim({expr}, ' '), {width}, ' ') END"


def status(expr: str) -> str:
    return f"CASE WHEN {expr} IN {KNOWN_STATUSES} THEN {expr} ELSE 'unknown' END"


def parse_decimal_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{NUMBER_PATTERN}') THEN TRY_CAST({expr} AS DECIMAL(38, 20)) END"


def parse_money_sql(expr: str) -> str:
    return f"TRY_CAST(round({parse_decimal_sql(expr)}, 2) AS DECIMAL(12, 2))"


def instant(expr: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    time_re = r"([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    offset_re = r"([+-])(\d\d):([0-5]\d)"
    offset_parts = (
        f"regexp_extract({trimmed}, '{offset_re}$', ['sign', 'hours', 'minutes'])"
    )
    offset_minutes = (
        f"coalesce(TRY_CAST({offset_parts}.sign || {offset_parts}.hours AS INT) * 60"
        f" + TRY_CAST({offset_parts}.sign || {offset_parts}.minutes AS INT), 0)"
    )
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d{{4}}(-\d\d-|/\d\d/)\d\d([T ]{time_re}(Z|{offset_re})?)?') AND {trimmed} NOT LIKE '0000%'
            THEN TRY_CAST(regexp_replace({trimmed}, '(Z|{offset_re})$', '') AS TIMESTAMP) - to_minutes({offset_minutes})
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d(:\d\d)?)?')
            THEN coalesce(try_strptime({trimmed}, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']),
                          try_strptime({trimmed}, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']))
        WHEN regexp_full_match({trimmed}, '[A-Z][a-z][a-z] \d\d?, \d{{4}}') THEN try_strptime({trimmed}, '%b %d, %Y')
        WHEN regexp_full_match({trimmed}, '\d{{8}}') THEN try_strptime({trimmed}, '%Y%m%d')
    END"""


STORED_ORDERS = """
    loaded_orders AS (
        SELECT * REPLACE (make_timestamp(epoch_us(order_ts)) AS order_ts) FROM stored_orders
    )"""

CLEAN_CUSTOMERS = f"""
    typed_customers AS (
        SELECT src_pos, customer_id, {email("email")} AS email, {present("full_name")} AS full_name,
               CAST({instant("signup_date")} AS DATE) AS signup_date,
               {code(present("country_code"), 2)} AS country_code, is_active
        FROM raw_customers
    ),
    first_customers AS (
        SELECT * FROM typed_customers QUALIFY row_number() OVER (PARTITION BY email ORDER BY src_pos) = 1
    ),
    kept_customers AS (
        SELECT * EXCLUDE (src_pos) FROM first_customers WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_pos DESC) = 1
    )"""

USABLE_ORDERS = f"""
    typed_orders AS (
        SELECT src_pos, order_id, customer_id, {instant("order_ts")} AS order_ts, {status("status")} AS status,
               {parse_money_sql("total_amount")} AS total_amount, {code("currency", 3)} AS currency
        FROM raw_orders
    ),
    usable_orders AS (
        SELECT * FROM typed_orders
        WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL AND total_amount IS NOT NULL
    )"""

USABLE_ITEMS = f"""
    usable_items AS (
        SELECT DISTINCT * FROM (
            SELECT order_id, line_no, {present("sku")} AS sku, quantity,
                   abs({parse_money_sql("unit_price")}) AS unit_price, {present("category")} AS category
            FROM raw_order_items
        )
        WHERE order_id IS NOT NULL AND line_no IS NOT NULL AND sku IS NOT NULL
          AND quantity IS NOT NULL AND unit_price IS NOT NULL
    )"""

LATEST_PER_ORDER = (
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_pos DESC) = 1"
)
UNIQUE_LINE_KEY_FILTER = "QUALIFY count(*) OVER (PARTITION BY order_id, line_no) = 1"

CLEAN_ROWS = f"""{CLEAN_CUSTOMERS}, {USABLE_ORDERS}, {USABLE_ITEMS},
    kept_orders AS (
        SELECT * FROM usable_orders WHERE customer_id IN (SELECT customer_id FROM kept_customers) {LATEST_PER_ORDER}
    ),
    kept_items AS (
        SELECT * FROM usable_items WHERE order_id IN (SELECT order_id FROM kept_orders) {UNIQUE_LINE_KEY_FILTER}
    )"""


def daily_metrics_sql(orders: str) -> str:
    """Build the daily metrics query. The average is rounded in integer cents to avoid DuckDB's float division."""
    return f"""
        SELECT date, orders_count, total_revenue,
               CAST(sign(cents) * ((2 * abs(cents) + orders_count) // (2 * orders_count)) * 0.01 AS DECIMAL(12, 2))
                   AS average_order_value
        FROM (
            SELECT CAST(order_ts AS DATE) AS date, count(*) AS orders_count,
                   CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_revenue,
                   CAST(sum(total_amount) * 100 AS BIGINT) AS cents
            FROM {orders} GROUP BY 1
        )"""
