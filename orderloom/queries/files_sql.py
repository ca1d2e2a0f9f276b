"""DuckDB reference queries for :mod:`orderloom.queries.files`."""

from orderloom.queries.cleaning_sql import email, instant, parse_money_sql, present

_FIELD = '("([^"]|"")*"|[^",]*)'
_CUSTOMER_HEADER = "customer_id,email,full_name,signup_date,country_code"
_ITEM_HEADER = "order_id,line_no,sku,quantity,unit_price,category"


def _csv_fields(lines_table: str) -> str:
    """Build SQL that parses CSV data rows into fields ``f``, with the ``header`` and a well-formed flag ``shapely``."""
    unquoted = """CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END"""
    return f"""(
        SELECT src_pos, delivery, file_name, header,
               [{present(unquoted)} FOR x IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] AS f,
               regexp_full_match(line_text || ',', '({_FIELD},)*')
                   AND len(f) = len(string_split(header, ',')) AS shapely
        FROM (
            SELECT *, first_value(line_text) OVER file AS header FROM {lines_table} WHERE line_text <> ''
            WINDOW file AS (PARTITION BY delivery, file_name ORDER BY src_pos) QUALIFY row_number() OVER file > 1
        )
    )"""


def _is_invalid_integer(expr: str, dtype: str) -> str:
    return rf"({expr} IS NOT NULL AND (NOT regexp_full_match({expr}, '-?\d+') OR TRY_CAST({expr} AS {dtype}) IS NULL))"


_CUSTOMER_RECORDS = f"""
    customer_records AS (
        SELECT src_pos, delivery, file_name, CAST(g[1] AS BIGINT) AS customer_id, g[2] AS email, g[3] AS full_name,
               g[4] AS signup_date, g[5] AS country_code,
               CASE WHEN len(g) = 5 THEN true ELSE lower(g[6]) = 'true' END AS is_active, problem
        FROM (
            SELECT *, CASE WHEN header NOT IN ('{_CUSTOMER_HEADER}', '{_CUSTOMER_HEADER},is_active') THEN 'wrong header'
                           WHEN NOT shapely OR {_is_invalid_integer("f[1]", "BIGINT")} OR lower(f[6]) NOT IN ('true', 'false')
                               THEN 'broken line' END AS problem,
                   CASE WHEN problem IS NULL THEN f END AS g
            FROM {_csv_fields("customer_csv_lines")}
        )
    )"""

_ITEM_RECORDS = f"""
    item_records AS (
        SELECT delivery, file_name, CAST(g[1] AS BIGINT) AS order_id, CAST(g[2] AS BIGINT) AS line_no, g[3] AS sku,
               CAST(g[4] AS INT) AS quantity, {parse_money_sql("g[5]")} AS unit_price, g[6] AS category, problem
        FROM (
            SELECT *, CASE WHEN header <> '{_ITEM_HEADER}' THEN 'wrong header'
                           WHEN NOT shapely OR {_is_invalid_integer("f[1]", "BIGINT")} OR {_is_invalid_integer("f[2]", "BIGINT")}
                               OR {_is_invalid_integer("f[4]", "INT")} THEN 'broken line' END AS problem,
                   CASE WHEN problem IS NULL THEN f END AS g
            FROM {_csv_fields("item_csv_lines")}
        )
    )"""


def _json_type(key: str) -> str:
    return f"coalesce(json_type(j, '$.{key}'), 'NULL')"


def _is_invalid_json_id(key: str) -> str:
    out_of_range = _is_invalid_integer(f"(j ->> '{key}')", "BIGINT")
    return f"({_json_type(key)} NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR {out_of_range})"


ORDER_RECORDS = f"""
    order_records AS (
        SELECT delivery, file_name, CAST(g ->> 'order_id' AS BIGINT) AS order_id,
               CAST(g ->> 'customer_id' AS BIGINT) AS customer_id,
               g ->> 'order_ts' AS order_ts, g ->> 'status' AS status,
               {parse_money_sql("(g ->> 'total_amount')")} AS total_amount, g ->> 'currency' AS currency, problem
        FROM (
            SELECT *, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT'
                             OR {_is_invalid_json_id("order_id")} OR {_is_invalid_json_id("customer_id")}
                             OR {_json_type("order_ts")} NOT IN ('NULL', 'VARCHAR')
                             OR {_json_type("status")} NOT IN ('NULL', 'VARCHAR')
                             OR {_json_type("currency")} NOT IN ('NULL', 'VARCHAR')
                             OR {_json_type("total_amount")} IN ('BOOLEAN', 'ARRAY', 'OBJECT')
                           THEN 'broken line' END AS problem,
                   CASE WHEN problem IS NULL THEN j END AS g
            FROM (SELECT *, TRY_CAST(line_text AS JSON) AS j FROM order_jsonl_lines WHERE line_text <> '')
        )
    )"""

CUSTOMER_FILE_RECORDS = (
    f"WITH {_CUSTOMER_RECORDS} SELECT * EXCLUDE (src_pos) FROM customer_records"
)
ORDER_FILE_RECORDS = f"WITH {ORDER_RECORDS} SELECT * FROM order_records"
ITEM_FILE_RECORDS = f"WITH {_ITEM_RECORDS} SELECT * FROM item_records"

_WRONG_HEADERS = f"""
    wrong_headers AS (
        SELECT 'customers' AS feed, delivery, file_name FROM customer_csv_lines WHERE line_text <> ''
        GROUP BY ALL HAVING arg_min(line_text, src_pos) NOT IN ('{_CUSTOMER_HEADER}', '{_CUSTOMER_HEADER},is_active')
        UNION ALL
        SELECT 'order_items', delivery, file_name FROM item_csv_lines WHERE line_text <> ''
        GROUP BY ALL HAVING arg_min(line_text, src_pos) <> '{_ITEM_HEADER}'
    )"""

DELIVERY_OUTCOMES = f"""
    WITH {_CUSTOMER_RECORDS}, {ORDER_RECORDS}, {_ITEM_RECORDS}, {_WRONG_HEADERS},
    c AS (
        SELECT * FROM customer_records
        QUALIFY row_number() OVER (PARTITION BY delivery, {email("email")} ORDER BY src_pos) = 1
    ),
    o AS (SELECT * FROM order_records SEMI JOIN c USING (delivery, customer_id)),
    i AS (SELECT * FROM item_records SEMI JOIN o USING (delivery, order_id)),
    failed AS (
        SELECT delivery FROM wrong_headers
        UNION SELECT delivery FROM customer_records
        WHERE problem IS NOT NULL OR (signup_date IS NOT NULL AND {instant("signup_date")} IS NULL)
        UNION SELECT delivery FROM order_records
        WHERE problem IS NOT NULL OR (order_ts IS NOT NULL AND {instant("order_ts")} IS NULL)
        UNION SELECT delivery FROM item_records WHERE problem IS NOT NULL
        UNION SELECT delivery FROM c WHERE customer_id IS NULL OR length(rtrim(country_code, ' ')) > 2
        UNION SELECT delivery FROM o
        WHERE order_id IS NULL OR order_ts IS NULL OR total_amount IS NULL OR length(rtrim(currency, ' ')) > 3
        UNION SELECT delivery FROM i WHERE line_no IS NULL OR sku IS NULL OR quantity IS NULL OR unit_price IS NULL
        UNION SELECT delivery FROM c GROUP BY delivery, customer_id HAVING count(*) > 1
        UNION SELECT delivery FROM o GROUP BY delivery, order_id HAVING count(*) > 1
        UNION SELECT delivery FROM i GROUP BY delivery, order_id, line_no HAVING count(*) > 1
    ),
    deliveries AS (
        SELECT delivery, delivery NOT IN (SELECT delivery FROM failed) AS ok
        FROM (SELECT delivery FROM customer_csv_lines UNION SELECT delivery FROM order_jsonl_lines
              UNION SELECT delivery FROM item_csv_lines)
    )
    SELECT delivery, CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status,
           CASE WHEN ok THEN (SELECT count(*) FROM c WHERE c.delivery = d.delivery) END AS customers_loaded,
           CASE WHEN ok THEN (SELECT count(*) FROM o WHERE o.delivery = d.delivery) END AS orders_loaded,
           CASE WHEN ok THEN (SELECT count(*) FROM i WHERE i.delivery = d.delivery) END AS order_items_loaded
    FROM deliveries d
"""

FILE_AUDIT = f"""
    WITH {_CUSTOMER_RECORDS}, {ORDER_RECORDS}, {_ITEM_RECORDS}, {_WRONG_HEADERS},
    all_records AS (
        SELECT 'customers' AS feed, delivery, file_name, problem, signup_date AS written FROM customer_records
        UNION ALL SELECT 'orders', delivery, file_name, problem, order_ts FROM order_records
        UNION ALL SELECT 'order_items', delivery, file_name, problem, NULL FROM item_records
    )
    SELECT feed, delivery, file_name, count(*) - count(is_header) AS records, count(is_header) > 0 AS wrong_header,
           count(*) FILTER (problem = 'broken line') AS broken_lines,
           count(written) - count({instant("written")}) AS unreadable_times
    FROM (SELECT * FROM all_records UNION ALL BY NAME SELECT *, true AS is_header FROM wrong_headers)
    GROUP BY ALL
"""
