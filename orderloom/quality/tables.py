"""The four data quality views and full constraint validation for loaded tables.

Each view is a Spark SQL template, used both as the catalog view definition and by a
function that runs it on arbitrary DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.operators.constraints import find_violations
from orderloom.operators.frames import union_all
from orderloom.schema import TABLES, UNKNOWN_STATUS, Frames

DUPLICATE_CUSTOMERS = """
    SELECT lower(email) AS normalised_email,
           count(*) AS occurrences,
           sort_array(collect_list(customer_id)) AS customer_ids
    FROM {customers}
    WHERE email IS NOT NULL
    GROUP BY lower(email)
    HAVING count(*) > 1
"""

ORPHANED_ORDERS = """
    SELECT order_id, customer_id, order_ts, status
    FROM {orders} ANTI JOIN {customers} USING (customer_id)
"""

INVALID_LINE_CONDITION = "quantity <= 0 OR unit_price <= 0"

INVALID_ORDER_ITEMS = f"""
    SELECT order_id, line_no, sku, quantity, unit_price,
           'invalid ' || concat_ws(' and ', CASE WHEN quantity <= 0 THEN 'quantity' END,
                                            CASE WHEN unit_price <= 0 THEN 'unit_price' END) AS reason
    FROM {{order_items}}
    WHERE {INVALID_LINE_CONDITION}
"""

INVALID_ORDER_STATUS = f"""
    SELECT order_id, customer_id, order_ts, status FROM {{orders}} WHERE status = '{UNKNOWN_STATUS}'
"""


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Find emails shared by multiple customers, ignoring case, each with an array of their customer ids."""
    return customers.sparkSession.sql(DUPLICATE_CUSTOMERS, customers=customers)


def orphaned_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Find orders whose customer does not exist."""
    return orders.sparkSession.sql(ORPHANED_ORDERS, customers=customers, orders=orders)


def invalid_order_items(order_items: DataFrame) -> DataFrame:
    """Find lines with a non-positive quantity or unit price, with a ``reason`` listing the invalid columns."""
    return order_items.sparkSession.sql(INVALID_ORDER_ITEMS, order_items=order_items)


def invalid_order_status(orders: DataFrame) -> DataFrame:
    """Find orders whose status was not recognised at load time."""
    return orders.sparkSession.sql(INVALID_ORDER_STATUS, orders=orders)


def table_violations(tables: Frames) -> DataFrame:
    """Find primary key, foreign key, not-null, value and code length violations, which the catalog does not prevent."""
    df_by_table = dict(zip(TABLES, tables))
    return union_all(
        find_violations(df_by_table[table], table, df_by_table.get(table.parent))
        for table in TABLES
    )
