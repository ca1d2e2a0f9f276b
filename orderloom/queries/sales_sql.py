"""DuckDB reference queries for the exact results of :mod:`orderloom.queries.sales`."""

from orderloom.queries.cleaning_sql import LINE_AMOUNT, STORED_ORDERS, daily_metrics_sql

DAILY_METRICS = (
    f"WITH {STORED_ORDERS} {daily_metrics_sql('loaded_orders')} ORDER BY date"
)

CUSTOMER_ORDERS = f"WITH {STORED_ORDERS} SELECT * FROM loaded_orders JOIN stored_customers USING (customer_id)"

LIFETIME_SPEND = """
    SELECT customer_id, email, full_name, CAST(sum(total_amount) AS DECIMAL(22, 2)) AS lifetime_spend
    FROM stored_orders JOIN stored_customers USING (customer_id) GROUP BY ALL
"""
TOP_CUSTOMERS = f"{LIFETIME_SPEND} ORDER BY lifetime_spend DESC, customer_id LIMIT 10"

LINE_TOTALS = f"""CAST(sum({LINE_AMOUNT}) AS DECIMAL(33, 2)) AS total_revenue,
    CAST(sum(quantity) AS BIGINT) AS units_sold"""
SKU_SALES = f"SELECT sku, {LINE_TOTALS} FROM stored_order_items GROUP BY sku"
TOP_SKUS = f"{SKU_SALES} ORDER BY total_revenue DESC, sku LIMIT 10"

GAP_FILLED_DAILY_METRICS = f"""
    WITH daily AS ({DAILY_METRICS})
    SELECT date, coalesce(orders_count, 0) AS orders_count, coalesce(total_revenue, 0) AS total_revenue
    FROM (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily)
    LEFT JOIN daily USING (date)
"""

DAILY_ORDER_TRENDS = f"""
    SELECT *, CAST(sum(orders_count) OVER week AS BIGINT) AS orders_7d,
           CAST(sum(total_revenue) OVER week AS DECIMAL(22, 2)) AS revenue_7d,
           CAST(total_revenue - lag(total_revenue, 7) OVER (ORDER BY date) AS DECIMAL(22, 2)) AS revenue_change,
           CAST(sum(total_revenue) OVER (ORDER BY date) AS DECIMAL(22, 2)) AS running_revenue
    FROM ({GAP_FILLED_DAILY_METRICS})
    WINDOW week AS (ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def _sum_amount_where(condition: str) -> str:
    return f"CAST(sum(CASE WHEN {condition} THEN total_amount ELSE 0 END) AS DECIMAL(22, 2))"


NET_REVENUE_BY_CURRENCY = f"""
    WITH {STORED_ORDERS}
    SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, currency, count(*) AS orders_count,
           {_sum_amount_where("true")} AS gross_revenue,
           {_sum_amount_where("status IN ('placed', 'processing', 'shipped')")} AS net_revenue,
           {_sum_amount_where("status = 'cancelled'")} AS cancelled_amount,
           {_sum_amount_where("status = 'refunded'")} AS refunded_amount,
           CAST(gross_revenue - net_revenue - cancelled_amount - refunded_amount AS DECIMAL(22, 2)) AS unknown_amount
    FROM loaded_orders GROUP BY 1, 2
"""

SPEND_CONCENTRATION = f"""
    SELECT customer_id, lifetime_spend, row_number() OVER ranking AS spend_rank,
           CAST(sum(lifetime_spend) OVER ranking AS DECIMAL(22, 2)) AS cumulative_spend,
           CAST(cumulative_spend AS DOUBLE) / CAST(nullif(sum(lifetime_spend) OVER (), 0) AS DOUBLE) AS cumulative_share
    FROM ({LIFETIME_SPEND})
    WINDOW ranking AS (ORDER BY lifetime_spend DESC, customer_id)
"""

SIGNUP_COHORT_RETENTION = f"""
    WITH {STORED_ORDERS},
    members AS (
        SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
               count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
        FROM stored_customers WHERE signup_date IS NOT NULL
    )
    SELECT cohort_month, CAST(date_diff('month', cohort_month, CAST(order_ts AS DATE)) AS INT) AS months_since,
           cohort_size, count(DISTINCT customer_id) AS buyers,
           CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_revenue, buyers / cohort_size AS retention
    FROM loaded_orders JOIN members USING (customer_id) GROUP BY 1, 2, 3
"""

REVENUE_ROLLUP = f"""
    WITH {STORED_ORDERS}
    SELECT CAST(3 - bit_count(grouping(month, country_code, category)) AS INT) AS level, month, country_code, category,
           {LINE_TOTALS}, count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS customers_count
    FROM (
        SELECT *, CAST(date_trunc('month', order_ts) AS DATE) AS month
        FROM stored_order_items JOIN loaded_orders USING (order_id) JOIN stored_customers USING (customer_id)
    )
    GROUP BY ROLLUP (month, country_code, category) HAVING count(*) > 0
"""

TOP_SKUS_PER_CATEGORY = f"""
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, sku) AS revenue_rank,
           row_number() OVER (PARTITION BY category ORDER BY units_sold DESC, sku) AS units_rank
    FROM (SELECT category, sku, {LINE_TOTALS} FROM stored_order_items GROUP BY category, sku)
    QUALIFY revenue_rank <= 10 OR units_rank <= 10
"""

_BASKETS = "baskets AS (SELECT DISTINCT order_id, sku FROM stored_order_items WHERE quantity > 0)"
_BASKET_COUNT = "(SELECT count(DISTINCT order_id) FROM baskets)"

SKU_PAIR_AFFINITY = f"""
    WITH {_BASKETS}, counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS holders FROM baskets)
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both, a.holders AS orders_a, b.holders AS orders_b,
           count(*) * {_BASKET_COUNT} / (a.holders * b.holders) AS lift
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.sku < b.sku
    GROUP BY a.sku, b.sku, a.holders, b.holders HAVING count(*) >= 5
"""

FREQUENT_SKU_SETS = f"""
    WITH RECURSIVE {_BASKETS},
    contained (order_id, skus) AS (
        SELECT order_id, [sku] FROM baskets
        UNION ALL
        SELECT order_id, list_append(skus, sku) FROM contained JOIN baskets USING (order_id) WHERE sku > skus[-1]
        QUALIFY count(*) OVER (PARTITION BY skus, sku) >= greatest(5, {_BASKET_COUNT} / 1000)
    )
    SELECT skus, CAST(len(skus) AS INT) AS set_size, count(*) AS orders_count
    FROM contained WHERE len(skus) > 1 GROUP BY skus
"""

DAILY_BASE_REVENUE = f"""
    WITH {STORED_ORDERS},
    converted AS (
        SELECT CAST(order_ts AS DATE) AS date, total_amount, CASE WHEN currency = 'USD' THEN 1 ELSE (
            SELECT arg_max(rate, (rate_date, rate_id)) FROM exchange_rates quote
            WHERE quote.currency = o.currency AND rate > 0 AND rate_date <= CAST(o.order_ts AS DATE)
        ) END AS factor
        FROM loaded_orders o
    )
    SELECT date, count(*) AS orders_count, count(*) - count(factor) AS unconverted_orders,
           CAST(coalesce(sum(round(CAST(total_amount AS DECIMAL(20, 2)) * factor, 2)), 0) AS DECIMAL(33, 2))
               AS base_revenue
    FROM converted GROUP BY date
"""
