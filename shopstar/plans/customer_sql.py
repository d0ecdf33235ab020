"""DuckDB statements stating what the customer, stock and refund reports return (used by the tests)."""

from __future__ import annotations

from shopstar.functions import sql_rules as r
from shopstar.plans.model_sql import (
    CURRENT_LINES_SQL,
    CURRENT_ORDERS_SQL,
    SILVER_POSTS_SQL,
    SILVER_STAFF_ASSIGNMENT_SQL,
)


def _exact(x: str) -> str:
    return f"coalesce(sum(CAST({x} AS DECIMAL(38,10))), 0)"


_O = f"({CURRENT_ORDERS_SQL})"

CURRENT_ORDER_DETAILS_SQL = f"""
WITH m AS (
  SELECT post_id AS order_id, {r.clean('meta_key')} AS k, {r.clean('meta_value')} AS v FROM wp_postmeta
  WHERE post_id IS NOT NULL AND meta_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id, k ORDER BY run_date DESC, line_no DESC) = 1
), w AS (
  SELECT order_id, {r.integer("max(v) FILTER (k = '_customer_user')")} AS account,
    max(lower(v)) FILTER (k = '_billing_email') AS email, max(lower(v)) FILTER (k = '_billing_city') AS city,
    max(v) FILTER (k = '_payment_method') AS payment_method, max(v) FILTER (k = '_sales_channel') AS channel
  FROM m WHERE k IN ('_customer_user', '_billing_email', '_billing_city', '_payment_method', '_sales_channel')
  GROUP BY order_id
)
SELECT order_id, CASE WHEN account > 0 THEN account END AS account, nullif(email, '') AS email, nullif(city, '') AS city,
       nullif(payment_method, '') AS payment_method, nullif(channel, '') AS channel
FROM w
"""

# Labels spread between orders that share an account or an email until none changes.
CUSTOMER_IDENTITY_SQL = f"""
WITH RECURSIVE d AS MATERIALIZED (
  SELECT order_id, account, email FROM ({CURRENT_ORDER_DETAILS_SQL}) WHERE account IS NOT NULL OR email IS NOT NULL
), l AS MATERIALIZED (
  SELECT order_id AS a, min(order_id) OVER (PARTITION BY account) AS b FROM d WHERE account IS NOT NULL
  UNION SELECT order_id, min(order_id) OVER (PARTITION BY email) FROM d WHERE email IS NOT NULL
), e AS MATERIALIZED (SELECT a, b FROM l UNION SELECT b, a FROM l),
reach AS (
  SELECT order_id AS a, order_id AS root FROM d
  UNION SELECT e.a, reach.root FROM reach JOIN e ON e.b = reach.a
)
SELECT a AS order_id, min(root) AS customer_id FROM reach GROUP BY a
"""

REFUND_LINES_SQL = f"""
WITH f AS (
  SELECT ID AS refund_id, post_parent AS order_id, {r.wall_clock('post_date')} AS refunded_at FROM wp_posts
  WHERE post_type = 'shop_order_refund'
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY run_date DESC, line_no) = 1
), a AS (
  SELECT post_id, {r.amount('meta_value')} AS amount FROM wp_postmeta
  WHERE {r.clean('meta_key')} = '_refund_amount' AND meta_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY run_date DESC, line_no DESC) = 1
), j AS (
  SELECT f.refund_id, f.order_id, o.store_name, a.amount,
         date_diff('day', CAST(o.order_timestamp AS DATE), CAST(f.refunded_at AS DATE)) AS days_to_refund
  FROM f LEFT JOIN a ON a.post_id = f.refund_id LEFT JOIN {_O} o ON o.order_id = f.order_id
)
SELECT *, CAST(coalesce(sum(CAST(amount AS DECIMAL(38,10))) OVER s, 0) AS DOUBLE) AS store_amount,
       avg(days_to_refund) OVER s AS store_days
FROM j WINDOW s AS (PARTITION BY store_name)
"""

DIM_CUSTOMER_SQL = f"""
WITH b AS MATERIALIZED (
  SELECT i.customer_id, o.order_id, o.total_value, o.order_timestamp, d.city
  FROM ({CUSTOMER_IDENTITY_SQL}) i JOIN {_O} o USING (order_id) JOIN ({CURRENT_ORDER_DETAILS_SQL}) d USING (order_id)
), s AS (
  SELECT customer_id, count(*) AS orders, {_exact('total_value')} AS revenue, min(order_timestamp) AS first_order,
         max(order_timestamp) AS last_order FROM b GROUP BY customer_id
), f AS (
  SELECT customer_id, {_exact('amount')} AS refunded FROM b JOIN ({REFUND_LINES_SQL}) USING (order_id) GROUP BY customer_id
), c AS (
  SELECT customer_id, city FROM b WHERE city IS NOT NULL GROUP BY customer_id, city
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, city) = 1
)
SELECT customer_id, orders, CAST(revenue AS DOUBLE) AS revenue, CAST(coalesce(refunded, 0) AS DOUBLE) AS refunded,
       CAST(revenue - coalesce(refunded, 0) AS DOUBLE) AS lifetime_value, first_order, last_order, city
FROM s LEFT JOIN f USING (customer_id) LEFT JOIN c USING (customer_id)
"""

COHORT_RETENTION_SQL = f"""
WITH b AS (
  SELECT customer_id, total_value, date_trunc('month', order_timestamp) AS m,
         min(date_trunc('month', order_timestamp)) OVER (PARTITION BY customer_id) AS cohort
  FROM ({CUSTOMER_IDENTITY_SQL}) JOIN {_O} USING (order_id) WHERE order_timestamp IS NOT NULL
), g AS (
  SELECT CAST(cohort AS DATE) AS cohort, date_diff('month', cohort, m) AS month_no, count(DISTINCT customer_id) AS customers,
         count(*) AS orders, CAST({_exact('total_value')} AS DOUBLE) AS revenue
  FROM b GROUP BY 1, 2
)
SELECT *, customers / first_value(customers) OVER (PARTITION BY cohort ORDER BY month_no) AS retention FROM g
"""

STORE_STAFF_MATRIX_SQL = f"""
WITH o AS (SELECT lower(store_name) AS store_name, staff_id, total_value FROM {_O} WHERE staff_id IS NOT NULL),
m AS (SELECT staff_id, count(*) AS n, count(DISTINCT store_name) AS stores FROM o GROUP BY staff_id)
SELECT o.store_name, o.staff_id, count(*) AS orders, CAST({_exact('total_value')} AS DOUBLE) AS revenue,
       count(*) / any_value(m.n) AS share, any_value(m.stores) AS stores
FROM o JOIN m ON o.staff_id = m.staff_id GROUP BY o.store_name, o.staff_id
"""

SALES_CUBE_SQL = f"""
SELECT store_name, month, city, channel, count(*) AS orders, CAST({_exact('total_value')} AS DOUBLE) AS revenue
FROM (
  SELECT coalesce(store_name, '(none)') AS store_name, CAST(date_trunc('month', order_timestamp) AS DATE) AS month,
         coalesce(city, '(none)') AS city, coalesce(channel, '(none)') AS channel, total_value
  FROM {_O} LEFT JOIN ({CURRENT_ORDER_DETAILS_SQL}) USING (order_id) WHERE order_timestamp IS NOT NULL
) GROUP BY CUBE (store_name, month, city, channel)
"""

ORDER_TIME_FALLBACK_SQL = f"""
WITH s AS (
  SELECT * FROM ({SILVER_STAFF_ASSIGNMENT_SQL}) WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY line_no) = 1
), p AS (
  SELECT run_date, order_id, order_timestamp FROM ({SILVER_POSTS_SQL}) WHERE order_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY line_no) = 1
), j AS (
  SELECT s.*, coalesce(s.fecha, p.order_timestamp) AS t, CASE WHEN s.fecha IS NULL THEN 'post' ELSE 'staff' END AS time_source
  FROM s LEFT JOIN p ON s.run_date = p.run_date AND s.order_id = p.order_id
)
SELECT run_date, order_id, t AS order_timestamp, CAST(t AS DATE) AS order_date, {r.hour_key('t')} AS time_id,
       store_name, num_items, total_value, time_source
FROM j WHERE t IS NOT NULL
"""

STOCKOUT_PERIODS_SQL = """
WITH d AS (
  SELECT location_id, product_id, variation_id, run_date, stock_quantity <= 0 AS is_out FROM stock_levels
  WHERE stock_quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, product_id, variation_id, run_date ORDER BY line_no DESC) = 1
), n AS (
  SELECT *, count(*) FILTER (NOT is_out) OVER (PARTITION BY location_id, product_id, variation_id ORDER BY run_date) AS period,
         min(run_date) FILTER (NOT is_out) OVER (PARTITION BY location_id, product_id, variation_id ORDER BY run_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back
  FROM d
)
SELECT location_id, product_id, variation_id, min(run_date) AS from_day, min(back) AS to_day,
       coalesce(min(back) - min(run_date), (SELECT max(run_date) FROM stock_levels) - min(run_date) + 1) AS days
FROM n WHERE is_out GROUP BY location_id, product_id, variation_id, period
"""

STORE_RESTOCK_PLAN_SQL = f"""
WITH s AS (
  SELECT location_id, lower({r.clean('store_name')}) AS store_name FROM stock_levels WHERE store_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY run_date DESC, line_no DESC) = 1
), q AS (
  SELECT location_id, product_id, stock_quantity FROM stock_levels WHERE stock_quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, product_id, variation_id ORDER BY run_date DESC, line_no DESC) = 1
), h AS (
  SELECT store_name, product_id, CAST(sum(stock_quantity) AS BIGINT) AS stock FROM q JOIN s USING (location_id) GROUP BY ALL
), u AS (
  SELECT lower(o.store_name) AS store_name, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS sold
  FROM ({CURRENT_LINES_SQL}) l JOIN {_O} o USING (order_id), (SELECT max(run_date) AS latest FROM stock_levels)
  WHERE CAST(o.order_timestamp AS DATE) BETWEEN latest - 27 AND latest GROUP BY 1, 2
), j AS (
  SELECT h.*, coalesce(u.sold, 0) AS sold, p.lead_days FROM h LEFT JOIN u USING (store_name, product_id)
  LEFT JOIN products p USING (product_id)
)
SELECT store_name, product_id, stock, sold, CASE WHEN sold > 0 THEN stock / (sold / 28) END AS cover_days,
       CASE WHEN lead_days IS NOT NULL THEN greatest(sold * lead_days - 28 * stock, 0) // 28
         + CASE WHEN greatest(sold * lead_days - 28 * stock, 0) % 28 > 0 THEN 1 ELSE 0 END END AS to_order
FROM j
"""

PRODUCT_MARGIN_SQL = f"""
WITH s AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(CAST(line_total AS DECIMAL(30,4))) AS revenue
  FROM ({CURRENT_LINES_SQL}) WHERE quantity IS NOT NULL AND line_total IS NOT NULL GROUP BY product_id
), m AS (
  SELECT product_id, {r.clean('category')} AS category, units, CAST(revenue AS DOUBLE) AS revenue,
         CAST(revenue - units * CAST({r.amount('unit_cost')} AS DECIMAL(15,4)) AS DOUBLE) AS margin
  FROM s JOIN products USING (product_id) WHERE units > 0 AND {r.amount('unit_cost')} IS NOT NULL
)
SELECT *, margin / units AS unit_margin,
       row_number() OVER (PARTITION BY category ORDER BY round(margin / units, 9) DESC, product_id) AS category_rank
FROM m
"""


def _latest(key: str) -> str:
    """The latest amount of one metadata key for every line."""
    return f"""(
  SELECT order_item_id, {r.amount('meta_value')} AS v FROM order_itemmeta
  WHERE {r.clean('meta_key')} = '{key}' AND meta_value IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY run_date DESC, line_no DESC) = 1
)"""


DISCOUNT_RESPONSE_SQL = f"""
WITH d AS (
  SELECT order_id FROM ({CURRENT_LINES_SQL}) JOIN {_latest('_line_subtotal')} USING (order_item_id) WHERE line_total < v
  UNION SELECT order_id FROM order_items WHERE order_item_type = 'coupon'
), o AS (
  SELECT customer_id, total_value, order_id IN (SELECT order_id FROM d WHERE order_id IS NOT NULL) AS reduced
  FROM ({CUSTOMER_IDENTITY_SQL}) JOIN {_O} USING (order_id) WHERE total_value IS NOT NULL
), g AS (
  SELECT customer_id, count(*) AS orders, count(*) FILTER (reduced) AS discounted_orders,
         avg(total_value) FILTER (reduced) AS value_discounted, avg(total_value) FILTER (NOT reduced) AS value_full
  FROM o GROUP BY customer_id
)
SELECT *, CASE WHEN value_full <> 0 THEN value_discounted / value_full END AS response FROM g
"""

RECONCILE_ORDER_VALUES_SQL = f"""
WITH i AS (
  SELECT order_item_id, order_id, order_item_type AS kind FROM order_items WHERE order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY run_date DESC, line_no) = 1
), p AS (
  SELECT order_id, CASE WHEN kind = 'coupon' THEN -1 ELSE 1 END AS sign,
    CASE WHEN kind IN ('line_item', 'fee') THEN lt.v WHEN kind = 'shipping' THEN c.v WHEN kind = 'coupon' THEN da.v END AS a,
    CASE WHEN kind IN ('line_item', 'fee') THEN lx.v WHEN kind = 'shipping' THEN tt.v WHEN kind = 'coupon' THEN dt.v END AS b
  FROM i LEFT JOIN {_latest('_line_total')} lt USING (order_item_id) LEFT JOIN {_latest('_line_tax')} lx USING (order_item_id)
  LEFT JOIN {_latest('cost')} c USING (order_item_id) LEFT JOIN {_latest('total_tax')} tt USING (order_item_id)
  LEFT JOIN {_latest('discount_amount')} da USING (order_item_id)
  LEFT JOIN {_latest('discount_amount_tax')} dt USING (order_item_id)
  WHERE order_id IS NOT NULL
), l AS (
  SELECT order_id, bool_or(a IS NULL OR b IS NULL) AS incomplete,
         sum(sign * (coalesce(CAST(a AS DECIMAL(20,6)), 0) + coalesce(CAST(b AS DECIMAL(20,6)), 0))) AS lines_value
  FROM p GROUP BY order_id
), j AS (
  SELECT order_id, o.order_id IS NOT NULL AS ordered, CAST(total_value AS DECIMAL(20,6)) AS order_value, lines_value, incomplete,
         CAST(total_value AS DECIMAL(20,6)) - lines_value AS difference
  FROM {_O} o FULL JOIN l USING (order_id)
)
SELECT order_id, CAST(order_value AS DOUBLE) AS order_value, CAST(lines_value AS DOUBLE) AS lines_value,
       CAST(difference AS DOUBLE) AS difference,
       CASE WHEN NOT ordered THEN 'no_order' WHEN lines_value IS NULL THEN 'no_lines' WHEN order_value IS NULL THEN 'no_value'
            WHEN incomplete THEN 'incomplete' WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM j
"""

# Every shelf is written out for every day of the period, unlike in the job.
STOCK_TURNOVER_SQL = f"""
WITH d AS (
  SELECT location_id, product_id, variation_id, run_date, greatest(stock_quantity, 0) AS level FROM stock_levels
  WHERE stock_quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, product_id, variation_id, run_date ORDER BY line_no DESC) = 1
), e AS (SELECT min(run_date) AS first_day, max(run_date) AS latest FROM stock_levels),
days AS (SELECT CAST(unnest(generate_series(first_day, latest, INTERVAL 1 DAY)) AS DATE) AS day FROM e),
f AS (
  SELECT product_id, day, level FROM d JOIN days ON run_date <= day
  QUALIFY row_number() OVER (PARTITION BY location_id, product_id, variation_id, day ORDER BY run_date DESC) = 1
), h AS (
  SELECT product_id, sum(level) / (SELECT count(*) FROM days) AS mean_stock,
         CAST(coalesce(sum(level) FILTER (day = (SELECT latest FROM e)), 0) AS BIGINT) AS last_stock
  FROM f GROUP BY product_id
), s AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS sold, max(CAST(order_timestamp AS DATE)) FILTER (quantity > 0) AS last_sale
  FROM ({CURRENT_LINES_SQL}) JOIN {_O} USING (order_id), e
  WHERE CAST(order_timestamp AS DATE) BETWEEN first_day AND latest GROUP BY product_id
)
SELECT product_id, mean_stock, last_stock, coalesce(sold, 0) AS sold, last_sale,
       CASE WHEN mean_stock <> 0 THEN coalesce(sold, 0) / mean_stock END AS turnover,
       last_stock * {r.amount('unit_cost')} AS tied_up
FROM h LEFT JOIN s USING (product_id) LEFT JOIN products USING (product_id)
"""

SALES_STAR_SQL = f"""
SELECT order_item_id, coalesce(o.order_id, -1) AS order_id, coalesce(product_id, -1) AS product_id,
       CASE WHEN product_id IS NULL THEN -1 ELSE coalesce(variation_id, -1) END AS variation_id,
       CASE WHEN o.order_id IS NULL THEN -1 ELSE coalesce(customer_id, -1) END AS customer_id,
       coalesce(staff_id, -1) AS staff_id, coalesce({r.hour_key('order_timestamp')}, -1) AS time_id,
       quantity, line_total, line_tax
FROM ({CURRENT_LINES_SQL}) l LEFT JOIN {_O} o ON l.order_id = o.order_id
LEFT JOIN ({CUSTOMER_IDENTITY_SQL}) c ON l.order_id = c.order_id
"""
