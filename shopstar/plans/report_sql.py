"""DuckDB statements stating what each business report returns (used by the tests)."""

from __future__ import annotations

from shopstar.functions import sql_rules as r
from shopstar.plans.model_sql import CURRENT_LINES_DETAIL_SQL, CURRENT_ORDERS_SQL

_O = f"({CURRENT_ORDERS_SQL})"
_L = f"({CURRENT_LINES_DETAIL_SQL})"

STORE_REVENUE_SQL = f"""
WITH s AS (SELECT store_name, count(*) AS orders, CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE) AS revenue FROM {_O} GROUP BY store_name)
SELECT store_name, orders, revenue,
       row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_name ASC NULLS FIRST) AS rank
FROM s
"""

STAFF_WORKLOAD_SQL = f"""
WITH s AS (
  SELECT staff_id, count(*) AS orders, coalesce(CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE), 0) AS revenue, count(DISTINCT store_name) AS stores
  FROM {_O} WHERE staff_id IS NOT NULL GROUP BY staff_id
)
SELECT staff_id, orders, revenue, stores, row_number() OVER (ORDER BY orders DESC, staff_id) AS rank FROM s
"""

PEAK_HOURS_SQL = f"""
WITH o AS (SELECT * FROM {_O} WHERE order_timestamp IS NOT NULL),
h AS (SELECT CAST(hour(order_timestamp) AS BIGINT) AS order_hour, count(*) AS orders, coalesce(CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE), 0) AS revenue
      FROM o GROUP BY 1)
SELECT order_hour, {r.hour_bucket('order_hour')} AS order_hour_bucket, orders, revenue,
       orders / (SELECT count(*) FROM o) AS share
FROM h
"""

WEEKDAY_PROFILE_SQL = f"""
WITH o AS (SELECT *, CAST(order_timestamp AS DATE) AS d FROM {_O} WHERE order_timestamp IS NOT NULL),
cal AS (SELECT CAST(isodow(x) - 1 AS BIGINT) AS wd, count(*) AS days
        FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS x FROM o) GROUP BY 1),
w AS (SELECT CAST(isodow(d) - 1 AS BIGINT) AS order_weekday, min(dayname(d)) AS order_weekday_name,
             count(*) AS orders, coalesce(CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE), 0) AS revenue FROM o GROUP BY 1)
SELECT order_weekday, order_weekday_name, orders, revenue, cal.days, orders / cal.days AS avg_orders_per_day
FROM w JOIN cal ON w.order_weekday = cal.wd
"""

STAFF_PEAK_HOURS_SQL = f"""
WITH o AS (SELECT staff_id, hour(order_timestamp) AS h FROM {_O} WHERE order_timestamp IS NOT NULL),
hc AS (SELECT h, count(*) AS n FROM o GROUP BY h),
peak AS (SELECT h FROM hc ORDER BY n DESC, h LIMIT 3),
s AS (SELECT staff_id, count(*) FILTER (WHERE h IN (SELECT h FROM peak)) AS peak_orders, count(*) AS all_orders
      FROM o WHERE staff_id IS NOT NULL GROUP BY staff_id)
SELECT staff_id, peak_orders, all_orders, peak_orders / all_orders AS peak_share,
       row_number() OVER (ORDER BY peak_orders DESC, staff_id) AS rank
FROM s WHERE peak_orders > 0
"""

STORE_TREND_SQL = f"""
WITH m AS (
  SELECT store_name, CAST(date_trunc('month', order_timestamp) AS DATE) AS month, count(*) AS orders,
         coalesce(CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE), 0) AS revenue
  FROM {_O} WHERE order_timestamp IS NOT NULL AND store_name IS NOT NULL GROUP BY 1, 2
)
SELECT a.store_name, a.month, a.orders, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM m a LEFT JOIN m b ON a.store_name = b.store_name AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

SALES_BY_PERIOD_SQL = f"""
WITH o AS (SELECT CAST(order_timestamp AS DATE) AS d, total_value, num_items FROM {_O} WHERE order_timestamp IS NOT NULL),
g AS (
  SELECT 'day' AS grain, d AS period_start, * FROM o
  UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), * FROM o
  UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), * FROM o
)
SELECT grain, period_start, count(*) AS orders, coalesce(CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE), 0) AS revenue,
       CAST(coalesce(sum(num_items), 0) AS BIGINT) AS items
FROM g GROUP BY grain, period_start
"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH o AS (SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS month, store_name, total_value
           FROM {_O} WHERE order_timestamp IS NOT NULL AND total_value IS NOT NULL)
SELECT month, 'store' AS scope, store_name, count(*) AS orders, CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE) AS revenue, CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS aov
FROM o GROUP BY month, store_name
UNION ALL
SELECT month, 'all', NULL, count(*), CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE), CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE) / count(*) FROM o GROUP BY month
"""

REFUND_RATE_SQL = f"""
SELECT store_name, count(*) AS orders, count(*) FILTER (WHERE status = 'wc-refunded') AS refunded,
       count(*) FILTER (WHERE status = 'wc-cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'wc-refunded') / count(*) AS refund_rate,
       count(*) FILTER (WHERE status = 'wc-cancelled') / count(*) AS cancel_rate
FROM {_O} GROUP BY store_name
"""

VIRTUAL_VS_PHYSICAL_SQL = f"""
SELECT CASE lower({r.clean('is_virtual')}) WHEN 'yes' THEN 'virtual' WHEN 'no' THEN 'physical' ELSE 'unknown' END AS kind,
       count(*) AS orders, coalesce(CAST(sum(CAST(total_value AS DECIMAL(38,10))) AS DOUBLE), 0) AS revenue
FROM {_O} GROUP BY 1
"""

TOP_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT product_id, coalesce(CAST(sum(CAST(line_total AS DECIMAL(38,10))) AS DOUBLE), 0) AS revenue, sum(quantity) AS units, count(*) AS lines
  FROM {_L} WHERE product_id IS NOT NULL GROUP BY product_id
), ranked AS (SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, * FROM p)
SELECT rank, product_id, revenue, units, lines FROM ranked WHERE rank <= 20
"""

SIZE_COLOUR_SALES_SQL = f"""
SELECT {r.descriptor_part('raw_name', 2)} AS colour, {r.descriptor_part('raw_name', 3)} AS size, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(CAST(sum(CAST(line_total AS DECIMAL(38,10))) AS DOUBLE), 0) AS revenue
FROM {_L} GROUP BY 1, 2
"""

_LINES_WITH_ORDERS = f"""
SELECT l.product_id, l.quantity, l.line_total, o.store_name, o.order_timestamp
FROM {_L} l JOIN {_O} o ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL
"""

PRODUCT_MIX_BY_STORE_SQL = f"""
WITH p AS (SELECT store_name, product_id, sum(quantity) AS units, sum(CAST(line_total AS DECIMAL(38,10))) AS rev
           FROM ({_LINES_WITH_ORDERS}) GROUP BY store_name, product_id)
SELECT store_name, product_id, units, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN sum(rev) OVER (PARTITION BY store_name) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY store_name) AS DOUBLE) END AS share
FROM p
"""

_DATED = f"""
SELECT product_id, quantity, CAST(order_timestamp AS DATE) AS d FROM ({_LINES_WITH_ORDERS})
WHERE quantity IS NOT NULL AND order_timestamp IS NOT NULL
"""

SALES_VELOCITY_SQL = f"""
SELECT product_id, sum(quantity) AS units, count(DISTINCT d) AS active_days, min(d) AS first_day, max(d) AS last_day,
       sum(quantity) / (date_diff('day', min(d), max(d)) + 1) AS units_per_day
FROM ({_DATED}) GROUP BY product_id
"""

PRODUCT_TREND_SQL = f"""
WITH d AS (SELECT product_id, quantity, CAST(date_trunc('week', d) AS DATE) AS wk FROM ({_DATED})),
span AS (SELECT min(wk) AS w0, max(wk) AS w1 FROM d),
y AS (SELECT product_id, CAST(date_diff('day', (SELECT w0 FROM span), wk) / 7 AS BIGINT) AS x, sum(quantity) AS units
      FROM d GROUP BY 1, 2),
agg AS (SELECT product_id, CAST(sum(units) AS BIGINT) AS units, CAST(sum(x * units) AS DOUBLE) AS sxy,
               CAST(CAST(date_diff('day', (SELECT w0 FROM span), (SELECT w1 FROM span)) / 7 + 1 AS BIGINT) AS DOUBLE) AS w
        FROM y GROUP BY product_id),
f AS (SELECT *, w * (w - 1) / 2 AS sx, (w - 1) * w * (2 * w - 1) / 6 AS sxx FROM agg),
s AS (SELECT *, CASE WHEN w * sxx - sx * sx <> 0 THEN (w * sxy - sx * units) / (w * sxx - sx * sx) END AS slope FROM f)
SELECT product_id, units, CAST(w AS BIGINT) AS weeks, slope, slope < 0 AS declining FROM s
"""

SEASONALITY_INDEX_SQL = f"""
WITH d AS (SELECT product_id, quantity, CAST(date_trunc('month', d) AS DATE) AS month FROM ({_DATED})),
months AS (SELECT DISTINCT month FROM d),
prods AS (SELECT product_id, sum(quantity) AS total FROM d GROUP BY product_id),
u AS (SELECT product_id, month, sum(quantity) AS units FROM d GROUP BY 1, 2),
grid AS (SELECT p.product_id, m.month, CAST(coalesce(u.units, 0) AS BIGINT) AS units,
                CASE WHEN p.total <> 0 THEN coalesce(u.units, 0) / (p.total / (SELECT count(*) FROM months)) END AS "index"
         FROM prods p CROSS JOIN months m LEFT JOIN u ON u.product_id = p.product_id AND u.month = m.month)
SELECT product_id, month, units, "index",
       max("index") OVER (PARTITION BY product_id) - min("index") OVER (PARTITION BY product_id) AS strength
FROM grid
"""
