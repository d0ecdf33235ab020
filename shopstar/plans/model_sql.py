"""DuckDB statements stating what the Silver, Gold and current tables contain.

Each constant is a complete query over the raw feed tables (registered as views named
``wp_posts``, ``staff_assignments``, ``order_items``, ``order_itemmeta``).  They are the
independent statement of each table's rules that the tests compare the Spark plans with;
they are not used by the pipeline itself.
"""

from __future__ import annotations

from shopstar.functions import sql_rules as r

SILVER_ORDER_ITEMS_SQL = f"""
SELECT run_date, line_no, order_item_id, order_id,
       {r.descriptor_part('order_item_name', 1)} AS order_item_name,
       {r.descriptor_part('order_item_name', 2)} AS order_item_color,
       {r.descriptor_part('order_item_name', 3)} AS order_item_size
FROM order_items
"""

SILVER_ORDER_ITEMMETA_SQL = f"""
WITH m AS (
  SELECT run_date, line_no, order_item_id, {r.clean('meta_key')} AS k, {r.clean('meta_value')} AS v
  FROM order_itemmeta WHERE order_item_id IS NOT NULL AND meta_value IS NOT NULL
), latest AS (
  SELECT * FROM m
  WHERE k IN ('_product_id', '_variation_id', '_qty', '_line_total', '_line_tax', '_line_subtotal', '_line_subtotal_tax')
  QUALIFY row_number() OVER (PARTITION BY run_date, order_item_id, k ORDER BY line_no DESC) = 1
), w AS (
  SELECT run_date, order_item_id,
    max(v) FILTER (WHERE k = '_product_id') AS product_id,
    max(v) FILTER (WHERE k = '_variation_id') AS variation_id,
    max(v) FILTER (WHERE k = '_qty') AS quantity,
    max(v) FILTER (WHERE k = '_line_total') AS line_total,
    max(v) FILTER (WHERE k = '_line_tax') AS line_tax,
    max(v) FILTER (WHERE k = '_line_subtotal') AS line_subtotal,
    max(v) FILTER (WHERE k = '_line_subtotal_tax') AS line_subtotal_tax
  FROM latest GROUP BY run_date, order_item_id
)
SELECT run_date, order_item_id,
  {r.amount('line_subtotal')} AS line_subtotal, {r.amount('line_subtotal_tax')} AS line_subtotal_tax,
  {r.amount('line_tax')} AS line_tax, {r.amount('line_total')} AS line_total,
  {r.integer('product_id')} AS product_id, {r.integer('quantity')} AS quantity,
  {r.integer('variation_id')} AS variation_id
FROM w
"""

SILVER_STAFF_ASSIGNMENT_SQL = f"""
SELECT run_date, line_no, order_id, {r.clean('store_name')} AS store_name, staff_id,
       {r.clean('staff_name')} AS staff_name, {r.integer('num_items')} AS num_items,
       {r.amount('total_value')} AS total_value, {r.wall_clock('fecha')} AS fecha,
       {r.wall_clock('post_date')} AS assignment_timestamp, post_date
FROM staff_assignments
"""

SILVER_POSTS_SQL = f"""
SELECT run_date, line_no, ID AS order_id, post_date, {r.wall_clock('post_date')} AS order_timestamp,
       {r.clean('post_title')} AS post_title, {r.clean('post_status')} AS post_status
FROM wp_posts WHERE post_type = 'shop_order'
"""

DIM_ORDER_CANDIDATES_SQL = f"""
WITH s AS ({SILVER_STAFF_ASSIGNMENT_SQL}), k AS (
  SELECT * FROM s WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY line_no) = 1
)
SELECT run_date, order_id, fecha AS order_timestamp, CAST(fecha AS DATE) AS order_date,
       {r.hour_key('fecha')} AS time_id, store_name, num_items, total_value
FROM k
"""

DIM_ORDER_SQL = f"""
WITH c AS ({DIM_ORDER_CANDIDATES_SQL})
SELECT * FROM c WHERE run_date NOT IN (SELECT run_date FROM c WHERE time_id IS NULL)
"""


def _dim_time_sql(with_staff: bool) -> str:
    staff = (
        f" UNION ALL SELECT run_date, assignment_timestamp AS ts, 1 AS src, line_no FROM ({SILVER_STAFF_ASSIGNMENT_SQL})"
        if with_staff
        else ""
    )
    return f"""
WITH c AS (
  SELECT run_date, order_timestamp AS ts, 0 AS src, line_no FROM ({SILVER_POSTS_SQL}){staff}
), h AS (
  SELECT run_date, {r.hour_key('ts')} AS time_id, ts FROM c WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, {r.hour_key('ts')} ORDER BY src, line_no) = 1
)
SELECT run_date, time_id, ts, {r.calendar('ts')} FROM h
"""


DIM_TIME_SQL = _dim_time_sql(True)
DIM_TIME_ORDERS_ONLY_SQL = _dim_time_sql(False)

DIM_STAFF_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_STAFF_ASSIGNMENT_SQL}) WHERE staff_id IS NOT NULL),
f AS (
  SELECT run_date, staff_id, staff_name, store_name FROM s
  QUALIFY row_number() OVER (PARTITION BY run_date, staff_id ORDER BY line_no) = 1
), a AS (
  SELECT run_date, staff_id, min(assignment_timestamp) AS first_seen_date, max(assignment_timestamp) AS last_seen_date
  FROM s GROUP BY run_date, staff_id
)
SELECT f.run_date, f.staff_id, f.staff_name, f.store_name, {r.title('f.staff_name')} AS staff_name_clean,
       a.first_seen_date, a.last_seen_date
FROM f JOIN a ON f.run_date = a.run_date AND f.staff_id = a.staff_id
"""

FACT_ORDER_ITEMS_SQL = f"""
WITH i AS ({SILVER_ORDER_ITEMS_SQL}), m AS ({SILVER_ORDER_ITEMMETA_SQL})
SELECT i.run_date, i.line_no, i.order_item_id, i.order_id, m.product_id, m.variation_id,
       i.order_item_name, i.order_item_color, i.order_item_size, m.quantity, m.line_total, m.line_tax,
       m.line_subtotal, m.line_subtotal_tax,
       CASE WHEN m.quantity <> 0 THEN m.line_total / m.quantity END AS unit_price,
       coalesce(m.line_total + m.line_tax, m.line_total, m.line_tax) AS total_with_tax
FROM i LEFT JOIN m ON i.run_date = m.run_date AND i.order_item_id = m.order_item_id
"""

FACT_ORDERS_TIME_SQL = f"""
WITH p AS (SELECT DISTINCT run_date, order_id, order_timestamp FROM ({SILVER_POSTS_SQL}))
SELECT run_date, order_id, order_timestamp, {r.hour_key('order_timestamp')} AS time_id FROM p
"""

FACT_STAFF_ORDERS_SQL = f"""
SELECT run_date, line_no, order_id, staff_id, assignment_timestamp, num_items, total_value,
       {r.hour_key('assignment_timestamp')} AS assignment_time_id, CAST(1 AS BIGINT) AS orders_handled
FROM ({SILVER_STAFF_ASSIGNMENT_SQL})
"""

CURRENT_ORDERS_SQL = f"""
WITH w AS (
  SELECT * FROM staff_assignments WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC, line_no) = 1
)
SELECT order_id, run_date, {r.clean('store_name')} AS store_name, staff_id, {r.clean('staff_name')} AS staff_name,
       {r.amount('total_value')} AS total_value, {r.wall_clock('fecha')} AS order_timestamp, post_status AS status,
       {r.integer('num_items')} AS num_items, is_virtual
FROM w
"""

ORDER_SNAPSHOT_MERGE_SQL = f"""
SELECT order_id, run_date, store_name, staff_id, staff_name, total_value, order_timestamp, status
FROM ({CURRENT_ORDERS_SQL})
"""

CURRENT_LINES_DETAIL_SQL = f"""
WITH l AS (
  SELECT * FROM order_items WHERE order_item_type = 'line_item' AND order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY run_date DESC, line_no) = 1
), m AS (
  SELECT order_item_id, {r.clean('meta_key')} AS k, meta_value AS v, run_date, line_no
  FROM order_itemmeta WHERE order_item_id IS NOT NULL AND meta_value IS NOT NULL
), latest AS (
  SELECT * FROM m WHERE k IN ('_product_id', '_variation_id', '_qty', '_line_total', '_line_tax')
  QUALIFY row_number() OVER (PARTITION BY order_item_id, k ORDER BY run_date DESC, line_no DESC) = 1
), w AS (
  SELECT order_item_id,
    max(v) FILTER (WHERE k = '_product_id') AS product_id,
    max(v) FILTER (WHERE k = '_variation_id') AS variation_id,
    max(v) FILTER (WHERE k = '_qty') AS quantity,
    max(v) FILTER (WHERE k = '_line_total') AS line_total,
    max(v) FILTER (WHERE k = '_line_tax') AS line_tax
  FROM latest GROUP BY order_item_id
)
SELECT l.order_item_id, l.order_id, {r.clean('l.order_item_name')} AS name,
       {r.integer(r.clean('w.product_id'))} AS product_id, {r.integer(r.clean('w.variation_id'))} AS variation_id,
       {r.integer(r.clean('w.quantity'))} AS quantity, {r.amount('w.line_total')} AS line_total,
       {r.amount('w.line_tax')} AS line_tax, l.order_item_name AS raw_name
FROM l LEFT JOIN w ON l.order_item_id = w.order_item_id
"""

CURRENT_LINES_SQL = f"""
SELECT order_item_id, order_id, name, product_id, variation_id, quantity, line_total, line_tax
FROM ({CURRENT_LINES_DETAIL_SQL})
"""

DIM_PRODUCT_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_LINES_DETAIL_SQL}) WHERE product_id IS NOT NULL),
f AS (
  SELECT product_id, variation_id, raw_name FROM c
  QUALIFY row_number() OVER (PARTITION BY product_id, variation_id ORDER BY order_item_id) = 1
), n AS (SELECT product_id, variation_id, count(*) AS lines FROM c GROUP BY ALL)
SELECT f.product_id, f.variation_id, {r.descriptor_part('f.raw_name', 1)} AS name,
       {r.descriptor_part('f.raw_name', 2)} AS colour, {r.descriptor_part('f.raw_name', 3)} AS size, n.lines
FROM f JOIN n ON f.product_id = n.product_id AND f.variation_id IS NOT DISTINCT FROM n.variation_id
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH d AS (
  SELECT order_id, run_date, post_status FROM ({SILVER_POSTS_SQL}) WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, run_date ORDER BY line_no) = 1
), m AS (
  SELECT *, lag(post_status) OVER (PARTITION BY order_id ORDER BY run_date) AS prev,
         row_number() OVER (PARTITION BY order_id ORDER BY run_date) AS rn
  FROM d
), s AS (SELECT * FROM m WHERE rn = 1 OR prev IS DISTINCT FROM post_status)
SELECT order_id, run_date AS valid_from, post_status AS status,
       lead(run_date) OVER (PARTITION BY order_id ORDER BY run_date) AS valid_to,
       lead(run_date) OVER (PARTITION BY order_id ORDER BY run_date) IS NULL AS current
FROM s
"""

CLEAN_TEXT_VALUES_SQL = f"""
WITH v AS (
  SELECT DISTINCT 'store_name' AS column_name, store_name AS raw_value FROM staff_assignments WHERE store_name IS NOT NULL
  UNION
  SELECT DISTINCT 'staff_name', staff_name FROM staff_assignments WHERE staff_name IS NOT NULL
)
SELECT column_name, raw_value, {r.clean('raw_value')} AS clean_value FROM v
"""

CLEAN_AMOUNTS_SQL = f"SELECT run_date, line_no, {r.amount('total_value')} AS total_value FROM staff_assignments"

COERCE_TYPES_SQL = f"""
SELECT run_date, line_no, {r.integer('num_items')} AS num_items, {r.wall_clock('fecha')} AS order_timestamp,
       {r.wall_clock('post_date')} AS assignment_timestamp
FROM staff_assignments
"""

SPLIT_DESCRIPTOR_SQL = f"""
SELECT order_item_name, {r.descriptor_part('order_item_name', 1)} AS name,
       {r.descriptor_part('order_item_name', 2)} AS colour, {r.descriptor_part('order_item_name', 3)} AS size
FROM (SELECT DISTINCT order_item_name FROM order_items WHERE order_item_name IS NOT NULL)
"""

TITLE_CASE_NAMES_SQL = f"""
SELECT staff_name, {r.title('staff_name')} AS staff_name_clean
FROM (SELECT DISTINCT {r.clean('staff_name')} AS staff_name FROM staff_assignments WHERE staff_name IS NOT NULL)
"""

CALENDAR_ATTRIBUTES_SQL = f"""
SELECT ts, {r.hour_key('ts')} AS time_id, {r.calendar('ts')}
FROM (SELECT DISTINCT {r.wall_clock('fecha')} AS ts FROM staff_assignments) WHERE ts IS NOT NULL
"""
