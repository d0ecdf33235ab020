"""DuckDB statements stating what each data-quality report returns (used by the tests)."""

from __future__ import annotations

from shopstar.functions import sql_rules as r
from shopstar.plans.drift import WORDS
from shopstar.plans import model_sql as m
from shopstar.plans.model import RELATIONSHIPS

TABLES_CTE = f"""
dates AS (
  SELECT run_date FROM wp_posts UNION SELECT run_date FROM staff_assignments
  UNION SELECT run_date FROM order_items UNION SELECT run_date FROM order_itemmeta
),
cand AS ({m.DIM_ORDER_CANDIDATES_SQL}),
failed AS (SELECT DISTINCT run_date FROM cand WHERE time_id IS NULL),
passed AS (SELECT run_date FROM dates WHERE run_date NOT IN (SELECT run_date FROM failed)),
dim_order AS (SELECT * FROM cand WHERE run_date NOT IN (SELECT run_date FROM failed)),
dim_time AS ({m.DIM_TIME_SQL}),
dim_time_orders_only AS ({m.DIM_TIME_ORDERS_ONLY_SQL}),
dim_staff AS ({m.DIM_STAFF_SQL}),
fact_order_items AS ({m.FACT_ORDER_ITEMS_SQL}),
fact_orders_time AS ({m.FACT_ORDERS_TIME_SQL}),
fact_staff_orders AS ({m.FACT_STAFF_ORDERS_SQL}),
silver_posts AS ({m.SILVER_POSTS_SQL}),
silver_staff_assignment AS ({m.SILVER_STAFF_ASSIGNMENT_SQL}),
silver_order_items AS ({m.SILVER_ORDER_ITEMS_SQL}),
silver_order_itemmeta AS ({m.SILVER_ORDER_ITEMMETA_SQL})
"""

ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT f.run_date, '{label}' AS relationship, f.{fk} AS key_value FROM {fact} f
WHERE f.run_date IN (SELECT run_date FROM passed)
  AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.run_date = f.run_date AND d.{pk} = f.{fk})"""
    for label, fact, fk, dim, pk in RELATIONSHIPS
)
_LABELS = ", ".join(f"('{label}')" for label, *_ in RELATIONSHIPS)

ORPHAN_ROWS_SQL = f"""
WITH {TABLES_CTE}, o AS ({ORPHANS_SQL})
SELECT run_date, relationship, key_value, count(*) AS rows FROM o GROUP BY ALL
"""

INTEGRITY_SUMMARY_SQL = f"""
WITH {TABLES_CTE}, o AS ({ORPHANS_SQL}), labels(relationship) AS (VALUES {_LABELS})
SELECT p.run_date, l.relationship, (SELECT count(*) FROM o WHERE o.run_date = p.run_date AND o.relationship = l.relationship) AS orphans
FROM passed p CROSS JOIN labels l
"""

MISSING_KEYS_SQL = f"""
WITH {TABLES_CTE}, o AS ({ORPHANS_SQL}), labels(relationship) AS (VALUES {_LABELS}),
k AS (SELECT DISTINCT run_date, relationship, key_value FROM o WHERE key_value IS NOT NULL),
agg AS (SELECT run_date, relationship, count(*) AS missing,
               list_sort(list(key_value ORDER BY key_value)[1:5]) AS sample FROM k GROUP BY ALL)
SELECT p.run_date, l.relationship, coalesce(a.missing, 0) AS missing, coalesce(a.sample, CAST([] AS BIGINT[])) AS sample
FROM passed p CROSS JOIN labels l LEFT JOIN agg a ON a.run_date = p.run_date AND a.relationship = l.relationship
"""

DUPLICATE_KEYS_SQL = f"""
WITH {TABLES_CTE}
SELECT run_date, 'silver_posts' AS table_name, order_id AS key_value, count(*) AS rows FROM silver_posts GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT run_date, 'silver_staff_assignment', order_id, count(*) FROM silver_staff_assignment GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT run_date, 'silver_order_items', order_item_id, count(*) FROM silver_order_items GROUP BY ALL HAVING count(*) > 1
"""

RANGE_VIOLATIONS_SQL = f"""
WITH {TABLES_CTE}
SELECT run_date, 'fact_order_items.quantity' AS rule, count(*) FILTER (WHERE quantity < 1) AS violations FROM fact_order_items GROUP BY run_date
UNION ALL SELECT run_date, 'fact_order_items.line_total', count(*) FILTER (WHERE line_total < 0) FROM fact_order_items GROUP BY run_date
UNION ALL SELECT run_date, 'fact_order_items.line_tax', count(*) FILTER (WHERE line_tax < 0) FROM fact_order_items GROUP BY run_date
UNION ALL SELECT run_date, 'fact_staff_orders.num_items', count(*) FILTER (WHERE num_items < 1) FROM fact_staff_orders GROUP BY run_date
UNION ALL SELECT run_date, 'fact_staff_orders.total_value', count(*) FILTER (WHERE total_value < 0) FROM fact_staff_orders GROUP BY run_date
"""

NULL_KEYS_SQL = f"""
WITH {TABLES_CTE}
SELECT run_date, 'dim_order.time_id' AS column_name, count(*) FILTER (WHERE time_id IS NULL) AS nulls FROM cand GROUP BY run_date
UNION ALL SELECT run_date, 'fact_order_items.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact_order_items GROUP BY run_date
UNION ALL SELECT run_date, 'fact_orders_time.time_id', count(*) FILTER (WHERE time_id IS NULL) FROM fact_orders_time GROUP BY run_date
UNION ALL SELECT run_date, 'fact_staff_orders.staff_id', count(*) FILTER (WHERE staff_id IS NULL) FROM fact_staff_orders GROUP BY run_date
UNION ALL SELECT run_date, 'fact_staff_orders.assignment_time_id', count(*) FILTER (WHERE assignment_time_id IS NULL) FROM fact_staff_orders GROUP BY run_date
"""

ID_AGREEMENT_SQL = """
SELECT run_date, count(*) AS rows,
       count(*) FILTER (WHERE order_id_x IS DISTINCT FROM order_id) AS mismatch_x,
       count(*) FILTER (WHERE order_id_y IS DISTINCT FROM order_id) AS mismatch_y
FROM staff_assignments GROUP BY run_date
"""

COUNTS_CTE = f"""
counts AS (
  SELECT run_date, 'bronze' AS layer, 'order_items' AS table_name, count(*) AS n FROM order_items GROUP BY run_date
  UNION ALL SELECT run_date, 'bronze', 'order_itemmeta', count(*) FROM order_itemmeta GROUP BY run_date
  UNION ALL SELECT run_date, 'bronze', 'orders_with_staff_assignment', count(*) FROM staff_assignments GROUP BY run_date
  UNION ALL SELECT run_date, 'bronze', 'post_with_hours', count(*) FROM wp_posts GROUP BY run_date
  UNION ALL SELECT run_date, 'silver', 'silver_order_items', count(*) FROM silver_order_items GROUP BY run_date
  UNION ALL SELECT run_date, 'silver', 'silver_order_itemmeta', count(*) FROM silver_order_itemmeta GROUP BY run_date
  UNION ALL SELECT run_date, 'silver', 'silver_staff_assignment', count(*) FROM silver_staff_assignment GROUP BY run_date
  UNION ALL SELECT run_date, 'silver', 'silver_posts', count(*) FROM silver_posts GROUP BY run_date
  UNION ALL SELECT run_date, 'gold', 'dim_order', count(*) FROM dim_order GROUP BY run_date
  UNION ALL SELECT run_date, 'gold', 'dim_time', count(*) FROM dim_time GROUP BY run_date
  UNION ALL SELECT run_date, 'gold', 'dim_staff', count(*) FROM dim_staff GROUP BY run_date
  UNION ALL SELECT run_date, 'gold', 'fact_order_items', count(*) FROM fact_order_items WHERE run_date IN (SELECT run_date FROM passed) GROUP BY run_date
  UNION ALL SELECT run_date, 'gold', 'fact_orders_time', count(*) FROM fact_orders_time WHERE run_date IN (SELECT run_date FROM passed) GROUP BY run_date
  UNION ALL SELECT run_date, 'gold', 'fact_staff_orders', count(*) FROM fact_staff_orders WHERE run_date IN (SELECT run_date FROM passed) GROUP BY run_date
),
listed(layer, table_name) AS (VALUES ('bronze', 'order_items'), ('bronze', 'order_itemmeta'),
  ('bronze', 'orders_with_staff_assignment'), ('bronze', 'post_with_hours'), ('silver', 'silver_order_items'),
  ('silver', 'silver_order_itemmeta'), ('silver', 'silver_staff_assignment'), ('silver', 'silver_posts'),
  ('gold', 'dim_order'), ('gold', 'dim_time'), ('gold', 'dim_staff'), ('gold', 'fact_order_items'),
  ('gold', 'fact_orders_time'), ('gold', 'fact_staff_orders')),
completeness AS (
  SELECT d.run_date, l.layer, l.table_name, coalesce(c.n, 0) AS row_count, coalesce(c.n, 0) > 0 AS passed
  FROM dates d CROSS JOIN listed l LEFT JOIN counts c ON c.run_date = d.run_date AND c.layer = l.layer AND c.table_name = l.table_name
)
"""

TABLE_COMPLETENESS_SQL = f"""
WITH {TABLES_CTE}, {COUNTS_CTE}
SELECT * FROM completeness
"""

RUN_VERDICT_SQL = f"""
WITH {TABLES_CTE}, {COUNTS_CTE}, o AS ({ORPHANS_SQL}),
lay AS (SELECT run_date, bool_and(passed) FILTER (WHERE layer = 'bronze') AS bronze_ok,
               bool_and(passed) FILTER (WHERE layer = 'silver') AS silver_ok,
               bool_and(passed) FILTER (WHERE layer = 'gold') AS gold_ok FROM completeness GROUP BY run_date),
aud AS (SELECT run_date, run_date IN (SELECT run_date FROM passed)
               AND NOT EXISTS (SELECT 1 FROM o WHERE o.run_date = dates.run_date)
               AND (SELECT bool_and(passed) FROM completeness c WHERE c.run_date = dates.run_date
                    AND c.layer = 'gold' AND c.table_name IN ('dim_order', 'dim_time', 'dim_staff')) AS audit_ok
        FROM dates)
SELECT lay.run_date, bronze_ok, silver_ok, gold_ok, audit_ok, bronze_ok AND silver_ok AND gold_ok AND audit_ok AS passed
FROM lay JOIN aud USING (run_date)
"""

LINE_RULES_SQL = f"""
WITH {TABLES_CTE},
f AS (SELECT *, count(*) OVER (PARTITION BY run_date, order_item_id) AS k FROM fact_order_items)
SELECT run_date, 'unique_order_item_id' AS rule, count(*) FILTER (WHERE k > 1) AS failing, count(*) AS checked FROM f GROUP BY run_date
UNION ALL SELECT run_date, 'quantity_at_least_1', count(*) FILTER (WHERE quantity < 1), count(*) FROM f GROUP BY run_date
UNION ALL SELECT run_date, 'amounts_not_negative', count(*) FILTER (WHERE line_total < 0 OR line_tax < 0 OR line_subtotal < 0 OR line_subtotal_tax < 0), count(*) FROM f GROUP BY run_date
UNION ALL SELECT run_date, 'product_id_present', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM f GROUP BY run_date
"""

STAFF_RULES_SQL = f"""
WITH {TABLES_CTE},
s AS (SELECT *, count(*) OVER (PARTITION BY run_date, order_id, staff_id) AS k FROM silver_staff_assignment)
SELECT run_date, 'staff_id_present' AS rule, count(*) FILTER (WHERE staff_id IS NULL) AS failing, count(*) AS checked FROM s GROUP BY run_date
UNION ALL SELECT run_date, 'order_id_present', count(*) FILTER (WHERE order_id IS NULL), count(*) FROM s GROUP BY run_date
UNION ALL SELECT run_date, 'assignment_time_present', count(*) FILTER (WHERE assignment_timestamp IS NULL), count(*) FROM s GROUP BY run_date
UNION ALL SELECT run_date, 'unique_assignment', count(*) FILTER (WHERE k > 1), count(*) FROM s GROUP BY run_date
UNION ALL SELECT run_date, 'total_value_not_negative', count(*) FILTER (WHERE total_value < 0), count(*) FROM s GROUP BY run_date
UNION ALL SELECT run_date, 'num_items_at_least_1', count(*) FILTER (WHERE num_items < 1), count(*) FROM s GROUP BY run_date
UNION ALL SELECT run_date, 'staff_name_not_empty', count(*) FILTER (WHERE staff_name IS NULL OR staff_name = ''), count(*) FROM s GROUP BY run_date
"""

TIME_RULES_SQL = f"""
WITH {TABLES_CTE},
t AS (SELECT *, count(*) OVER (PARTITION BY run_date, time_id) AS k FROM dim_time),
o AS (SELECT *, count(*) OVER (PARTITION BY run_date, order_id) AS k FROM dim_order)
SELECT run_date, 'unique_time_id' AS rule, count(*) FILTER (WHERE k > 1) AS failing, count(*) AS checked FROM t GROUP BY run_date
UNION ALL SELECT run_date, 'valid_parts', count(*) FILTER (WHERE order_month NOT BETWEEN 1 AND 12 OR order_day NOT BETWEEN 1 AND 31
   OR order_hour NOT BETWEEN 0 AND 23 OR order_weekday NOT BETWEEN 0 AND 6), count(*) FROM t GROUP BY run_date
UNION ALL SELECT run_date, 'time_id_matches_ts', count(*) FILTER (WHERE time_id IS DISTINCT FROM {r.hour_key('ts')}), count(*) FROM t GROUP BY run_date
UNION ALL SELECT run_date, 'unique_order_id', count(*) FILTER (WHERE k > 1), count(*) FROM o GROUP BY run_date
UNION ALL SELECT run_date, 'order_time_id_matches', count(*) FILTER (WHERE time_id IS DISTINCT FROM {r.hour_key('order_timestamp')}), count(*) FROM o GROUP BY run_date
"""

DIM_ORDER_TIME_AUDIT_SQL = f"""
WITH {TABLES_CTE}
SELECT p.run_date,
  (SELECT count(*) FROM dim_order o WHERE o.run_date = p.run_date) AS orders,
  (SELECT count(*) FROM dim_order o WHERE o.run_date = p.run_date
     AND NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.run_date = o.run_date AND t.time_id = o.time_id)) AS orphans
FROM passed p
"""

ASSIGNMENT_HOURS_OUTSIDE_ORDERS_SQL = f"""
WITH {TABLES_CTE}
SELECT run_date,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_time_orders_only t WHERE t.run_date = f.run_date AND t.time_id = f.assignment_time_id)) AS orphans,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.run_date = f.run_date AND t.time_id = f.assignment_time_id)) AS orphans_full
FROM fact_staff_orders f GROUP BY run_date
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT run_date, line_no, 'null_order_id' AS reason, order_id FROM staff_assignments WHERE order_id IS NULL
UNION ALL SELECT run_date, line_no, 'bad_order_time', order_id FROM staff_assignments WHERE {r.wall_clock('fecha')} IS NULL
UNION ALL SELECT run_date, line_no, 'bad_total_value', order_id FROM staff_assignments WHERE total_value IS NOT NULL AND {r.amount('total_value')} IS NULL
UNION ALL SELECT run_date, line_no, 'null_staff_id', order_id FROM staff_assignments WHERE staff_id IS NULL
UNION ALL SELECT run_date, line_no, 'id_mismatch', order_id FROM staff_assignments
  WHERE order_id_x IS DISTINCT FROM order_id OR order_id_y IS DISTINCT FROM order_id
"""

LATE_ARRIVALS_SQL = f"""
WITH first_seen AS (SELECT order_id, min(run_date) AS first_run FROM staff_assignments WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT 'staff_assignments' AS feed, CAST(date_diff('day', CAST({r.wall_clock('fecha')} AS DATE), run_date) AS BIGINT) AS lag_days, count(*) AS rows
FROM staff_assignments WHERE {r.wall_clock('fecha')} IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'order_items', CAST(date_diff('day', f.first_run, i.run_date) AS BIGINT), count(*)
FROM order_items i JOIN first_seen f ON i.order_id = f.order_id GROUP BY ALL
"""


def _repeats(feed: str, key: str) -> str:
    return f"""
SELECT '{feed}' AS feed, count(*) AS keys, coalesce(sum(rows), 0) AS rows,
       count(*) FILTER (WHERE max_day >= 2) AS within_date, count(*) FILTER (WHERE dates >= 2) AS across_dates
FROM (SELECT k, sum(n) AS rows, max(n) AS max_day, count(*) AS dates
      FROM (SELECT {key} AS k, run_date, count(*) AS n FROM {feed} WHERE {key} IS NOT NULL GROUP BY ALL) GROUP BY k)
"""


CROSS_SNAPSHOT_REPEATS_SQL = "\nUNION ALL\n".join(
    [_repeats("wp_posts", "ID"), _repeats("staff_assignments", "order_id"), _repeats("order_items", "order_item_id")]
)

META_REWRITE_COUNTS_SQL = f"""
WITH p AS (SELECT order_item_id, run_date, {r.clean('meta_key')} AS k, count(*) AS n FROM order_itemmeta
           WHERE order_item_id IS NOT NULL GROUP BY ALL)
SELECT order_item_id, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT run_date) AS dates, count(*) AS pairs,
       CAST(sum(n) AS BIGINT) - count(*) AS rewrites
FROM p GROUP BY order_item_id HAVING sum(n) - count(*) > 0
"""


def _forms(feed: str) -> str:
    """Every value of a feed's columns by its form."""
    return f"""
  SELECT '{feed}' AS feed, column_name, run_date, regexp_replace(regexp_replace(v, '{WORDS}', 'a', 'g'), '[0-9]+', '9', 'g') AS form
  FROM (SELECT run_date, CAST(COLUMNS(* EXCLUDE (run_date, line_no)) AS VARCHAR) FROM {feed})
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (run_date))))"""


# Every form is compared on every day, also those that a day lacks, unlike in the job.
FEED_DRIFT_SQL = f"""
WITH v AS ({' UNION ALL '.join(_forms(f) for f in ('wp_posts', 'staff_assignments', 'order_items', 'order_itemmeta'))}
), n AS (SELECT feed, column_name, run_date, form, count(*) AS n FROM v GROUP BY feed, column_name, run_date, form),
d AS (
  SELECT feed, column_name, run_date, sum(n) AS day_rows, coalesce(sum(n) FILTER (form IS NULL), 0) AS nulls,
         sum(sum(n)) OVER (PARTITION BY feed, column_name ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM n GROUP BY feed, column_name, run_date
), g AS (
  SELECT d.*, coalesce(n.n, 0) AS n,
         sum(coalesce(n.n, 0)) OVER (PARTITION BY d.feed, d.column_name, f.form ORDER BY d.run_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
  FROM d JOIN (SELECT DISTINCT feed, column_name, form FROM n) f USING (feed, column_name)
  LEFT JOIN n ON n.feed = d.feed AND n.column_name = d.column_name AND n.run_date = d.run_date AND n.form IS NOT DISTINCT FROM f.form
)
SELECT feed, column_name, run_date, CAST(day_rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
       CAST(sum(abs(n / day_rows - n_before / before)) / 2 AS DOUBLE) AS drift
FROM g GROUP BY feed, column_name, run_date, day_rows, nulls
"""
