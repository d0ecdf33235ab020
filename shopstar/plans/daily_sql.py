"""DuckDB statements stating what the daily build and the backfill report (used by the tests)."""

from __future__ import annotations

from shopstar.plans.audit_sql import COUNTS_CTE, RUN_VERDICT_SQL, TABLES_CTE

DAILY_BUILD_SQL = f"""
WITH {TABLES_CTE}, {COUNTS_CTE}
SELECT d.run_date, l.table_name,
       NOT (l.table_name IN ('dim_order', 'fact_order_items', 'fact_orders_time', 'fact_staff_orders')
            AND d.run_date IN (SELECT run_date FROM failed)) AS written,
       CASE WHEN NOT (l.table_name IN ('dim_order', 'fact_order_items', 'fact_orders_time', 'fact_staff_orders')
            AND d.run_date IN (SELECT run_date FROM failed)) THEN coalesce(c.n, 0) END AS row_count
FROM dates d CROSS JOIN (SELECT table_name FROM listed WHERE layer <> 'bronze') l
LEFT JOIN counts c ON c.run_date = d.run_date AND c.table_name = l.table_name
"""

SNAPSHOT_BACKFILL_SQL = f"""
WITH v AS ({RUN_VERDICT_SQL}), {TABLES_CTE}
SELECT d.run_date,
  CASE WHEN d.run_date IN (SELECT run_date FROM passed) THEN (SELECT count(*) FROM dim_order o WHERE o.run_date = d.run_date) END AS orders,
  CASE WHEN d.run_date IN (SELECT run_date FROM passed) THEN (SELECT count(*) FROM fact_order_items f WHERE f.run_date = d.run_date) END AS lines,
  (SELECT count(*) FROM dim_time t WHERE t.run_date = d.run_date) AS hours,
  v.passed
FROM dates d JOIN v ON v.run_date = d.run_date
"""

