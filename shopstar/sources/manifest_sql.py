"""DuckDB statements stating how source files are labelled and what the source manifest returns."""

from __future__ import annotations

_LABELLED = r"""
SELECT file_path, file_name,
  CASE WHEN regexp_matches(file_path, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$') THEN
    try_cast(regexp_extract(file_path, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 2) || '-' ||
             regexp_extract(file_path, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 3) || '-' ||
             regexp_extract(file_path, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 4) AS DATE) END AS run_date,
  CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) ELSE file_name END AS stem,
  contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv' AS is_csv
FROM source_files
"""

ROUTED_FILES_SQL = f"""
SELECT *, CASE
  WHEN contains(lower(stem), 'order_items') THEN 'order_items'
  WHEN contains(lower(stem), 'order_itemmeta') THEN 'order_itemmeta'
  WHEN contains(lower(stem), 'post_with_hours') OR contains(lower(stem), 'posts_with_hours') THEN 'post_with_hours'
  WHEN contains(lower(stem), 'orders_with_staff_assignment') OR contains(lower(stem), 'order_with_staff_assignment')
    THEN 'orders_with_staff_assignment'
  END AS dataset
FROM ({_LABELLED})
"""

SOURCE_MANIFEST_SQL = f"""
WITH r AS ({ROUTED_FILES_SQL}),
e AS (SELECT *, run_date IS NOT NULL AND dataset IS NOT NULL AND is_csv AS eligible FROM r)
SELECT file_path, run_date, dataset, is_csv,
       eligible AND file_name = max(CASE WHEN eligible THEN file_name END) OVER (PARTITION BY run_date, dataset) AS selected
FROM e
"""
