"""Table builders: Silver, Gold, the current (merged) tables, reports and the daily job."""
