"""Data-quality reports agree with their SQL statements on real and odd rows."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans import audit_sql
from tests.compare import assert_same

CASES = [
    (jobs.orphan_rows, audit_sql.ORPHAN_ROWS_SQL),
    (jobs.integrity_summary, audit_sql.INTEGRITY_SUMMARY_SQL),
    (jobs.missing_keys, audit_sql.MISSING_KEYS_SQL),
    (jobs.duplicate_keys, audit_sql.DUPLICATE_KEYS_SQL),
    (jobs.range_violations, audit_sql.RANGE_VIOLATIONS_SQL),
    (jobs.null_keys, audit_sql.NULL_KEYS_SQL),
    (jobs.id_agreement, audit_sql.ID_AGREEMENT_SQL),
    (jobs.table_completeness, audit_sql.TABLE_COMPLETENESS_SQL),
    (jobs.run_verdict, audit_sql.RUN_VERDICT_SQL),
    (jobs.line_rules, audit_sql.LINE_RULES_SQL),
    (jobs.staff_rules, audit_sql.STAFF_RULES_SQL),
    (jobs.time_rules, audit_sql.TIME_RULES_SQL),
    (jobs.dim_order_time_audit, audit_sql.DIM_ORDER_TIME_AUDIT_SQL),
    (jobs.assignment_hours_outside_orders, audit_sql.ASSIGNMENT_HOURS_OUTSIDE_ORDERS_SQL),
    (jobs.quarantine_bad_rows, audit_sql.QUARANTINE_BAD_ROWS_SQL),
    (jobs.late_arrivals, audit_sql.LATE_ARRIVALS_SQL),
    (jobs.cross_snapshot_repeats, audit_sql.CROSS_SNAPSHOT_REPEATS_SQL),
    (jobs.meta_rewrite_counts, audit_sql.META_REWRITE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_same(job(spark, odd_dir), sql, odd_dir) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small_scale(spark, small_dir, job, sql):
    assert assert_same(job(spark, small_dir), sql, small_dir) > 0
