"""Audit checks, issue log, summaries and constraint validators equal their reference SQL."""

import pytest

from orderlens.plans import audit, audit_sql
from tests.support import assert_matches_sql, data_dir

CASES = [(name, getattr(audit, name), sql) for name, sql in audit_sql.DQ_CHECKS.items()] + [
    ("dq_issues", audit.dq_issues, audit_sql.DQ_ISSUES),
    ("dq_issues_summary", audit.dq_issues_summary, audit_sql.DQ_ISSUES_SUMMARY),
    ("issue_counts_by_check_and_month", audit.issue_counts_by_check_and_month, audit_sql.ISSUE_COUNTS_BY_CHECK_AND_MONTH),
    (
        "customer_revenue_with_issue_counts",
        audit.customer_revenue_with_issue_counts,
        audit_sql.CUSTOMER_REVENUE_WITH_ISSUE_COUNTS,
    ),
    ("dq_issues_new_and_resolved", audit.dq_issues_new_and_resolved, audit_sql.DQ_ISSUES_NEW_AND_RESOLVED),
    ("check_primary_key", audit.check_primary_key, audit_sql.CHECK_PRIMARY_KEY),
    ("check_not_null", audit.check_not_null, audit_sql.CHECK_NOT_NULL),
    ("check_allowed_values", audit.check_allowed_values, audit_sql.CHECK_ALLOWED_VALUES),
    ("check_foreign_key", audit.check_foreign_key, audit_sql.CHECK_FOREIGN_KEY),
]

# Checks that legitimately find nothing in a clean table are allowed to be empty.
MAY_BE_EMPTY = {"check_not_null"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_job_matches_reference_sql(spark, name, job, sql, scale):
    base = data_dir(scale)
    rows = assert_matches_sql(job(spark, base), base, sql, context=f"{name}@{scale}")
    assert rows > 0 or name in MAY_BE_EMPTY, f"{name} found nothing at {scale}"
