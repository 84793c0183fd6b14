"""Every query that SQL can state is compared with DuckDB over the same tables,
on the regular tables and on the small copy with NULLs and repeated keys."""

from __future__ import annotations

import pytest

from larder.operators import integrity
from larder.plans import reports as report_jobs
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_integrity_report_matches_sql(spark, request, tables):
    path = request.getfixturevalue(tables)
    assert_same_rows(report_jobs.integrity_report(spark, path), duck(path), integrity.INTEGRITY_REPORT_SQL)
