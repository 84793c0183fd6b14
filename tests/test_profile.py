"""Data profiles: the exact one against DuckDB, the approximate one within its error bound."""

from __future__ import annotations

import pytest

from larder.operators import profile
from larder.plans import reports
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_exact_profile_matches_sql(spark, request, tables):
    path = request.getfixturevalue(tables)
    assert_same_rows(reports.table_profile(spark, path), duck(path), profile.TABLE_PROFILE_SQL)


def test_approximate_profile_within_five_percent_and_repeatable(spark, sf001):
    exact = {(r["table_name"], r["column_name"]): r for r in reports.table_profile(spark, sf001).collect()}
    first = reports.approx_table_profile(spark, sf001).collect()
    again = reports.approx_table_profile(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len(first) == len(exact)
    for r in first:
        e = exact[(r["table_name"], r["column_name"])]
        assert (r["rows"], r["nulls"]) == (e["rows"], e["nulls"])
        assert abs(r["approx_distinct"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]
