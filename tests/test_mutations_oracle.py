"""Delete, update and id-assignment jobs compared with DuckDB."""

from __future__ import annotations

import pytest

from larder.operators import mutations
from larder.plans import mutations as jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.delete_blockers, mutations.DELETE_BLOCKERS_SQL),
    (jobs.delete_departments_by_name, mutations.DELETE_DEPARTMENTS_BY_NAME_SQL),
    (jobs.delete_employees_set_null, mutations.DELETE_EMPLOYEES_SET_NULL_SQL),
    (jobs.delete_ingredients_cascade, mutations.DELETE_INGREDIENTS_CASCADE_SQL),
    (jobs.delete_recipes_cascade, mutations.DELETE_RECIPES_CASCADE_SQL),
    (jobs.update_department_managers, mutations.UPDATE_DEPARTMENT_MANAGERS_SQL),
    (jobs.assign_employee_ids, mutations.ASSIGN_EMPLOYEE_IDS_SQL),
    (jobs.assign_department_ids, mutations.ASSIGN_DEPARTMENT_IDS_SQL),
    (jobs.department_maintenance, mutations.DEPARTMENT_MAINTENANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    path = request.getfixturevalue(tables)
    assert_same_rows(job(spark, path), duck(path), sql)
