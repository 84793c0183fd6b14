"""Plan checks: join hints pick the named join, filters and column pruning reach the scan."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.operators import changes, costing, integrity, ledger, mutations, patterns, reports
from larder.plans import reports as report_jobs
from larder.sources import Tables, load_rows, read_tables, scan_table, write_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hint,node", [("merge", "SortMergeJoin"), ("hash", "ShuffledHashJoin"),
                                       ("broadcast", "BroadcastHashJoin"), ("nested_loop", "CartesianProduct")])
def test_hints_pick_the_join_and_keep_the_rows(spark, sf001, hint, node):
    base = Counter(map(tuple, report_jobs.production_ingredients(spark, sf001).collect()))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hinted = report_jobs.production_ingredients(spark, sf001, hint=hint)
        assert node in plan_text(hinted)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert Counter(map(tuple, hinted.collect())) == base


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def below_shuffles(plan: str) -> list[str]:
    """The operator that feeds each shuffle of ``plan``."""
    lines = plan.splitlines()
    return [after.split("- ")[-1] for line, after in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]


@pytest.mark.parametrize("query", [integrity.double_booked_workers, patterns.work_streaks])
def test_assignments_are_shuffled_once_and_not_grouped_before(spark, sf0001, fixed_plans, query):
    fed_by = below_shuffles(plan_text(query(read_tables(spark, sf0001))))
    assert len(fed_by) == 1 and "Aggregate" not in fed_by[0]


def test_ingredients_of_batches_are_summed_without_a_shuffle(spark, sf0001, fixed_plans):
    plan = plan_text(costing.ingredient_requirements(read_tables(spark, sf0001)))
    assert sum("hashpartitioning(shift_date" in line for line in plan.splitlines()) == 1


def test_many_shifts_are_hashed_and_batches_stay_unsorted(spark, sf0001, fixed_plans):
    db = read_tables(spark, sf0001)
    shifts = spark.range(500_001).selectExpr("timestamp_ntz'2024-01-01 00:00:00' AS date_of_shift", "id AS department",
                                             "CAST(NULL AS DECIMAL(8,2)) AS cost")
    plan = plan_text(reports.production_with_shifts(db.replace(shifts=shifts)))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_changes_are_priced_once(spark, sf0001, fixed_plans):
    db = read_tables(spark, sf0001)
    for query in (changes.production_changes_as_of, ledger.shift_cost_ledger):
        assert plan_text(query(db)).count("Generate explode(sequence(") == (query is changes.production_changes_as_of)


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(report_jobs.production_by_amount(spark, sf001))
    assert "PushedFilters: [IsNotNull(amount), EqualTo(amount,60.00)]" in plan
    plan = plan_text(report_jobs.production_after(spark, sf001))
    assert "GreaterThanOrEqual(shift_date,2026-12-02T00:00)" in plan
    plan = plan_text(report_jobs.shifts_per_department(spark, sf001))
    assert "ReadSchema: struct<department:bigint>" in plan


def test_small_helpers(spark, tmp_path):
    emp = load_rows(spark, "employees", [{"id": 1, "name": "Adam", "surname": "Nowak"},
                                         {"id": 2, "name": "Jan", "surname": "Kowalski", "phone": "600"}])
    db = Tables(spark, None, {"employees": emp})
    assert reports.project_alias(emp, {"id": "no", "name": "imie"}).columns == ["no", "imie"]
    assert [r["id"] for r in reports.filter_conjunction(emp, name="Jan", surname="Kowalski").collect()] == [2]
    phones = spark.createDataFrame([(2, "x")], "id long, note string")
    looked = {r["id"]: r["note"] for r in reports.scalar_lookup(emp, phones, "id").collect()}
    assert looked == {1: None, 2: "x"}
    ordered = reports_sort(emp)
    assert [r["id"] for r in ordered] == [2, 1]
    write_tables(db, str(tmp_path))
    again = read_tables(spark, str(tmp_path))
    assert sorted(map(tuple, scan_table(again, "employees").collect())) == sorted(map(tuple, emp.collect()))


def reports_sort(df):
    from larder.operators.ordering import sort_rows
    return sort_rows(df, [F.col("phone").desc_nulls_last(), F.col("id").asc()]).collect()


def test_deletes_read_only_the_requested_keys(spark, sf0001):
    db = read_tables(spark, sf0001)
    employees = plan_text(mutations.delete_employees_set_null(db, [3, 5])["report"])
    recipes = plan_text(mutations.delete_recipes_cascade(db, ["rye loaf", "plain ham"])["report"])
    for column, plan in (("id", employees), ("employee", employees), ("manager", employees),
                         ("name", recipes), ("recipe", recipes)):
        assert f"In({column}, [" in plan


def shuffles(df) -> tuple[int, int]:
    """The plan's shuffles into a given number of tasks, and all its shuffles by key."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("REPARTITION_BY_NUM"), plan.count("Exchange hashpartitioning")


def test_report_shuffles_batches_once(spark, sf0001):
    from larder.operators.integrity import table_violations
    # The other shuffle sums the offending rows by their text.
    assert shuffles(table_violations(read_tables(spark, sf0001), "production")) == (1, 2)


def test_load_shuffles_batches_once(spark, sf0001):
    from larder.operators.loading import PARENTS, truncate_dates, validate
    db = read_tables(spark, sf0001)
    parents = {t: truncate_dates(db[t], t) for t in PARENTS["production"]}
    assert shuffles(validate("production", db["production"], parents)) == (1, 1)


def test_merged_rows_are_read_without_shuffles(spark, sf0001):
    from larder.operators.merge import PRODUCTION_MERGE, merge_changes
    db = read_tables(spark, sf0001)
    merged = merge_changes(db["production"], changes.once_per_seq(db["production_changes"]), PRODUCTION_MERGE)
    assert shuffles(merged) == (0, 0)


def shuffled_bytes(df) -> int:
    """Collect ``df`` and add up what its shuffles wrote."""
    df.collect()
    left, total = [df._jdf.queryExecution().executedPlan()], 0
    while left:
        node = left.pop()
        left += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleBytesWritten").value()
    return total
