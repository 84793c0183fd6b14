"""The plant's seed rows (two employees, one department, three shifts, two recipes), built
here, with costs derived by hand from the costing formulas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from larder.operators import changes, costing, merge, mutations, reports
from larder.sources import Tables, load_rows


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2011, 11, day, hour, minute)


@pytest.fixture()
def plant(spark) -> Tables:
    rows = {
        "employees": [{"id": 1, "name": "Adam", "surname": "Nowak"}, {"id": 2, "name": "Jan", "surname": "Kowalski"}],
        "departments": [{"id": 1, "name": "A", "manager": 1}],
        "shifts": [{"date_of_shift": ts(d), "department": 1} for d in (10, 11, 12)],
        "workers_on_shifts": [{"employee": 1, "shift_date": ts(10), "department": 1},
                              {"employee": 2, "shift_date": ts(10), "department": 1},
                              {"employee": 1, "shift_date": ts(11), "department": 1}],
        "ingredients": [{"name": n, "price_per_unit": D(p)} for n, p in [
            ("kasza", "0.50"), ("krew", "10.50"), ("wątroba", "23.00"), ("wyciąg z dymu", "100.00"),
            ("prażona cebula", "20.00"), ("szynka wieprzowa", "15.00")]],
        "recipes": [{"name": "szynka dymiona"}, {"name": "kaszanka"}],
        "ingredients_in_recipes": [{"recipe": r, "ingredient": i, "amount": D(a)} for r, i, a in [
            ("kaszanka", "kasza", "10"), ("kaszanka", "krew", "2"), ("kaszanka", "wątroba", "2"),
            ("szynka dymiona", "szynka wieprzowa", "1"), ("szynka dymiona", "wyciąg z dymu", "0.01")]],
        "production": [{"shift_date": ts(d), "department": 1, "recipe": "kaszanka", "amount": D(a)}
                       for d, a in [(10, "250.60"), (11, "250.40"), (12, "250.04")]],
    }
    return Tables(spark, None, {t: load_rows(spark, t, r) for t, r in rows.items()})


def by_day(df, value="cost"):
    return [r[value] for r in df.orderBy("shift_date").collect()]


def test_recipe_costs(plant):
    assert sorted(map(tuple, costing.recipe_cost(plant).collect())) == [
        ("kaszanka", D("14.00"), D("72.0000")), ("szynka dymiona", D("1.01"), D("16.0000"))]
    assert dict(map(tuple, costing.recipe_unit_cost(plant).collect())) == {
        "kaszanka": D("5.14"), "szynka dymiona": D("15.84")}


def test_shift_costs(plant):
    assert by_day(costing.shift_material_cost(plant), "material_cost") == [D("1288.08"), D("1287.06"), D("1285.21")]
    assert by_day(costing.shift_labour_cost(plant), "labour_cost") == [D("20.00"), D("10.00")]
    assert by_day(costing.shift_cost(plant)) == [D("1308.08"), D("1297.06"), D("1285.21")]


def test_reports(plant):
    assert [tuple(r) for r in reports.department_managers(plant).collect()] == [("A", "Adam", "Nowak")]
    assert [tuple(r) for r in reports.regular_employees(plant).collect()] == [("Jan", "Kowalski")]
    assert sorted(map(tuple, reports.shifts_per_employee(plant).collect())) == [
        ("Adam", "Nowak", 2), ("Jan", "Kowalski", 1)]
    assert [tuple(r) for r in reports.shifts_per_department(plant).collect()] == [("A", 3)]


def test_unmanaged_department_empties_not_in(spark, plant):
    extra = load_rows(spark, "departments", [{"id": 2, "name": "B"}])
    db = plant.replace(departments=plant["departments"].unionByName(extra))
    assert reports.regular_employees(db).count() == 0
    assert reports.non_manager_employees(db).count() == 1
    assert reports.department_directory(db).count() == 2 and reports.department_managers(db).count() == 1


def test_namesake_department_merges_and_costs_null(spark, plant):
    extra = load_rows(spark, "departments", [{"id": 2, "name": "A", "manager": 1}])
    shift = load_rows(spark, "shifts", [{"date_of_shift": ts(13), "department": 2}])
    db = plant.replace(departments=plant["departments"].unionByName(extra),
                       shifts=plant["shifts"].unionByName(shift))
    assert [tuple(r) for r in reports.shifts_per_department(db).collect()] == [("A", 4)]
    assert sorted(map(tuple, reports.managers(db).collect())) == [("Adam", "Nowak"), ("Adam", "Nowak")]
    assert by_day(costing.shift_cost(db))[-1] is None


def test_deleting_an_ingredient_cascades_and_changes_unit_cost(plant):
    parts = mutations.delete_ingredients_cascade(plant, ["krew"])
    assert [tuple(r) for r in parts["report"].collect()] == [("krew", "deleted", 1)]
    db = plant.replace(ingredients=parts["ingredients"], ingredients_in_recipes=parts["ingredients_in_recipes"])
    assert dict(map(tuple, costing.recipe_unit_cost(db).collect()))["kaszanka"] == D("4.25")


def test_restricted_deletes_are_refused(plant):
    assert [tuple(r) for r in mutations.delete_recipes_cascade(plant, ["kaszanka"])["report"].collect()] == [
        ("kaszanka", "refused", 0)]
    assert [tuple(r) for r in mutations.delete_employees_set_null(plant, [1, 7])["report"]
            .orderBy("employee").collect()] == [(1, "refused", 0), (7, "absent", 0)]


def test_moving_a_worker_moves_the_wage(spark, plant):
    move = spark.createDataFrame(
        [(1, "U", (2, ts(10), 1), (2, ts(12), 1), ts(20))],
        "seq long, op string, before struct<employee:long,shift_date:timestamp_ntz,department:long>, "
        "after struct<employee:long,shift_date:timestamp_ntz,department:long>, changed_at timestamp_ntz")
    out = merge.merge_changes(plant["workers_on_shifts"], move, merge.ASSIGNMENT_MERGE)
    workers = out.where(F.col("_kind") == "row").select(*merge.ASSIGNMENT_MERGE.output)
    db = plant.replace(workers_on_shifts=workers)
    assert by_day(costing.shift_cost(db)) == [D("1298.08"), D("1297.06"), D("1295.21")]


def test_price_rise_and_time_of_day(spark, plant):
    raise_ = load_rows(spark, "price_updates", [
        {"seq": 1, "name": "kasza", "price_per_unit": D("1.90"), "changed_at": ts(20)},
        {"seq": 2, "name": "kasza", "price_per_unit": D("0"), "changed_at": ts(21)}])
    db = plant.replace(price_updates=raise_)
    new_prices, rejected = changes.apply_price_updates(db)
    assert dict(map(tuple, new_prices.collect()))["kasza"] == D("1.90")
    assert [r["reason"] for r in rejected.collect()] == [changes.PRICE_NOT_POSITIVE]
    priced = plant.replace(ingredients=new_prices)
    assert dict(map(tuple, costing.recipe_unit_cost(priced).collect()))["kaszanka"] == D("6.14")
    audit = changes.price_change_audit(db).collect()
    assert [r["message"] for r in audit] == ["Price of kasza has changed from 0.50 to 1.90"]
    late = load_rows(spark, "shifts", [{"date_of_shift": ts(10, 14, 30), "department": 1}])
    dup = plant.replace(shifts=plant["shifts"].unionByName(late))
    from larder.operators.integrity import normalize_shift_dates
    assert normalize_shift_dates(dup).where("rows_for_key > 1").count() == 2
