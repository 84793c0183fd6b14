"""Staffing and production reports, lookups and where-used traces.

Joins are equi-joins on exact text, ids or days. The optimizer picks the join
strategy from sizes; the ``hint`` argument of the batch joins forces one
(``'merge'``, ``'hash'``, ``'broadcast'`` or ``'nested_loop'``), and the rows
never depend on it. A nested loop compares every pair, so it is only for
inputs already filtered small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import day, null_as_text
from larder.operators.joins import broadcast_if_small

Db = Mapping[str, DataFrame]

HOUSE_RECIPE = "house sausage classic"

# Join hints by the name of the join method they select.
JOIN_HINTS = {"merge": "merge", "hash": "shuffle_hash", "broadcast": "broadcast",
              "nested_loop": "shuffle_replicate_nl"}


def _hinted(df: DataFrame, hint: str | None) -> DataFrame:
    if hint is None:
        return df
    if hint not in JOIN_HINTS:
        raise ValueError(f"unknown join hint {hint!r}; expected one of {sorted(JOIN_HINTS)}")
    return df.hint(JOIN_HINTS[hint])


def _as_date(value: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def project_alias(df: DataFrame, cols: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Select columns, renaming where a mapping {source: alias} is given."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.select(*cols)


def filter_conjunction(df: DataFrame, **equal: object) -> DataFrame:
    """Rows where every named column equals its bound value (ANDed); NULL never matches."""
    cond = F.lit(True)
    for name, value in equal.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def recipe_composition(db: Db) -> DataFrame:
    """Each recipe's ingredients with amount and price, by recipe, then amount largest first (NULL first)."""
    recipes = db["recipes"].select(F.col("name").alias("recipe"))
    prices = db["ingredients"].select(F.col("name").alias("ingredient"), "price_per_unit")
    return (db["ingredients_in_recipes"].join(recipes, "recipe").join(prices, "ingredient")
            .select(F.col("recipe").alias("produkt"), F.col("ingredient").alias("skladnik"),
                    F.col("amount").alias("ilosc"), F.col("price_per_unit").alias("cena_za_kg"))
            .orderBy(F.col("produkt").asc(), F.col("ilosc").desc_nulls_first()))


def _managed(db: Db) -> DataFrame:
    """Departments joined to the employee who manages them (inner: known managers only)."""
    emp = db["employees"].select(F.col("id").alias("_emp"), F.col("name").alias("_name"),
                                 F.col("surname").alias("_surname"))
    return db["departments"].join(emp, F.col("manager") == F.col("_emp"), "inner")


def department_managers(db: Db) -> DataFrame:
    return _managed(db).select(F.col("name").alias("zaklad"), F.col("_name").alias("imie_kierownika"),
                               F.col("_surname").alias("nazwisko_kierownika"))


def department_manager_ids(db: Db) -> DataFrame:
    return _managed(db).select("id", F.col("name").alias("department"), F.col("_name").alias("name"),
                               F.col("_surname").alias("surname"))


def managers(db: Db) -> DataFrame:
    """One row per department managed; a person managing k departments appears k times."""
    return _managed(db).select(F.col("_name").alias("name"), F.col("_surname").alias("surname"))


def department_directory(db: Db) -> DataFrame:
    """All departments with their manager's name (NULL when none or unknown), by id."""
    emp = db["employees"].select(F.col("id").alias("_emp"), F.col("name").alias("_name"),
                                 F.col("surname").alias("_surname"))
    return (db["departments"].join(emp, F.col("manager") == F.col("_emp"), "left")
            .select("id", F.col("name").alias("department"), F.col("_name").alias("name"),
                    F.col("_surname").alias("surname"))
            .orderBy("id"))


def directory_lines(directory: DataFrame) -> DataFrame:
    """The printed directory: '<id> <department> is managed by <name> <surname>', NULL as null."""
    line = F.concat(null_as_text("id"), F.lit(" "), null_as_text("department"), F.lit(" is managed by "),
                    null_as_text("name"), F.lit(" "), null_as_text("surname"))
    return directory.select("id", line.alias("line")).orderBy("id")


def department_directory_lines(db: Db) -> DataFrame:
    return directory_lines(department_directory(db))


def regular_employees(db: Db, null_aware: bool = True) -> DataFrame:
    """Employees who manage no department: name, surname.

    With ``null_aware`` (SQL's NOT IN), one NULL manager empties the
    result. The NULL test is an EXISTS subquery evaluated once and the rest a
    plain anti join, so no side is broadcast because of the NULL rule.
    """
    depts = db["departments"]
    managers_ = depts.where(F.col("manager").isNotNull()).select(F.col("manager").alias("_mgr"))
    result = db["employees"].join(managers_, F.col("id") == F.col("_mgr"), "left_anti")
    if null_aware:
        result = result.where(~depts.where(F.col("manager").isNull()).exists())
    return result.select("name", "surname")


def non_manager_employees(db: Db) -> DataFrame:
    """Employees whose id equals no non-NULL manager: id, name, surname."""
    managers_ = db["departments"].where(F.col("manager").isNotNull()).select(F.col("manager").alias("_mgr"))
    return (db["employees"].join(managers_, F.col("id") == F.col("_mgr"), "left_anti")
            .select("id", "name", "surname"))


def shifts_per_employee(db: Db) -> DataFrame:
    """Assignments per employee (grouped first, then joined); people with none drop out."""
    counts = db["workers_on_shifts"].groupBy("employee").agg(F.count(F.lit(1)).alias("liczba_zmian"))
    return (counts.join(db["employees"], F.col("employee") == F.col("id"), "inner")
            .select(F.col("name").alias("imie"), F.col("surname").alias("nazwisko"), "liczba_zmian"))


def shifts_per_department(db: Db) -> DataFrame:
    """Shifts per department name, namesakes merged, ordered by name with NULL last.

    Shifts are counted per department id first, so only one row per
    department reaches the join with departments.
    """
    per_id = db["shifts"].groupBy("department").agg(F.count(F.lit(1)).alias("_n"))
    return (per_id.join(db["departments"], F.col("department") == F.col("id"), "inner")
            .groupBy(F.col("name").alias("zaklad"))
            .agg(F.sum("_n").cast("long").alias("liczba_odbytych_zmian"))
            .orderBy(F.col("zaklad").asc_nulls_last()))


def frequent_recipes(db: Db, min_batches: int = 50) -> DataFrame:
    """Total amount of each recipe made in more than ``min_batches`` batches."""
    return (db["production"].groupBy("recipe")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").cast("decimal(16,2)").alias("total_amount"))
            .where(F.col("_n") > min_batches).select("recipe", "total_amount"))


def recipes_introduced_after(db: Db, after: str | dt.date = "2024-01-10") -> DataFrame:
    """All-time total of the recipes whose earliest day is after ``after``."""
    return (db["production"].groupBy("recipe")
            .agg(F.min(day("shift_date")).alias("_first"),
                 F.sum("amount").cast("decimal(16,2)").alias("total_amount"))
            .where(F.col("_first") > _as_date(after)).select("recipe", "total_amount"))


def production_totals_after(db: Db, after: str | dt.date = "2026-12-01") -> DataFrame:
    """Total produced per recipe counting only batches whose day is after ``after``."""
    return (production_after(db, after).groupBy("recipe")
            .agg(F.sum("amount").cast("decimal(16,2)").alias("total_amount")))


def most_common_name(employees: DataFrame) -> Column:
    """Scalar subquery: the first name held by most rows, ties to the smallest by code point."""
    return (employees.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("name").asc()).limit(1).select("name").scalar())


def surname_counts(db: Db, name: str | None = None) -> DataFrame:
    """Surname frequencies among employees whose first name is exactly ``name``."""
    emp = db["employees"]
    wanted = F.lit(name) if name is not None else most_common_name(emp)
    return emp.where(F.col("name") == wanted).groupBy("surname").agg(F.count(F.lit(1)).alias("cnt"))


def production_by_amount(db: Db, amount: Decimal | str = Decimal("60.00")) -> DataFrame:
    """Batches of exactly ``amount`` (compared as decimals)."""
    return db["production"].where(F.col("amount") == F.lit(Decimal(str(amount))))


def production_after(db: Db, after: str | dt.date = "2026-12-01") -> DataFrame:
    """Batches whose day is strictly after ``after``.

    The comparison is on the timestamp itself (midnight of the next day or
    later), which is the same rows and lets the bound reach the Parquet scan.
    """
    next_day = (dt.date.fromisoformat(after) if isinstance(after, str) else after) + dt.timedelta(days=1)
    bound = F.lit(f"{next_day.isoformat()} 00:00:00").cast("timestamp_ntz")
    return db["production"].where(F.col("shift_date") >= bound)


def production_using_ingredient(db: Db, ingredient: str = "salt", amount: Decimal | str = Decimal("60.00"),
                                hint: str | None = None) -> DataFrame:
    """Where-used trace: batches of ``amount`` whose recipe contains ``ingredient``."""
    batches = db["production"].where(F.col("amount") == F.lit(Decimal(str(amount))))
    uses = (db["ingredients_in_recipes"].where(F.col("ingredient") == F.lit(ingredient))
            .select(F.col("recipe").alias("_recipe"), "ingredient"))
    return (batches.join(_hinted(uses, hint), F.col("recipe") == F.col("_recipe"), "inner")
            .select("shift_date", "department", "recipe", "amount", "ingredient"))


def production_ingredients(db: Db, recipe: str = HOUSE_RECIPE, amount: Decimal | str = Decimal("60.00"),
                           hint: str | None = None) -> DataFrame:
    """The batches of ``recipe`` with ``amount``, each paired with every ingredient row of the recipe."""
    batches = db["production"].where((F.col("recipe") == F.lit(recipe))
                                     & (F.col("amount") == F.lit(Decimal(str(amount)))))
    uses = (db["ingredients_in_recipes"].where(F.col("recipe") == F.lit(recipe))
            .select(F.col("recipe").alias("_recipe"), "ingredient"))
    return (batches.join(_hinted(uses, hint), F.col("recipe") == F.col("_recipe"), "inner")
            .select("shift_date", "department", "recipe", "amount", "ingredient"))


def production_with_shifts(db: Db, hint: str | None = None) -> DataFrame:
    """Every batch next to its shift's row, on department and day (times of day ignored on both sides)."""
    prod = db["production"].withColumn("_day", day("shift_date"))
    shifts = db["shifts"].select("date_of_shift", F.col("department").alias("shift_department"), "cost",
                                 day("date_of_shift").alias("_sday"))
    cond = (F.col("department") == F.col("shift_department")) & (F.col("_day") == F.col("_sday"))
    # Hashing the shifts leaves the batches, by far the more numerous, unsorted.
    shifts = _hinted(shifts, hint) if hint else broadcast_if_small(shifts, otherwise=JOIN_HINTS["hash"])
    return (prod.join(shifts, cond, "inner")
            .select("shift_date", "department", "recipe", "amount", "date_of_shift", "shift_department", "cost"))


def scalar_lookup(df: DataFrame, lookup: DataFrame, on: str | list[str]) -> DataFrame:
    """One looked-up value per row of ``df`` (NULL when none): a left join on a unique key."""
    return df.join(lookup, on, "left")


# The same results stated as SQL (DuckDB dialect) stating what the reports return, over views
# named as the tables, with the default parameters.
RECIPE_COMPOSITION_SQL = """
SELECT b.recipe AS produkt, b.ingredient AS skladnik, b.amount AS ilosc, i.price_per_unit AS cena_za_kg
FROM ingredients_in_recipes b JOIN recipes r ON b.recipe = r.name JOIN ingredients i ON b.ingredient = i.name
ORDER BY produkt, ilosc DESC NULLS FIRST"""

DEPARTMENT_MANAGERS_SQL = """
SELECT d.name AS zaklad, e.name AS imie_kierownika, e.surname AS nazwisko_kierownika
FROM departments d JOIN employees e ON d.manager = e.id"""

DEPARTMENT_MANAGER_IDS_SQL = """
SELECT d.id, d.name AS department, e.name, e.surname
FROM departments d JOIN employees e ON d.manager = e.id"""

MANAGERS_SQL = """
SELECT e.name, e.surname FROM departments d JOIN employees e ON d.manager = e.id"""

DEPARTMENT_DIRECTORY_SQL = """
SELECT d.id, d.name AS department, e.name, e.surname
FROM departments d LEFT JOIN employees e ON d.manager = e.id ORDER BY d.id"""

DEPARTMENT_DIRECTORY_LINES_SQL = """
SELECT d.id, COALESCE(CAST(d.id AS VARCHAR), 'null') || ' ' || COALESCE(d.name, 'null') || ' is managed by '
       || COALESCE(e.name, 'null') || ' ' || COALESCE(e.surname, 'null') AS line
FROM departments d LEFT JOIN employees e ON d.manager = e.id ORDER BY d.id"""

REGULAR_EMPLOYEES_SQL = """
SELECT name, surname FROM employees WHERE id NOT IN (SELECT manager FROM departments)"""

NON_MANAGER_EMPLOYEES_SQL = """
SELECT id, name, surname FROM employees
WHERE id NOT IN (SELECT manager FROM departments WHERE manager IS NOT NULL)"""

SHIFTS_PER_EMPLOYEE_SQL = """
SELECT e.name AS imie, e.surname AS nazwisko, c.n AS liczba_zmian
FROM (SELECT employee, COUNT(*) AS n FROM workers_on_shifts GROUP BY employee) c
JOIN employees e ON c.employee = e.id"""

SHIFTS_PER_DEPARTMENT_SQL = """
SELECT d.name AS zaklad, COUNT(*) AS liczba_odbytych_zmian
FROM shifts s JOIN departments d ON s.department = d.id
GROUP BY d.name ORDER BY zaklad NULLS LAST"""

FREQUENT_RECIPES_SQL = """
SELECT recipe, CAST(SUM(amount) AS DECIMAL(16,2)) AS total_amount
FROM production GROUP BY recipe HAVING COUNT(*) > 50"""

RECIPES_INTRODUCED_AFTER_SQL = """
SELECT recipe, CAST(SUM(amount) AS DECIMAL(16,2)) AS total_amount
FROM production GROUP BY recipe HAVING MIN(CAST(shift_date AS DATE)) > DATE '2024-01-10'"""

PRODUCTION_TOTALS_AFTER_SQL = """
SELECT recipe, CAST(SUM(amount) AS DECIMAL(16,2)) AS total_amount
FROM production WHERE CAST(shift_date AS DATE) > DATE '2026-12-01' GROUP BY recipe"""

SURNAME_COUNTS_SQL = """
WITH top AS (SELECT name FROM employees WHERE name IS NOT NULL GROUP BY name
             ORDER BY COUNT(*) DESC, name LIMIT 1)
SELECT surname, COUNT(*) AS cnt FROM employees WHERE name = (SELECT name FROM top) GROUP BY surname"""

PRODUCTION_BY_AMOUNT_SQL = """
SELECT shift_date, department, recipe, amount FROM production WHERE amount = 60.00"""

PRODUCTION_AFTER_SQL = """
SELECT shift_date, department, recipe, amount FROM production
WHERE CAST(shift_date AS DATE) > DATE '2026-12-01'"""

PRODUCTION_USING_INGREDIENT_SQL = """
SELECT p.shift_date, p.department, p.recipe, p.amount, b.ingredient
FROM production p JOIN ingredients_in_recipes b ON p.recipe = b.recipe
WHERE b.ingredient = 'salt' AND p.amount = 60.00"""

PRODUCTION_INGREDIENTS_SQL = """
SELECT p.shift_date, p.department, p.recipe, p.amount, b.ingredient
FROM production p JOIN ingredients_in_recipes b ON p.recipe = b.recipe
WHERE p.recipe = 'house sausage classic' AND p.amount = 60.00"""

PRODUCTION_WITH_SHIFTS_SQL = """
SELECT p.shift_date, p.department, p.recipe, p.amount, s.date_of_shift, s.department AS shift_department, s.cost
FROM production p JOIN shifts s
  ON p.department = s.department AND CAST(p.shift_date AS DATE) = CAST(s.date_of_shift AS DATE)"""
