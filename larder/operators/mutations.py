"""Keyed updates, deletes with their propagation, and id assignment.

Tables are immutable snapshots: every operator takes the current tables and
returns the new ones plus a report of what happened to each request. The
restricting foreign keys refuse a delete while child rows refer to the
parent; cascading keys remove the child rows with it; ``set null`` keys clear
the link. Request lists (names, ids) are small literal parameters; the
tables they act on are joined, never collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import date_text, day
from larder.operators.ordering import number_rows
from larder.schema import FOREIGN_KEYS

Db = Mapping[str, DataFrame]


def _requests(values: Iterable, dtype: T.DataType, name: str) -> DataFrame:
    spark = SparkSession.active()
    rows = [(v,) for v in dict.fromkeys(values)]
    return spark.createDataFrame(rows, T.StructType([T.StructField(name, dtype, True)]))


def _asked(df: DataFrame, column: str, values: list, alias: str) -> DataFrame:
    """``column`` of the rows a request names; the short list of values is pushed into the scan."""
    return df.where(F.col(column).isin(values)).select(F.col(column).alias(alias))


def delete_blockers(db: Db) -> DataFrame:
    """parent_table, parent_key, child_table, child_rows for every parent row a restricting key protects."""
    frames = []
    for fk in FOREIGN_KEYS:
        if fk.on_delete != "restrict":
            continue
        names = [f"_k{i}" for i in range(len(fk.columns))]
        child = db[fk.child].select(*[(day(c) if c in ("shift_date", "date_of_shift") else F.col(c)).alias(n)
                                      for c, n in zip(fk.columns, names)])
        counts = child.groupBy(*names).agg(F.count(F.lit(1)).alias("child_rows"))
        parent = db[fk.parent].select(*[(day(c) if c in ("shift_date", "date_of_shift") else F.col(c)).alias(n)
                                        for c, n in zip(fk.parent_columns, names)]).distinct()
        key = F.concat_ws("|", *[date_text(n) if i == 0 and len(names) == 2 else F.col(n).cast("string")
                                 for i, n in enumerate(names)])
        frames.append(counts.join(parent, names, "inner").select(
            F.lit(fk.parent).alias("parent_table"), key.alias("parent_key"),
            F.lit(fk.child).alias("child_table"), F.col("child_rows")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def delete_departments_by_name(db: Db, names: Iterable[str] = ("Packing",)) -> dict[str, DataFrame]:
    """Delete departments whose name is in ``names`` unless shifts refer to them.

    Returns ``departments`` (the rows left) and ``refused`` (id, name, blocking_shifts).
    """
    wanted = list(dict.fromkeys(names))
    depts = db["departments"]
    named = depts.where(F.col("name").isin(wanted)).select(F.col("id").alias("department")).distinct()
    blocking = db["shifts"].join(named, "department", "left_semi").groupBy(F.col("department").alias("id")).agg(F.count(F.lit(1)).alias("blocking_shifts"))
    marked = depts.join(blocking, "id", "left").withColumn("_match", F.col("name").isin(wanted))
    kept = marked.where(~F.coalesce(F.col("_match"), F.lit(False)) | F.col("blocking_shifts").isNotNull())
    refused = marked.where(F.col("_match") & F.col("blocking_shifts").isNotNull()).select("id", "name",
                                                                                          "blocking_shifts")
    return {"departments": kept.select("id", "name", "manager"), "refused": refused}


def delete_employees_set_null(db: Db, ids: Iterable[int] = (1,)) -> dict[str, DataFrame]:
    """Delete employees unless assigned to shifts; deleted ones are cleared as managers.

    Returns ``report`` (employee, outcome, departments_cleared), ``employees`` and ``departments``.
    """
    ids = [int(i) for i in ids]
    req = _requests(ids, T.LongType(), "employee")
    known = _asked(db["employees"], "id", ids, "employee").distinct().withColumn("_known", F.lit(True))
    busy = _asked(db["workers_on_shifts"], "employee", ids, "employee").distinct().withColumn("_busy", F.lit(True))
    managed = (db["departments"].where(F.col("manager").isin(ids))
               .groupBy(F.col("manager").alias("employee")).agg(F.count(F.lit(1)).alias("_managed")))
    outcome = (F.when(F.col("_known").isNull(), F.lit("absent"))
               .when(F.col("_busy").isNotNull(), F.lit("refused")).otherwise(F.lit("deleted")))
    report = (req.join(known, "employee", "left").join(busy, "employee", "left")
              .join(managed, "employee", "left").withColumn("outcome", outcome)
              .select("employee", "outcome",
                      F.when(F.col("outcome") == "deleted", F.coalesce("_managed", F.lit(0)))
                      .otherwise(F.lit(0)).cast("long").alias("departments_cleared")))
    deleted = report.where(F.col("outcome") == "deleted").select(F.col("employee").alias("_gone"))
    employees = db["employees"].join(deleted, F.col("id") == F.col("_gone"), "left_anti")
    departments = (db["departments"].join(deleted.withColumn("_hit", F.lit(True)),
                                          F.col("manager") == F.col("_gone"), "left")
                   .select("id", "name", F.when(F.col("_hit").isNull(), F.col("manager")).alias("manager")))
    return {"report": report, "employees": employees, "departments": departments}


def _bridge_counts(db: Db, column: str, names: list[str]) -> DataFrame:
    return (_asked(db["ingredients_in_recipes"], column, names, column).groupBy(column)
            .agg(F.count(F.lit(1)).alias("_rows")))


def delete_ingredients_cascade(db: Db, names: Iterable[str] = ("salt",)) -> dict[str, DataFrame]:
    """Delete ingredients and every recipe row using them (nothing refuses an ingredient delete)."""
    names = list(names)
    req = _requests(names, T.StringType(), "ingredient")
    known = _asked(db["ingredients"], "name", names, "ingredient").distinct().withColumn("_known", F.lit(True))
    report = (req.join(known, "ingredient", "left")
              .join(_bridge_counts(db, "ingredient", names), "ingredient", "left")
              .select("ingredient", F.when(F.col("_known").isNull(), F.lit("absent")).otherwise(F.lit("deleted"))
                      .alias("outcome"),
                      F.when(F.col("_known").isNull(), F.lit(0)).otherwise(F.coalesce("_rows", F.lit(0)))
                      .cast("long").alias("bridge_rows_removed")))
    gone = report.where(F.col("outcome") == "deleted").select(F.col("ingredient").alias("_gone"))
    return {"report": report,
            "ingredients": db["ingredients"].join(gone, F.col("name") == F.col("_gone"), "left_anti"),
            "ingredients_in_recipes": db["ingredients_in_recipes"].join(
                gone, F.col("ingredient") == F.col("_gone"), "left_anti")}


def delete_recipes_cascade(db: Db, names: Iterable[str] = ("house sausage classic",)) -> dict[str, DataFrame]:
    """Delete recipes not produced any more, with their ingredient rows; produced ones are refused."""
    names = list(names)
    req = _requests(names, T.StringType(), "recipe")
    known = _asked(db["recipes"], "name", names, "recipe").distinct().withColumn("_known", F.lit(True))
    produced = _asked(db["production"], "recipe", names, "recipe").distinct().withColumn("_made", F.lit(True))
    outcome = (F.when(F.col("_known").isNull(), F.lit("absent"))
               .when(F.col("_made").isNotNull(), F.lit("refused")).otherwise(F.lit("deleted")))
    report = (req.join(known, "recipe", "left").join(produced, "recipe", "left")
              .join(_bridge_counts(db, "recipe", names), "recipe", "left")
              .withColumn("outcome", outcome)
              .select("recipe", "outcome", F.when(F.col("outcome") == "deleted", F.coalesce("_rows", F.lit(0)))
                      .otherwise(F.lit(0)).cast("long").alias("bridge_rows_removed")))
    gone = report.where(F.col("outcome") == "deleted").select(F.col("recipe").alias("_gone"))
    return {"report": report,
            "recipes": db["recipes"].join(gone, F.col("name") == F.col("_gone"), "left_anti"),
            "ingredients_in_recipes": db["ingredients_in_recipes"].join(
                gone, F.col("recipe") == F.col("_gone"), "left_anti")}


def update_rows(df: DataFrame, changes: DataFrame, key: str, column: str) -> DataFrame:
    """Keyed update of one column: rows whose key has a change take its value (NULL included)."""
    ch = changes.select(F.col(key).alias("_key"), F.col(column).alias("_new"), F.lit(True).alias("_hit"))
    joined = df.join(ch, F.col(key) == F.col("_key"), "left")
    return joined.select(*[F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(c)).alias(c) if c == column
                           else F.col(c) for c in df.columns])


def update_department_managers(db: Db, managers: Mapping[int, int | None] | None = None) -> dict[str, DataFrame]:
    """Set new managers; an update naming no existing employee is refused. Returns departments and refused."""
    managers = {1: 1, 2: 1} if managers is None else managers
    spark = SparkSession.active()
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("manager", T.LongType())])
    req = spark.createDataFrame([(int(k), None if v is None else int(v)) for k, v in managers.items()], schema)
    emp = db["employees"].select(F.col("id").alias("manager")).distinct().withColumn("_emp", F.lit(True))
    checked = req.join(emp, "manager", "left")
    valid = checked.where(F.col("manager").isNull() | F.col("_emp").isNotNull()).select("id", "manager")
    refused = checked.where(F.col("manager").isNotNull() & F.col("_emp").isNull()).select("id", "manager")
    return {"departments": update_rows(db["departments"], valid, "id", "manager").select("id", "name", "manager"),
            "refused": refused}


def assign_ids(arriving: DataFrame, last_id: int = 0, order: list[Column] | None = None) -> dict[str, DataFrame]:
    """Sequential ids last_id+1.. by the supplied id (overwriting it), and the new high-water mark."""
    order = order or [F.col("id").asc_nulls_last()]
    rest = [c for c in arriving.columns if c != "id"]
    numbered = number_rows(arriving.withColumnRenamed("id", "supplied_id"),
                           [F.col("supplied_id").asc_nulls_last()], "_rank")
    rows = numbered.select((F.col("_rank") + F.lit(last_id)).cast("long").alias("id"), "supplied_id", *rest)
    mark = arriving.agg((F.count(F.lit(1)) + F.lit(last_id)).cast("long").alias("last_id"))
    return {"rows": rows, "high_water_mark": mark}


def department_maintenance(db: Db) -> DataFrame:
    """The client's session over departments, listing the directory after each step.

    Stages: 'before'; 'after insert' (Custom1 managed by 1, Custom2 by 2, with
    ids max(id)+1 and +2); 'after update' (manager 1 on departments 1 and 2);
    'after delete' (departments named Custom1 or Custom2 removed). A statement
    whose manager is no employee is skipped.
    """
    spark = db["departments"].sparkSession
    depts = db["departments"].select("id", "name", "manager")
    emp = db["employees"]
    top = depts.select(F.max("id")).scalar()

    def exists(emp_id: int) -> Column:
        return emp.where(F.col("id") == emp_id).exists()

    inserts = spark.createDataFrame([(1, "Custom1", 1), (2, "Custom2", 2)],
                                    "offset long, name string, manager long")
    inserts = inserts.where((F.col("manager") == 1) & exists(1) | (F.col("manager") == 2) & exists(2))
    inserted = depts.unionByName(inserts.select((F.coalesce(top, F.lit(0)) + F.col("offset")).alias("id"),
                                                "name", "manager"))
    updated = inserted.select("id", "name", F.when(F.col("id").isin(1, 2) & exists(1), F.lit(1).cast("long"))
                              .otherwise(F.col("manager")).alias("manager"))
    deleted = updated.where(~F.coalesce(F.col("name").isin("Custom1", "Custom2"), F.lit(False)))
    names = emp.select(F.col("id").alias("_emp"), F.col("name").alias("_name"), F.col("surname").alias("_surname"))

    def listing(stage: str, df: DataFrame) -> DataFrame:
        return (df.join(names, F.col("manager") == F.col("_emp"), "left")
                .select(F.lit(stage).alias("stage"), "id", F.col("name").alias("department"),
                        F.col("_name").alias("name"), F.col("_surname").alias("surname")))

    return reduce(lambda a, b: a.unionByName(b), [
        listing("before", depts), listing("after insert", inserted),
        listing("after update", updated), listing("after delete", deleted)])


# The same results stated as SQL (DuckDB dialect) for the mutation jobs with default parameters.
DELETE_BLOCKERS_SQL = """
WITH shift_keys AS (SELECT DISTINCT CAST(date_of_shift AS DATE) AS d, department FROM shifts)
SELECT 'departments' AS parent_table, CAST(s.department AS VARCHAR) AS parent_key, 'shifts' AS child_table,
       COUNT(*) AS child_rows
FROM shifts s WHERE s.department IN (SELECT id FROM departments) GROUP BY s.department
UNION ALL
SELECT 'recipes', p.recipe, 'production', COUNT(*) FROM production p
WHERE p.recipe IN (SELECT name FROM recipes) GROUP BY p.recipe
UNION ALL
SELECT 'shifts', strftime(CAST(p.shift_date AS DATE), '%Y-%m-%d') || '|' || CAST(p.department AS VARCHAR),
       'production', COUNT(*)
FROM production p JOIN shift_keys k ON k.d = CAST(p.shift_date AS DATE) AND k.department = p.department
GROUP BY CAST(p.shift_date AS DATE), p.department
UNION ALL
SELECT 'employees', CAST(w.employee AS VARCHAR), 'workers_on_shifts', COUNT(*) FROM workers_on_shifts w
WHERE w.employee IN (SELECT id FROM employees) GROUP BY w.employee
UNION ALL
SELECT 'shifts', strftime(CAST(w.shift_date AS DATE), '%Y-%m-%d') || '|' || CAST(w.department AS VARCHAR),
       'workers_on_shifts', COUNT(*)
FROM workers_on_shifts w JOIN shift_keys k ON k.d = CAST(w.shift_date AS DATE) AND k.department = w.department
GROUP BY CAST(w.shift_date AS DATE), w.department"""

DELETE_DEPARTMENTS_BY_NAME_SQL = """
SELECT id, name, manager FROM departments d
WHERE NOT (COALESCE(d.name = 'Packing', FALSE) AND NOT EXISTS (SELECT 1 FROM shifts s WHERE s.department = d.id))"""

DELETE_EMPLOYEES_SET_NULL_SQL = """
WITH req AS (SELECT 1::BIGINT AS employee)
SELECT r.employee,
       CASE WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = r.employee) THEN 'absent'
            WHEN EXISTS (SELECT 1 FROM workers_on_shifts w WHERE w.employee = r.employee) THEN 'refused'
            ELSE 'deleted' END AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM employees e WHERE e.id = r.employee)
             AND NOT EXISTS (SELECT 1 FROM workers_on_shifts w WHERE w.employee = r.employee)
            THEN (SELECT COUNT(*) FROM departments d WHERE d.manager = r.employee) ELSE 0 END AS departments_cleared
FROM req r"""

DELETE_INGREDIENTS_CASCADE_SQL = """
WITH req AS (SELECT 'salt' AS ingredient)
SELECT r.ingredient,
       CASE WHEN EXISTS (SELECT 1 FROM ingredients i WHERE i.name = r.ingredient) THEN 'deleted' ELSE 'absent' END
         AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM ingredients i WHERE i.name = r.ingredient)
            THEN (SELECT COUNT(*) FROM ingredients_in_recipes b WHERE b.ingredient = r.ingredient) ELSE 0 END
         AS bridge_rows_removed
FROM req r"""

DELETE_RECIPES_CASCADE_SQL = """
WITH req AS (SELECT 'house sausage classic' AS recipe),
o AS (SELECT r.recipe,
             CASE WHEN NOT EXISTS (SELECT 1 FROM recipes x WHERE x.name = r.recipe) THEN 'absent'
                  WHEN EXISTS (SELECT 1 FROM production p WHERE p.recipe = r.recipe) THEN 'refused'
                  ELSE 'deleted' END AS outcome
      FROM req r)
SELECT recipe, outcome,
       CASE WHEN outcome = 'deleted'
            THEN (SELECT COUNT(*) FROM ingredients_in_recipes b WHERE b.recipe = o.recipe) ELSE 0 END
         AS bridge_rows_removed
FROM o"""

UPDATE_DEPARTMENT_MANAGERS_SQL = """
WITH req AS (SELECT * FROM (VALUES (1::BIGINT, 1::BIGINT), (2::BIGINT, 1::BIGINT)) t(id, manager)),
ok AS (SELECT * FROM req WHERE manager IS NULL OR manager IN (SELECT id FROM employees))
SELECT d.id, d.name, CASE WHEN ok.id IS NOT NULL THEN ok.manager ELSE d.manager END AS manager
FROM departments d LEFT JOIN ok ON ok.id = d.id"""

ASSIGN_EMPLOYEE_IDS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY id) AS id, id AS supplied_id, name, surname, phone FROM employees"""

ASSIGN_DEPARTMENT_IDS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY id) AS id, id AS supplied_id, name, manager FROM departments"""

DEPARTMENT_MAINTENANCE_SQL = """
WITH e1 AS (SELECT COUNT(*) > 0 AS ok FROM employees WHERE id = 1),
e2 AS (SELECT COUNT(*) > 0 AS ok FROM employees WHERE id = 2),
top AS (SELECT COALESCE(MAX(id), 0) AS m FROM departments),
s0 AS (SELECT id, name, manager FROM departments),
s1 AS (SELECT * FROM s0
       UNION ALL SELECT (SELECT m FROM top) + 1, 'Custom1', 1 WHERE (SELECT ok FROM e1)
       UNION ALL SELECT (SELECT m FROM top) + 2, 'Custom2', 2 WHERE (SELECT ok FROM e2)),
s2 AS (SELECT id, name, CASE WHEN id IN (1, 2) AND (SELECT ok FROM e1) THEN 1 ELSE manager END AS manager FROM s1),
s3 AS (SELECT * FROM s2 WHERE NOT COALESCE(name IN ('Custom1', 'Custom2'), FALSE)),
stages AS (SELECT 'before' AS stage, * FROM s0 UNION ALL SELECT 'after insert', * FROM s1
           UNION ALL SELECT 'after update', * FROM s2 UNION ALL SELECT 'after delete', * FROM s3)
SELECT s.stage, s.id, s.name AS department, e.name, e.surname
FROM stages s LEFT JOIN employees e ON e.id = s.manager"""


def delete_rows(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Every row of ``df`` matching a row of ``keys`` on ``on`` removed (all matches, not one)."""
    return df.join(keys.select(*on).distinct(), on, "left_anti")


def price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Prices that differ between two ingredients snapshots: name, old_price, new_price, message."""
    from larder.functions import money_text

    old = before.select("name", F.col("price_per_unit").alias("old_price"))
    new = after.select("name", F.col("price_per_unit").alias("new_price"))
    changed = old.join(new, "name").where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    message = F.concat(F.lit("Price of "), F.col("name"), F.lit(" has changed from "),
                       F.coalesce(money_text("old_price"), F.lit("")), F.lit(" to "),
                       F.coalesce(money_text("new_price"), F.lit("")))
    return changed.select("name", "old_price", "new_price", message.alias("message"))
