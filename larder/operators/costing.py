"""Bill-of-materials costing and exact per-shift costs.

Unit cost of a recipe (cost per kilogram): the amount-weighted mean price of
its ingredient rows, keeping rows whose amount is > 0 and whose ingredient
matches an ingredients name exactly with a price > 0, rounded half away from
zero to cents. A shift costs the sum over its batches of
round(unit cost * amount, 2) plus a flat wage per worker assignment.

Every operator takes a mapping of table name to DataFrame and returns a lazy
DataFrame. Aggregations run as partial (map-side) plus final aggregation, so
only one row per key and partition crosses the shuffle. Join strategies are
left to the optimizer and adaptive execution: the unit-cost side (one row per
recipe) is broadcast when its measured size is under the broadcast threshold
and sort-merge joined otherwise, with skewed recipes split by AQE.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import day, exact_unit_cost
from larder.operators.dealing import dealt
from larder.operators.joins import broadcast_if_small

WAGE = Decimal("10.00")
# Each batch becomes several ingredients, and the sums of a task's ingredients should fit into its memory.
BATCHES_PER_TASK = 50_000
Db = Mapping[str, DataFrame]


def kept_bridge_rows(bridge: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Ingredient rows that count towards a unit cost: amount > 0, known ingredient priced > 0."""
    prices = ingredients.where(F.col("price_per_unit") > 0).select(
        F.col("name").alias("ingredient"), "price_per_unit")
    return (bridge.where(F.col("amount") > 0)
            .select("recipe", "ingredient", "amount")
            .join(prices, "ingredient", "inner"))


def unit_costs(bridge: DataFrame, ingredients: DataFrame) -> DataFrame:
    """recipe, cost_per_kilo decimal(6,2), for recipes with at least one kept row."""
    sums = (kept_bridge_rows(bridge, ingredients)
            .groupBy("recipe")
            .agg(F.sum(F.col("amount") * F.col("price_per_unit")).alias("_weighted"),
                 F.sum("amount").alias("_amount")))
    return sums.select("recipe", exact_unit_cost("_weighted", "_amount").alias("cost_per_kilo"))


def recipe_unit_cost(db: Db) -> DataFrame:
    """Cost per kilogram of each recipe that has a unit cost."""
    return unit_costs(db["ingredients_in_recipes"], db["ingredients"])


def recipe_cost(db: Db) -> DataFrame:
    """The costing report: total amount and unrounded cost per recipe, no validity filter.

    produkt, ilosc decimal(16,2), koszt decimal(23,4). Bridge rows whose
    ingredient matches no ingredients row drop out; NULLs are skipped by the sums.
    """
    bridge = db["ingredients_in_recipes"].select("recipe", "ingredient", "amount")
    prices = db["ingredients"].select(F.col("name").alias("ingredient"), "price_per_unit")
    return (bridge.join(prices, "ingredient", "inner")
            .groupBy(F.col("recipe").alias("produkt"))
            .agg(F.sum("amount").cast("decimal(16,2)").alias("ilosc"),
                 F.sum(F.col("amount") * F.col("price_per_unit")).cast("decimal(23,4)").alias("koszt")))


def batch_costs(production: DataFrame, costs: DataFrame) -> DataFrame:
    """Counted batches (amount > 0, recipe with a unit cost) with their rounded cost.

    shift_date (a day), department, recipe, amount, line_cost.
    """
    return (production.where(F.col("amount") > 0)
            .select(day("shift_date").alias("shift_date"), "department", "recipe", "amount")
            .join(broadcast_if_small(costs), "recipe", "inner")
            .select("shift_date", "department", "recipe", "amount",
                    F.round(F.col("cost_per_kilo") * F.col("amount"), 2).alias("line_cost")))


def ingredient_cost_breakdown(db: Db) -> DataFrame:
    """ingredient, kilograms, cost, cost_share: all production traced back to the ingredients of its recipes.

    A batch is spread over its recipe's ingredient rows in proportion to their amounts. Batches are summed per
    recipe first, so only one row per recipe meets the ingredient rows.
    """
    kept = kept_bridge_rows(db["ingredients_in_recipes"], db["ingredients"])
    whole = kept.groupBy("recipe").agg(F.sum("amount").cast("double").alias("_whole"))
    made = (db["production"].where(F.col("amount") > 0).groupBy("recipe")
            .agg(F.sum("amount").cast("double").alias("_made")).join(whole, "recipe"))
    used = F.col("_made") * F.col("amount").cast("double") / F.col("_whole")
    per_ingredient = (kept.join(made, "recipe").groupBy("ingredient")
                      .agg(F.sum(used).alias("kilograms"), F.sum(used * F.col("price_per_unit").cast("double")).alias("cost")))
    total = per_ingredient.agg(F.sum("cost").alias("_total"))
    return (per_ingredient.join(F.broadcast(total))  # a single row
            .select("ingredient", "kilograms", "cost", (F.col("cost") / F.col("_total")).alias("cost_share")))


def shift_material_cost(db: Db) -> DataFrame:
    """shift_date, department, material_cost decimal(18,2) per (day, department) with counted batches."""
    lines = batch_costs(db["production"], recipe_unit_cost(db))
    return (lines.groupBy("shift_date", "department")
            .agg(F.sum("line_cost").cast("decimal(18,2)").alias("material_cost")))


def shift_labour_cost(db: Db, wage: Decimal = WAGE) -> DataFrame:
    """shift_date, department, labour_cost decimal(18,2): wage times the assignment rows."""
    return (db["workers_on_shifts"]
            .groupBy(day("shift_date").alias("shift_date"), "department")
            .agg((F.count(F.lit(1)) * F.lit(wage)).cast("decimal(18,2)").alias("labour_cost")))


def shift_lines(db: Db) -> DataFrame:
    """What shift costs are summed from: shift_date, department, ``_shift`` (a row of shifts), ``_line`` (a priced
    batch) and ``_workers``, for every shift, counted batch and worker row."""
    keys = db["shifts"].select(
        day("date_of_shift").alias("shift_date"), "department",
        F.lit(True).alias("_shift"), F.lit(None).cast("decimal(12,2)").alias("_line"),
        F.lit(0).cast("long").alias("_workers"))
    lines = batch_costs(db["production"], recipe_unit_cost(db)).select(
        "shift_date", "department", F.lit(False).alias("_shift"),
        F.col("line_cost").cast("decimal(12,2)").alias("_line"), F.lit(0).cast("long").alias("_workers"))
    workers = db["workers_on_shifts"].select(
        day("shift_date").alias("shift_date"), "department", F.lit(False).alias("_shift"),
        F.lit(None).cast("decimal(12,2)").alias("_line"), F.lit(1).cast("long").alias("_workers"))
    return keys.unionByName(lines).unionByName(workers)


def summed_cost(material: str, workers: str, wage: Decimal) -> Column:
    """A shift's cost from its sums: material + labour, NULL without a counted batch and a worker row."""
    cost = F.when(F.col(material).isNotNull() | (F.col(workers) > 0),
                  F.coalesce(F.col(material), F.lit(Decimal("0.00"))) + F.col(workers) * F.lit(wage))
    return cost.cast("decimal(18,2)")


def shift_cost(db: Db, wage: Decimal = WAGE) -> DataFrame:
    """Flagship: cost of every shift (one row per distinct day and department of shifts).

    cost = material + labour, NULL for a shift with no counted batch and no
    worker row. The shift keys, the priced batches and the worker rows are
    unioned and aggregated once, so the three inputs share one shuffle on
    (day, department) instead of an aggregate followed by two joins.
    """
    totals = (shift_lines(db).groupBy("shift_date", "department")
              .agg(F.max("_shift").alias("_shift"), F.sum("_line").alias("_material"), F.sum("_workers").alias("_workers")))
    return totals.where("_shift").select("shift_date", "department", summed_cost("_material", "_workers", wage).alias("cost"))


def shift_productivity(db: Db, wage: Decimal = WAGE) -> DataFrame:
    """Per shift (distinct day and department of shifts): kilograms produced by counted batches,
    worker assignments, cost (as shift_cost) and cost per kilogram rounded half away from zero
    to cents (NULL when nothing was produced). One shuffle, as in shift_cost."""
    keys = db["shifts"].select(day("date_of_shift").alias("shift_date"), "department",
                               F.lit(True).alias("_shift"), F.lit(None).cast("decimal(12,2)").alias("_line"),
                               F.lit(None).cast("decimal(6,2)").alias("_kg"), F.lit(0).cast("long").alias("_workers"))
    lines = batch_costs(db["production"], recipe_unit_cost(db)).select(
        "shift_date", "department", F.lit(False).alias("_shift"),
        F.col("line_cost").cast("decimal(12,2)").alias("_line"), F.col("amount").alias("_kg"),
        F.lit(0).cast("long").alias("_workers"))
    workers = db["workers_on_shifts"].select(
        day("shift_date").alias("shift_date"), "department", F.lit(False).alias("_shift"),
        F.lit(None).cast("decimal(12,2)").alias("_line"), F.lit(None).cast("decimal(6,2)").alias("_kg"),
        F.lit(1).cast("long").alias("_workers"))
    totals = (keys.unionByName(lines).unionByName(workers).groupBy("shift_date", "department")
              .agg(F.max("_shift").alias("_shift"), F.sum("_line").alias("_material"),
                   F.count("_line").alias("_batches"), F.sum("_kg").alias("produced_kg"),
                   F.sum("_workers").alias("workers"))
              .where("_shift"))
    cost = F.when((F.col("_batches") > 0) | (F.col("workers") > 0),
                  F.coalesce(F.col("_material"), F.lit(Decimal("0.00"))) + F.col("workers") * F.lit(wage))
    with_cost = totals.withColumn("cost", cost.cast("decimal(18,2)"))
    per_kg = F.expr("(2 * cost * 10000 + produced_kg * 100) div (2 * produced_kg * 100)")
    return with_cost.select(
        "shift_date", "department", F.col("produced_kg").cast("decimal(16,2)").alias("produced_kg"),
        "workers", "cost",
        F.when(F.col("produced_kg") > 0, (per_kg.cast("decimal(20,0)") * F.lit(Decimal("0.01"))))
        .cast("decimal(18,2)").alias("cost_per_kg"))


def department_month_costs(db: Db, wage: Decimal = WAGE) -> DataFrame:
    """Monthly cost rollup: per (month, department), per month over all departments, and overall.

    level is 'department', 'month' or 'all'; shifts counts shift_cost rows, costed_shifts those
    with a cost, total_cost sums the costs exactly (NULL when none). The rollup aggregates
    map-side like any grouping.
    """
    costs = shift_cost(db, wage).withColumn("month", F.trunc("shift_date", "month"))
    level = (F.when(F.grouping_id("month", "department") == 0, F.lit("department"))
             .when(F.grouping_id("month", "department") == 1, F.lit("month")).otherwise(F.lit("all")))
    return (costs.rollup("month", "department")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("shifts"), F.count("cost").alias("costed_shifts"),
                 F.sum("cost").cast("decimal(28,2)").alias("total_cost"))
            .select("month", "department", "level", "shifts", "costed_shifts", "total_cost"))


def department_cost_totals(db: Db, wage: Decimal = WAGE) -> DataFrame:
    """Per department: shifts, shifts with a cost, and their exact total cost (NULL when none)."""
    return (shift_cost(db, wage).groupBy("department")
            .agg(F.count(F.lit(1)).alias("shifts"), F.count("cost").alias("costed_shifts"),
                 F.sum("cost").cast("decimal(28,2)").alias("total_cost")))


def shift_cost_reconciliation(db: Db, wage: Decimal = WAGE) -> DataFrame:
    """Each recorded (non-NULL) shift balance next to the recomputed cost and their difference."""
    recorded = db["shifts"].where(F.col("cost").isNotNull()).select(
        day("date_of_shift").alias("shift_date"), "department", F.col("cost").alias("recorded_cost"))
    computed = shift_cost(db, wage).withColumnRenamed("cost", "computed_cost")
    return (recorded.join(computed, ["shift_date", "department"], "left")
            .select("shift_date", "department", "recorded_cost", "computed_cost",
                    (F.col("recorded_cost") - F.coalesce("computed_cost", F.lit(Decimal("0.00"))))
                    .cast("decimal(19,2)").alias("difference")))


def ingredient_requirements(db: Db) -> DataFrame:
    """Bill-of-materials explosion: kilograms of each ingredient per (day, department).

    Batches are dealt by shift, so that only they are shuffled and not their several times as many
    ingredients: these are spread out and summed within the task. Batches are first summed per
    recipe, which is exact by distributivity.
    """
    batches = db["production"].where(F.col("amount") > 0).select(
        day("shift_date").alias("shift_date"), "department", "recipe", "amount")
    made = (dealt(batches, "shift_date", "department", rows_per_task=BATCHES_PER_TASK).groupBy("shift_date", "department", "recipe")
            .agg(F.sum("amount").alias("_produced")))
    recipes = (db["ingredients_in_recipes"].where(F.col("amount") > 0).groupBy("recipe")
               .agg(F.collect_list(F.struct("ingredient", F.col("amount").alias("_per_kg"))).alias("_parts")))
    return (made.join(broadcast_if_small(recipes), "recipe", "inner")
            .select("shift_date", "department", "_produced", F.inline("_parts"))
            .groupBy("shift_date", "department", "ingredient")
            .agg(F.sum(F.col("_produced") * F.col("_per_kg")).cast("decimal(23,4)").alias("required")))


def ingredient_where_used(db: Db) -> DataFrame:
    """Per ingredient: distinct recipes using it and the production batches of those recipes."""
    batches = db["production"].groupBy("recipe").agg(F.count(F.lit(1)).alias("_batches"))
    pairs = db["ingredients_in_recipes"].select("ingredient", "recipe").distinct()
    used = (pairs.join(batches, "recipe", "left")
            .groupBy("ingredient")
            .agg(F.count(F.lit(1)).alias("recipes"), F.sum(F.coalesce("_batches", F.lit(0))).alias("batches")))
    return (db["ingredients"].select(F.col("name").alias("ingredient"))
            .join(used, "ingredient", "left")
            .select("ingredient", F.coalesce("recipes", F.lit(0)).cast("long").alias("recipes"),
                    F.coalesce("batches", F.lit(0)).cast("long").alias("batches")))


# The same results stated as SQL (DuckDB dialect) stating what the costing queries return, over
# views named as the tables. DuckDB divides decimals as doubles, so the unit
# cost is rounded with integers: cents = (2N + D) // 2D.
UNIT_COST_SQL_CTE = """
kept AS (
  SELECT b.recipe, b.amount, i.price_per_unit AS price
  FROM ingredients_in_recipes b JOIN ingredients i ON b.ingredient = i.name
  WHERE b.amount > 0 AND i.price_per_unit > 0),
unit AS (
  SELECT recipe, CAST(CAST((2 * n + d) // (2 * d) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2)) AS u
  FROM (SELECT recipe, CAST(SUM(amount * price) * 10000 AS HUGEINT) AS n,
               CAST(SUM(amount) * 100 AS HUGEINT) AS d
        FROM kept GROUP BY recipe))"""

RECIPE_UNIT_COST_SQL = f"WITH {UNIT_COST_SQL_CTE}\nSELECT recipe, u AS cost_per_kilo FROM unit"

RECIPE_COST_SQL = """
SELECT b.recipe AS produkt, CAST(SUM(b.amount) AS DECIMAL(16,2)) AS ilosc,
       CAST(SUM(b.amount * i.price_per_unit) AS DECIMAL(23,4)) AS koszt
FROM ingredients_in_recipes b JOIN ingredients i ON b.ingredient = i.name
GROUP BY b.recipe"""

SHIFT_MATERIAL_COST_SQL = f"""WITH {UNIT_COST_SQL_CTE}
SELECT CAST(p.shift_date AS DATE) AS shift_date, p.department,
       CAST(SUM(ROUND(u.u * p.amount, 2)) AS DECIMAL(18,2)) AS material_cost
FROM production p JOIN unit u ON p.recipe = u.recipe
WHERE p.amount > 0
GROUP BY 1, 2"""

SHIFT_LABOUR_COST_SQL = """
SELECT CAST(shift_date AS DATE) AS shift_date, department,
       CAST(COUNT(*) * 10.00 AS DECIMAL(18,2)) AS labour_cost
FROM workers_on_shifts GROUP BY 1, 2"""

SHIFT_COST_SQL_CTE = f"""{UNIT_COST_SQL_CTE},
shift_keys AS (SELECT DISTINCT CAST(date_of_shift AS DATE) AS shift_date, department FROM shifts),
mat AS (SELECT CAST(p.shift_date AS DATE) AS shift_date, p.department,
               SUM(ROUND(u.u * p.amount, 2)) AS material, COUNT(*) AS batches
        FROM production p JOIN unit u ON p.recipe = u.recipe WHERE p.amount > 0 GROUP BY 1, 2),
lab AS (SELECT CAST(shift_date AS DATE) AS shift_date, department, COUNT(*) AS workers
        FROM workers_on_shifts GROUP BY 1, 2),
shift_cost AS (
  SELECT k.shift_date, k.department,
         CAST(CASE WHEN m.batches IS NULL AND l.workers IS NULL THEN NULL
                   ELSE COALESCE(m.material, 0) + 10.00 * COALESCE(l.workers, 0) END AS DECIMAL(18,2)) AS cost
  FROM shift_keys k
  LEFT JOIN mat m ON m.shift_date = k.shift_date AND m.department = k.department
  LEFT JOIN lab l ON l.shift_date = k.shift_date AND l.department = k.department)"""

SHIFT_COST_SQL = f"WITH {SHIFT_COST_SQL_CTE}\nSELECT shift_date, department, cost FROM shift_cost"

DEPARTMENT_COST_TOTALS_SQL = f"""WITH {SHIFT_COST_SQL_CTE}
SELECT department, COUNT(*) AS shifts, COUNT(cost) AS costed_shifts,
       CAST(SUM(cost) AS DECIMAL(28,2)) AS total_cost
FROM shift_cost GROUP BY department"""

SHIFT_COST_RECONCILIATION_SQL = f"""WITH {SHIFT_COST_SQL_CTE}
SELECT CAST(s.date_of_shift AS DATE) AS shift_date, s.department, s.cost AS recorded_cost,
       c.cost AS computed_cost, CAST(s.cost - COALESCE(c.cost, 0) AS DECIMAL(19,2)) AS difference
FROM shifts s LEFT JOIN shift_cost c
  ON c.shift_date = CAST(s.date_of_shift AS DATE) AND c.department = s.department
WHERE s.cost IS NOT NULL"""

INGREDIENT_REQUIREMENTS_SQL = """
SELECT CAST(p.shift_date AS DATE) AS shift_date, p.department, b.ingredient,
       CAST(SUM(p.amount * b.amount) AS DECIMAL(23,4)) AS required
FROM production p JOIN ingredients_in_recipes b ON p.recipe = b.recipe
WHERE p.amount > 0 AND b.amount > 0
GROUP BY 1, 2, 3"""

INGREDIENT_WHERE_USED_SQL = """
WITH pairs AS (SELECT DISTINCT ingredient, recipe FROM ingredients_in_recipes),
batches AS (SELECT recipe, COUNT(*) AS n FROM production GROUP BY recipe),
used AS (SELECT p.ingredient, COUNT(*) AS recipes, SUM(COALESCE(b.n, 0)) AS batches
         FROM pairs p LEFT JOIN batches b ON p.recipe = b.recipe GROUP BY p.ingredient)
SELECT i.name AS ingredient, CAST(COALESCE(u.recipes, 0) AS BIGINT) AS recipes,
       CAST(COALESCE(u.batches, 0) AS BIGINT) AS batches
FROM ingredients i LEFT JOIN used u ON u.ingredient = i.name"""

SHIFT_PRODUCTIVITY_SQL = f"""WITH {UNIT_COST_SQL_CTE},
shift_keys AS (SELECT DISTINCT CAST(date_of_shift AS DATE) AS shift_date, department FROM shifts),
mat AS (SELECT CAST(p.shift_date AS DATE) AS shift_date, p.department,
               SUM(ROUND(u.u * p.amount, 2)) AS material, COUNT(*) AS batches, SUM(p.amount) AS kg
        FROM production p JOIN unit u ON p.recipe = u.recipe WHERE p.amount > 0 GROUP BY 1, 2),
lab AS (SELECT CAST(shift_date AS DATE) AS shift_date, department, COUNT(*) AS workers
        FROM workers_on_shifts GROUP BY 1, 2),
s AS (
  SELECT k.shift_date, k.department, CAST(m.kg AS DECIMAL(16,2)) AS produced_kg,
         CAST(COALESCE(l.workers, 0) AS BIGINT) AS workers,
         CAST(CASE WHEN m.batches IS NULL AND l.workers IS NULL THEN NULL
                   ELSE COALESCE(m.material, 0) + 10.00 * COALESCE(l.workers, 0) END AS DECIMAL(18,2)) AS cost
  FROM shift_keys k
  LEFT JOIN mat m ON m.shift_date = k.shift_date AND m.department = k.department
  LEFT JOIN lab l ON l.shift_date = k.shift_date AND l.department = k.department)
SELECT shift_date, department, produced_kg, workers, cost,
       CASE WHEN produced_kg > 0 THEN CAST(CAST((2 * CAST(cost * 10000 AS HUGEINT) + CAST(produced_kg * 100 AS HUGEINT))
                                               // (2 * CAST(produced_kg * 100 AS HUGEINT)) AS DECIMAL(20,0))
                                          * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS cost_per_kg
FROM s"""

DEPARTMENT_MONTH_COSTS_SQL = f"""WITH {SHIFT_COST_SQL_CTE}
SELECT date_trunc('month', shift_date)::DATE AS month, department,
       CASE GROUPING(date_trunc('month', shift_date)::DATE, department) WHEN 0 THEN 'department'
            WHEN 1 THEN 'month' ELSE 'all' END AS level,
       COUNT(*) AS shifts, COUNT(cost) AS costed_shifts, CAST(SUM(cost) AS DECIMAL(28,2)) AS total_cost
FROM shift_cost GROUP BY ROLLUP (date_trunc('month', shift_date)::DATE, department)"""

INGREDIENT_COST_BREAKDOWN_SQL = """
WITH kept AS (SELECT b.recipe, b.ingredient, b.amount::DOUBLE AS amount, i.price_per_unit::DOUBLE AS price
              FROM ingredients_in_recipes b JOIN ingredients i ON i.name = b.ingredient
              WHERE b.amount > 0 AND i.price_per_unit > 0),
whole AS (SELECT recipe, SUM(amount) AS whole FROM kept GROUP BY recipe),
spread AS (SELECT k.ingredient, p.amount::DOUBLE * k.amount / w.whole AS kg, k.price
           FROM production p JOIN kept k ON k.recipe = p.recipe JOIN whole w ON w.recipe = p.recipe WHERE p.amount > 0)
SELECT ingredient, SUM(kg) AS kilograms, SUM(kg * price) AS cost, SUM(kg * price) / SUM(SUM(kg * price)) OVER () AS cost_share
FROM spread GROUP BY ingredient"""
