"""Change feeds: cost deltas, balance refresh, price updates and their audit.

The feeds (production_changes, assignment_changes, price_updates) carry a
``seq`` giving the change order; redelivered copies repeat a seq exactly, so
every job first keeps one row per seq. Images are the row before and after
the change; their day is the date part of the image's shift_date.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import day, exact_unit_cost, money_text
from larder.operators.costing import WAGE, unit_costs
from larder.operators.joins import broadcast_if_small
from larder.operators.ordering import previous_in_key

Db = Mapping[str, DataFrame]

ZERO = Decimal("0.00")

# Reasons recorded with rejected changes.
AFTER_AMOUNT_MISSING = "after amount is missing"
AFTER_AMOUNT_NOT_POSITIVE = "after amount is not positive"
RECIPE_WITHOUT_UNIT_COST = "recipe has no unit cost"
PRICE_MISSING = "price is missing"
PRICE_NOT_POSITIVE = "price is not positive"
UNKNOWN_INGREDIENT = "no ingredient has this name"


def once_per_seq(feed: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies are exact, so any one of them will do."""
    return feed.dropDuplicates(["seq"])


def after_amount_reason(after: str = "after") -> Column:
    return (F.when(F.col(after).isNotNull() & F.col(f"{after}.amount").isNull(), F.lit(AFTER_AMOUNT_MISSING))
            .when(F.col(after).isNotNull() & (F.col(f"{after}.amount") <= 0), F.lit(AFTER_AMOUNT_NOT_POSITIVE)))


def _signed_lines(changes: DataFrame, value_before: Column | None, value_after: Column | None) -> DataFrame:
    """Explode each change into its after image (+) and before image (-) lines."""
    lines = F.array(
        F.when(F.col("after").isNotNull(), F.struct(
            day("after.shift_date").alias("shift_date"), F.col("after.department").alias("department"),
            value_after.alias("delta"))),
        F.when(F.col("before").isNotNull(), F.struct(
            day("before.shift_date").alias("shift_date"), F.col("before.department").alias("department"),
            (-value_before).alias("delta"))))
    return changes.select(F.explode(F.array_compact(lines)).alias("l")).select("l.*")


def classify_production_changes(changes: DataFrame, costs: DataFrame) -> DataFrame:
    """Each change once, with the unit costs of its images and ``reason`` (NULL when accepted).

    The unit-cost table has one row per recipe and is joined twice by recipe
    (before and after image); the changes are never shuffled by seq beyond the
    de-duplication.
    """
    costs = broadcast_if_small(costs)
    c_before = costs.select(F.col("recipe").alias("_rb"), F.col("cost_per_kilo").alias("_ub"))
    c_after = costs.select(F.col("recipe").alias("_ra"), F.col("cost_per_kilo").alias("_ua"))
    joined = (once_per_seq(changes)
              .join(c_before, F.col("before.recipe") == F.col("_rb"), "left")
              .join(c_after, F.col("after.recipe") == F.col("_ra"), "left"))
    no_cost = ((F.col("before").isNotNull() & F.col("_ub").isNull())
               | (F.col("after").isNotNull() & F.col("_ua").isNull()))
    reason = F.coalesce(after_amount_reason(), F.when(no_cost, F.lit(RECIPE_WITHOUT_UNIT_COST)))
    return joined.withColumn("reason", reason).drop("_rb", "_ra")


def _deltas(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("shift_date", "department")
            .agg(F.coalesce(F.sum("delta"), F.lit(ZERO)).cast("decimal(18,2)").alias("cost_delta")))


def production_delta_lines(classified: DataFrame) -> DataFrame:
    accepted = classified.where(F.col("reason").isNull())
    return _signed_lines(accepted,
                         F.round(F.col("_ub") * F.col("before.amount"), 2),
                         F.round(F.col("_ua") * F.col("after.amount"), 2))


def production_cost_deltas(db: Db) -> tuple[DataFrame, DataFrame]:
    """(deltas, rejected): signed material-cost change per (day, department) at current unit costs,
    and the rejected changes with their reason. The feed is taken at face value."""
    costs = unit_costs(db["ingredients_in_recipes"], db["ingredients"])
    classified = classify_production_changes(db["production_changes"], costs)
    rejected = classified.where(F.col("reason").isNotNull()).select("seq", "op", "before", "after",
                                                                    "changed_at", "reason")
    return _deltas(production_delta_lines(classified)), rejected


def labour_delta_lines(changes: DataFrame, wage: Decimal = WAGE) -> DataFrame:
    w = F.lit(wage).cast("decimal(18,2)")
    return _signed_lines(once_per_seq(changes), w, w)


def labour_cost_deltas(db: Db, wage: Decimal = WAGE) -> DataFrame:
    """Signed labour-cost change per (day, department): +wage per after image, -wage per before image."""
    return _deltas(labour_delta_lines(db["assignment_changes"], wage))


def refresh_shift_costs(db: Db, wage: Decimal = WAGE) -> dict[str, DataFrame]:
    """New shift balances: recorded cost (0 when NULL) plus both feeds' deltas.

    Returns ``shifts`` (one row per shifts row: shift_date, department, cost),
    ``unmatched`` (deltas whose day and department have no shifts row),
    ``too_large`` (new balances above 999999.99, kept exactly but flagged)
    and ``rejected`` (rejected production changes).
    """
    prod, rejected = production_cost_deltas(db)
    labour = labour_cost_deltas(db, wage)
    deltas = (prod.unionByName(labour).groupBy("shift_date", "department")
              .agg(F.sum("cost_delta").alias("_delta")))
    shifts = db["shifts"].select(day("date_of_shift").alias("shift_date"), "department", "cost")
    joined = shifts.join(deltas, ["shift_date", "department"], "left")
    new_cost = F.when(F.col("_delta").isNotNull(), F.coalesce("cost", F.lit(ZERO)) + F.col("_delta")) \
        .otherwise(F.col("cost"))
    refreshed = joined.select("shift_date", "department", new_cost.cast("decimal(18,2)").alias("cost"))
    keys = shifts.select("shift_date", "department").distinct()
    unmatched = deltas.join(keys, ["shift_date", "department"], "left_anti").withColumnRenamed(
        "_delta", "cost_delta")
    too_large = refreshed.where(F.abs(F.col("cost")) > Decimal("999999.99"))
    return {"shifts": refreshed, "unmatched": unmatched, "too_large": too_large, "rejected": rejected}


# ---------------------------------------------------------------- prices

def classify_price_updates(updates: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Each update once with ``reason`` (NULL when accepted) and ``_given``, the ingredient's price."""
    names = ingredients.select(F.col("name").alias("_name"), F.col("price_per_unit").alias("_given"),
                               F.lit(True).alias("_known"))
    joined = once_per_seq(updates).join(names, F.col("name") == F.col("_name"), "left")
    reason = (F.when(F.col("price_per_unit").isNull(), F.lit(PRICE_MISSING))
              .when(F.col("price_per_unit") <= 0, F.lit(PRICE_NOT_POSITIVE))
              .when(F.col("_known").isNull(), F.lit(UNKNOWN_INGREDIENT)))
    return joined.withColumn("reason", reason).drop("_name", "_known")


def accepted_price_updates(db: Db) -> DataFrame:
    return (classify_price_updates(db["price_updates"], db["ingredients"])
            .where(F.col("reason").isNull()).drop("reason"))


def apply_price_updates(db: Db) -> tuple[DataFrame, DataFrame]:
    """(ingredients, rejected): each ingredient at the price of its accepted update with the greatest
    seq, or its given price. ``max_by`` aggregates map-side, so a popular ingredient costs one row
    per partition in the shuffle."""
    classified = classify_price_updates(db["price_updates"], db["ingredients"])
    latest = (classified.where(F.col("reason").isNull()).groupBy("name")
              .agg(F.max_by("price_per_unit", "seq").alias("_latest")))
    updated = (db["ingredients"].join(latest, "name", "left")
               .select("name", F.coalesce("_latest", "price_per_unit").cast("decimal(6,2)").alias("price_per_unit")))
    rejected = classified.where(F.col("reason").isNotNull()).select("seq", "name", "price_per_unit",
                                                                    "changed_at", "reason")
    return updated, rejected


def with_price_message(rows: DataFrame) -> DataFrame:
    """seq, name, old_price, new_price with the ``message`` that tells the change."""
    message = F.concat(F.lit("Price of "), F.col("name"), F.lit(" has changed from "),
                       F.coalesce(money_text("old_price"), F.lit("")), F.lit(" to "), money_text("new_price"))
    return rows.select("seq", "name", F.col("old_price").cast("decimal(6,2)").alias("old_price"),
                       F.col("new_price").cast("decimal(6,2)").alias("new_price"), message.alias("message"))


def price_audit_rows(accepted: DataFrame) -> DataFrame:
    """seq, name, old_price, new_price, message from accepted updates carrying ``_given``.

    The previous price of an ingredient is looked up within ranges of seq (see
    ``previous_in_key``), so a much-updated ingredient does not land in one task.
    """
    linked = previous_in_key(accepted, "name", "seq", "price_per_unit")
    old = F.when(F.col("_first_of_key"), F.col("_given")).otherwise(F.col("_previous"))
    rows = linked.select("seq", "name", old.alias("old_price"), F.col("price_per_unit").alias("new_price"))
    return with_price_message(rows)


def price_change_audit(db: Db) -> DataFrame:
    """One message per accepted price update with the ingredient's old and new price."""
    return price_audit_rows(accepted_price_updates(db))


def recipe_cost_changes(db: Db) -> DataFrame:
    """Recipes whose unit cost the price feed changes: recipe, old_cost, new_cost (NULL = no unit cost)."""
    bridge = db["ingredients_in_recipes"]
    new_prices, _ = apply_price_updates(db)
    old = unit_costs(bridge, db["ingredients"]).withColumnRenamed("cost_per_kilo", "old_cost")
    new = unit_costs(bridge, new_prices).withColumnRenamed("cost_per_kilo", "new_cost")
    recipes = bridge.select("recipe").distinct()
    return (recipes.join(old, "recipe", "left").join(new, "recipe", "left")
            .where(~F.col("old_cost").eqNullSafe(F.col("new_cost")))
            .select("recipe", "old_cost", "new_cost"))


# ---------------------------------------------------------------- as-of pricing

def price_intervals(accepted: DataFrame, ranges: int | None = None) -> DataFrame:
    """Validity intervals of accepted prices per ingredient: name, valid_from, valid_to (NULL = open),
    price. From each distinct changed_at on, the price in force is that of the update with the
    greatest seq among those made at or before it.

    The running maximum and the next change time are computed inside ranges of days and carried
    across ranges through a per-range summary, so one much-updated ingredient is spread over its
    ranges instead of one task.
    """
    n = ranges or 4 * int(accepted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stamps = accepted.groupBy("name", "changed_at").agg(F.max("seq").alias("_top"))
    days = stamps.agg(F.min(F.to_date("changed_at")).alias("_lo"), F.max(F.to_date("changed_at")).alias("_hi"))
    lo = days.select("_lo").scalar()
    width = days.select(F.greatest(F.lit(1), F.ceil((F.datediff("_hi", "_lo") + 1) / n))).scalar()
    stamps = stamps.withColumn("_range", F.floor(F.datediff(F.to_date("changed_at"), lo) / width))
    inside = Window.partitionBy("name", "_range").orderBy("changed_at")
    stamps = (stamps.withColumn("_run", F.max("_top").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_next", F.lead("changed_at").over(inside)))
    across = Window.partitionBy("name").orderBy("_range")
    summary = (stamps.groupBy("name", "_range")
               .agg(F.max("_top").alias("_range_top"), F.min("changed_at").alias("_range_first"))
               .select("name", "_range",
                       F.max("_range_top").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
                       F.lead("_range_first").over(across).alias("_following")))
    linked = stamps.join(summary, ["name", "_range"]).select(
        "name", "changed_at", F.greatest("_run", F.coalesce("_carry", "_run")).alias("_in_force"),
        F.coalesce("_next", "_following").alias("valid_to"))
    prices = accepted.select(F.col("seq").alias("_in_force"), "price_per_unit")
    return (linked.join(prices, "_in_force")
            .select("name", F.col("changed_at").alias("valid_from"), "valid_to",
                    F.col("price_per_unit").alias("price")))


def ingredient_price_history(db: Db) -> DataFrame:
    """name, version, price_per_unit, valid_from, valid_to: the longest periods with one price.

    The first period starts with the given price and has no ``valid_from``; the last has no
    ``valid_to``. Versions and period ends are found within days and carried across them
    through a summary with one row per ingredient and day.
    """
    given = db["ingredients"].groupBy("name").agg(F.min("price_per_unit").alias("price_per_unit"))
    accepted = classify_price_updates(db["price_updates"], given).where(F.col("reason").isNull())
    points = (price_intervals(accepted).join(given, "name")
              .select("name", "valid_from", "price", F.col("price_per_unit").alias("_start"),
                      F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', valid_from)").alias("_at")))
    linked = previous_in_key(points, "name", "_at", "price")
    before = F.when(F.col("_first_of_key"), F.col("_start")).otherwise(F.col("_previous"))
    starts = (linked.where(~F.col("price").eqNullSafe(before)).select("name", "valid_from", "price")
              .unionByName(given.select("name", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                                        F.col("price_per_unit").alias("price")))
              .withColumn("_day", F.to_date("valid_from")))
    inside = Window.partitionBy("name", "_day").orderBy("valid_from")
    across = Window.partitionBy("_name").orderBy(F.col("_on").asc_nulls_first())
    days = (starts.groupBy(F.col("name").alias("_name"), F.col("_day").alias("_on"))
            .agg(F.count(F.lit(1)).alias("_periods"), F.min("valid_from").alias("_first"))
            .select("_name", "_on", F.lead("_first").over(across).alias("_following"),
                    F.sum("_periods").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier")))
    numbered = starts.select("*", F.row_number().over(inside).alias("_nth"), F.lead("valid_from").over(inside).alias("_next"))
    return (numbered.join(days, F.col("name").eqNullSafe(F.col("_name")) & F.col("_day").eqNullSafe(F.col("_on")))
            .select("name", (F.col("_nth") + F.coalesce("_earlier", F.lit(0))).cast("long").alias("version"),
                    F.col("price").cast("decimal(6,2)").alias("price_per_unit"), "valid_from",
                    F.coalesce("_next", "_following").alias("valid_to")))


def prices_as_of(queries: DataFrame, intervals: DataFrame, last_day: Column) -> DataFrame:
    """Adds ``price``: the price of ``ingredient`` at instant ``at`` for each query row.

    An as-of lookup without a per-ingredient window over the queries: each
    price interval is expanded into the days it covers (up to ``last_day``)
    and joined on (ingredient, day), then the instant is checked against the
    interval. A popular ingredient's queries are thus spread over its days.
    Queries before the first accepted update take their ``given_price``.
    """
    days = intervals.select(
        "name", "valid_from", "valid_to", "price",
        F.explode(F.sequence(F.to_date("valid_from"),
                             F.coalesce(F.to_date("valid_to"), last_day))).alias("_day"))
    cond = ((F.col("ingredient") == F.col("name")) & (F.to_date("at") == F.col("_day"))
            & (F.col("valid_from") <= F.col("at"))
            & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    return (queries.join(days, cond, "left").withColumn("price", F.coalesce("price", "given_price"))
            .drop("name", "valid_from", "valid_to", "_day", "given_price"))


def production_changes_as_of(db: Db) -> DataFrame:
    """Each production change once, with its images' unit costs when it was made (``_ub``, ``_ua``) and ``reason``.

    A change has as many lookups as its recipes have ingredients, so a recipe that both images name is priced
    once, and the lookups carry nothing but what the unit cost needs.
    """
    changes = once_per_seq(db["production_changes"])
    recipes = F.array_distinct(F.array_compact(F.array("after.recipe", "before.recipe")))
    named = changes.select("seq", F.col("changed_at").alias("at"), F.posexplode(recipes).alias("_nth", "recipe"))
    given = db["ingredients"].select(F.col("name").alias("ingredient"), F.col("price_per_unit").alias("given_price"))
    bridge = (db["ingredients_in_recipes"].where(F.col("amount") > 0)
              .select("recipe", "ingredient", F.col("amount").alias("_per_kg")).join(given, "ingredient"))
    queries = named.join(bridge, "recipe").drop("recipe")
    last_day = changes.agg(F.max(F.to_date("changed_at")).alias("_last")).select("_last").scalar()
    priced = (prices_as_of(queries, price_intervals(accepted_price_updates(db)), last_day).where(F.col("price") > 0)
              .select("seq", "_nth", "_per_kg", "price").repartition("seq"))

    def summed(nth: int) -> list[Column]:
        own = F.col("_nth") == nth
        return [F.sum(F.when(own, F.col("_per_kg") * F.col("price"))).alias(f"_weighted{nth}"),
                F.sum(F.when(own, F.col("_per_kg"))).alias(f"_amount{nth}")]

    costs = priced.groupBy("seq").agg(*summed(0), *summed(1)).select(
        "seq", *[exact_unit_cost(f"_weighted{n}", f"_amount{n}").alias(f"_u{n}") for n in (0, 1)])
    before, after = F.col("before.recipe"), F.col("after.recipe")
    joined = (changes.join(costs, "seq", "left")
              .withColumn("_ua", F.when(after.isNotNull(), F.col("_u0")))
              .withColumn("_ub", F.when(after.isNull() | (before == after), F.when(before.isNotNull(), F.col("_u0")))
                          .when(before.isNotNull(), F.col("_u1"))).drop("_u0", "_u1"))
    no_cost = ((F.col("before").isNotNull() & F.col("_ub").isNull())
               | (F.col("after").isNotNull() & F.col("_ua").isNull()))
    return joined.withColumn("reason", F.coalesce(after_amount_reason(), F.when(no_cost, F.lit(RECIPE_WITHOUT_UNIT_COST))))


def shift_cost_as_of(db: Db) -> tuple[DataFrame, DataFrame]:
    """(deltas, rejected): production cost deltas priced at the prices in force when each change was made."""
    classified = production_changes_as_of(db)
    rejected = classified.where(F.col("reason").isNotNull()).select("seq", "op", "before", "after",
                                                                    "changed_at", "reason")
    return _deltas(production_delta_lines(classified)), rejected


# The same results stated as SQL (DuckDB dialect) for the change-feed queries, over views named
# as the tables; the unit-cost CTE is the costing one.
def _unit_cost_cte(prices: str, kept: str = "kept", unit: str = "unit") -> str:
    return f"""
{kept} AS (
  SELECT b.recipe, b.amount, i.price_per_unit AS price
  FROM ingredients_in_recipes b JOIN {prices} i ON b.ingredient = i.name
  WHERE b.amount > 0 AND i.price_per_unit > 0),
{unit} AS (
  SELECT recipe, CAST(CAST((2 * n + d) // (2 * d) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2)) AS u
  FROM (SELECT recipe, CAST(SUM(amount * price) * 10000 AS HUGEINT) AS n,
               CAST(SUM(amount) * 100 AS HUGEINT) AS d
        FROM {kept} GROUP BY recipe))"""


PRODUCTION_DELTAS_SQL_CTE = f"""{_unit_cost_cte("ingredients")},
ch AS (SELECT DISTINCT * FROM production_changes),
cl AS (SELECT ch.*, ub.u AS ub, ua.u AS ua FROM ch
       LEFT JOIN unit ub ON ub.recipe = ch.before.recipe
       LEFT JOIN unit ua ON ua.recipe = ch.after.recipe),
acc AS (SELECT * FROM cl
        WHERE NOT (after IS NOT NULL AND (after.amount IS NULL OR after.amount <= 0))
          AND NOT (before IS NOT NULL AND ub IS NULL) AND NOT (after IS NOT NULL AND ua IS NULL)),
plines AS (
  SELECT CAST(after.shift_date AS DATE) AS shift_date, after.department AS department,
         ROUND(ua * after.amount, 2) AS delta FROM acc WHERE after IS NOT NULL
  UNION ALL
  SELECT CAST(before.shift_date AS DATE), before.department, -ROUND(ub * before.amount, 2)
  FROM acc WHERE before IS NOT NULL),
pdeltas AS (SELECT shift_date, department, CAST(COALESCE(SUM(delta), 0) AS DECIMAL(18,2)) AS cost_delta
            FROM plines GROUP BY 1, 2)"""

PRODUCTION_COST_DELTAS_SQL = f"WITH {PRODUCTION_DELTAS_SQL_CTE}\nSELECT * FROM pdeltas"

LABOUR_DELTAS_SQL_CTE = """
ach AS (SELECT DISTINCT * FROM assignment_changes),
llines AS (
  SELECT CAST(after.shift_date AS DATE) AS shift_date, after.department AS department, 10.00 AS delta
  FROM ach WHERE after IS NOT NULL
  UNION ALL
  SELECT CAST(before.shift_date AS DATE), before.department, -10.00 FROM ach WHERE before IS NOT NULL),
ldeltas AS (SELECT shift_date, department, CAST(SUM(delta) AS DECIMAL(18,2)) AS cost_delta
            FROM llines GROUP BY 1, 2)"""

LABOUR_COST_DELTAS_SQL = f"WITH {LABOUR_DELTAS_SQL_CTE}\nSELECT * FROM ldeltas"

REFRESH_SHIFT_COSTS_SQL = f"""WITH {PRODUCTION_DELTAS_SQL_CTE}, {LABOUR_DELTAS_SQL_CTE},
deltas AS (SELECT shift_date, department, SUM(cost_delta) AS delta
           FROM (SELECT * FROM pdeltas UNION ALL SELECT * FROM ldeltas) GROUP BY 1, 2)
SELECT CAST(s.date_of_shift AS DATE) AS shift_date, s.department,
       CAST(CASE WHEN d.delta IS NULL THEN s.cost ELSE COALESCE(s.cost, 0) + d.delta END AS DECIMAL(18,2)) AS cost
FROM shifts s LEFT JOIN deltas d ON d.shift_date = CAST(s.date_of_shift AS DATE) AND d.department = s.department"""

ACCEPTED_PRICES_SQL_CTE = """
pu AS (SELECT DISTINCT * FROM price_updates),
acc_prices AS (SELECT pu.seq, pu.name, pu.price_per_unit, pu.changed_at, i.price_per_unit AS given
               FROM pu JOIN ingredients i ON pu.name = i.name WHERE pu.price_per_unit > 0)"""

APPLY_PRICE_UPDATES_SQL = f"""WITH {ACCEPTED_PRICES_SQL_CTE},
latest AS (SELECT name, arg_max(price_per_unit, seq) AS p FROM acc_prices GROUP BY name)
SELECT i.name, CAST(COALESCE(l.p, i.price_per_unit) AS DECIMAL(6,2)) AS price_per_unit
FROM ingredients i LEFT JOIN latest l ON l.name = i.name"""

PRICE_CHANGE_AUDIT_SQL = f"""WITH {ACCEPTED_PRICES_SQL_CTE},
audit AS (
  SELECT seq, name,
         CASE WHEN ROW_NUMBER() OVER w = 1 THEN given ELSE LAG(price_per_unit) OVER w END AS old_price,
         price_per_unit AS new_price
  FROM acc_prices WINDOW w AS (PARTITION BY name ORDER BY seq))
SELECT seq, name, old_price, new_price,
       'Price of ' || name || ' has changed from ' || COALESCE(CAST(old_price AS VARCHAR), '') || ' to '
       || CAST(new_price AS VARCHAR) AS message
FROM audit"""

RECIPE_COSTS_SQL_CTE = f"""{ACCEPTED_PRICES_SQL_CTE},
latest AS (SELECT name, arg_max(price_per_unit, seq) AS p FROM acc_prices GROUP BY name),
new_prices AS (SELECT i.name, COALESCE(l.p, i.price_per_unit) AS price_per_unit
               FROM ingredients i LEFT JOIN latest l ON l.name = i.name),
{_unit_cost_cte("ingredients", "kept_old", "unit_old")},
{_unit_cost_cte("new_prices", "kept_new", "unit_new")}"""

RECIPE_COST_CHANGES_SQL = f"""WITH {RECIPE_COSTS_SQL_CTE}
SELECT r.recipe, o.u AS old_cost, n.u AS new_cost
FROM (SELECT DISTINCT recipe FROM ingredients_in_recipes) r
LEFT JOIN unit_old o ON o.recipe = r.recipe LEFT JOIN unit_new n ON n.recipe = r.recipe
WHERE o.u IS DISTINCT FROM n.u"""

AS_OF_CHANGES_SQL_CTE = f"""{ACCEPTED_PRICES_SQL_CTE},
ch AS (SELECT DISTINCT * FROM production_changes),
img AS (SELECT seq, changed_at AS at, 1 AS sign, after.recipe AS recipe FROM ch WHERE after IS NOT NULL
        UNION ALL
        SELECT seq, changed_at, -1, before.recipe FROM ch WHERE before IS NOT NULL),
q AS (SELECT ROW_NUMBER() OVER () AS qid, img.seq, img.sign, img.at, b.ingredient, b.amount
      FROM img JOIN ingredients_in_recipes b ON b.recipe = img.recipe WHERE b.amount > 0),
pq AS (SELECT q.qid, q.seq, q.sign, q.amount, COALESCE(arg_max(a.price_per_unit, a.seq), MIN(i.price_per_unit)) AS price
       FROM q LEFT JOIN acc_prices a ON a.name = q.ingredient AND a.changed_at <= q.at
       LEFT JOIN ingredients i ON i.name = q.ingredient
       GROUP BY q.qid, q.seq, q.sign, q.amount),
ucost AS (SELECT seq, sign,
                 CAST(CAST((2 * n + d) // (2 * d) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2)) AS u
          FROM (SELECT seq, sign, CAST(SUM(amount * price) * 10000 AS HUGEINT) AS n,
                       CAST(SUM(amount) * 100 AS HUGEINT) AS d
                FROM pq WHERE price > 0 GROUP BY seq, sign)),
cl AS (SELECT ch.*, ub.u AS ub, ua.u AS ua FROM ch
       LEFT JOIN ucost ub ON ub.seq = ch.seq AND ub.sign = -1
       LEFT JOIN ucost ua ON ua.seq = ch.seq AND ua.sign = 1),
acc AS (SELECT * FROM cl
        WHERE NOT (after IS NOT NULL AND (after.amount IS NULL OR after.amount <= 0))
          AND NOT (before IS NOT NULL AND ub IS NULL) AND NOT (after IS NOT NULL AND ua IS NULL))"""

SHIFT_COST_AS_OF_SQL = f"""WITH {AS_OF_CHANGES_SQL_CTE},
plines AS (
  SELECT CAST(after.shift_date AS DATE) AS shift_date, after.department AS department,
         ROUND(ua * after.amount, 2) AS delta FROM acc WHERE after IS NOT NULL
  UNION ALL
  SELECT CAST(before.shift_date AS DATE), before.department, -ROUND(ub * before.amount, 2)
  FROM acc WHERE before IS NOT NULL)
SELECT shift_date, department, CAST(COALESCE(SUM(delta), 0) AS DECIMAL(18,2)) AS cost_delta
FROM plines GROUP BY 1, 2"""

INGREDIENT_PRICE_HISTORY_SQL = """
WITH given AS (SELECT name, MIN(price_per_unit) AS price FROM ingredients GROUP BY name),
ups AS (SELECT DISTINCT u.* FROM price_updates u JOIN given g ON g.name = u.name WHERE u.price_per_unit > 0),
stamps AS (SELECT name, changed_at, MAX(MAX(seq)) OVER (PARTITION BY name ORDER BY changed_at) AS seq
           FROM ups GROUP BY name, changed_at),
points AS (SELECT name, CAST(NULL AS TIMESTAMP) AS valid_from, price FROM given
           UNION ALL SELECT s.name, s.changed_at, u.price_per_unit FROM stamps s JOIN ups u ON u.seq = s.seq),
marked AS (SELECT *, valid_from IS NULL OR price IS DISTINCT FROM
                  LAG(price) OVER (PARTITION BY name ORDER BY valid_from NULLS FIRST) AS starts FROM points)
SELECT name, ROW_NUMBER() OVER w AS version, price AS price_per_unit, valid_from, LEAD(valid_from) OVER w AS valid_to
FROM marked WHERE starts WINDOW w AS (PARTITION BY name ORDER BY valid_from NULLS FIRST)"""
