"""Integrity rules of the plant schema, re-aimed as set-based checks.

Instead of failing on the first bad row, every check returns all offending
rows (or counts) with the rule's name, so a load can be quarantined or
rejected whole. The rules are driven by the metadata in ``larder.schema``.
Keys and foreign keys compare dates as days and text exactly (case, edge
spaces and Unicode form matter).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import date_text, day, ts_text
from larder.operators.costing import unit_costs
from larder.operators.dealing import dealt
from larder.operators.joins import broadcast_if_small
from larder.schema import (AMOUNT_MESSAGE, DATE_COLUMNS, FOREIGN_KEYS, KEYS, NO_UNIT_COST_MESSAGE,
                           NOT_NULL, PRICE_MESSAGE, SNAPSHOT_TABLES, TEXT_LIMITS, ForeignKey)
from larder.sources.tables import stored

Db = Mapping[str, DataFrame]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_column(table: str, col: str) -> Column:
    """A key column as it is compared: dates as days, everything else as given."""
    return day(col) if DATE_COLUMNS.get(table) == col else F.col(col)


def key_text(table: str, cols: list[str]) -> Column:
    """Key values joined with '|', dates as yyyy-MM-dd."""
    parts = [date_text(c) if DATE_COLUMNS.get(table) == c else F.col(c).cast("string") for c in cols]
    return F.concat_ws("|", *parts)


def row_text(df: DataFrame) -> Column:
    """A whole row as text: columns in table order joined with '|', timestamps
    yyyy-MM-dd HH:mm:ss, decimals with two places, NULL as empty text."""
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = ts_text(c)
        elif isinstance(field.dataType, T.DateType):
            c = date_text(c)
        elif isinstance(field.dataType, T.DecimalType):
            c = c.cast("decimal(38,2)").cast("string")
        else:
            c = c.cast("string")
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat_ws("|", *parts)


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, null_rows for each given column (one pass over the table)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in cols
    ])).alias("r")).select("r.*")


def null_violations(db: Db) -> DataFrame:
    """table_name, column_name, null_rows for every NOT NULL column of the eight tables."""
    return _union_all([check_not_null(db[t], NOT_NULL[t]).select(F.lit(t).alias("table_name"), "*")
                       for t in SNAPSHOT_TABLES])


def check_unique(df: DataFrame, table: str, key: list[str] | None = None) -> DataFrame:
    """key_text, rows for key values held by two or more rows (copies included)."""
    key = key or KEYS[table]
    return (df.groupBy(*[key_column(table, c).alias(c) for c in key])
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select(key_text(table, key).alias("key_text"), "rows"))


def duplicate_keys(db: Db) -> DataFrame:
    """table_name, key_text, rows for the five primary and three unique keys."""
    return _union_all([check_unique(db[t], t).select(F.lit(t).alias("table_name"), "key_text", "rows")
                       for t in SNAPSHOT_TABLES])


def double_booked_workers(db: Db) -> DataFrame:
    """employee, shift_date (a day), assignments, departments for people on 2+ rows of one day."""
    rows = db["workers_on_shifts"].select("employee", day("shift_date").alias("shift_date"), "department")
    return (dealt(rows, "employee", "shift_date").groupBy("employee", "shift_date")
            .agg(F.count(F.lit(1)).alias("assignments"), F.count_distinct("department").alias("departments"))
            .where(F.col("assignments") >= 2))


def _fk_keys(df: DataFrame, table: str, cols: tuple[str, ...], names: list[str]) -> DataFrame:
    return df.select(*[key_column(table, c).alias(n) for c, n in zip(cols, names)])


def orphans(db: Db, fk: ForeignKey) -> DataFrame:
    """Child key values (non-NULL) without a parent, with the child rows holding each.

    Children are grouped by key before the join, so one row per key value crosses the shuffle
    however many rows share it.
    """
    names = [f"_k{i}" for i in range(len(fk.columns))]
    child = _fk_keys(db[fk.child], fk.child, fk.columns, names)
    child = child.where(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]))
    per_key = child.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
    parent = _fk_keys(db[fk.parent], fk.parent, fk.parent_columns, names).distinct().withColumn("_found", F.lit(True))
    return per_key.join(parent, names, "left").where(F.col("_found").isNull()).drop("_found")


def check_foreign_key(db: Db, fk: ForeignKey) -> DataFrame:
    """foreign_key, orphan_rows, missing_keys for one foreign key."""
    return orphans(db, fk).agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                               F.count(F.lit(1)).alias("missing_keys")).select(
        F.lit(fk.name).alias("foreign_key"), "orphan_rows", "missing_keys")


def orphan_rows(db: Db) -> DataFrame:
    return _union_all([check_foreign_key(db, fk) for fk in FOREIGN_KEYS])


def check_domain(db: Db) -> DataFrame:
    """table_name, column_name, max_length, violations: text longer than declared (in characters)."""
    frames = []
    for table in dict.fromkeys(t for t, _, _ in TEXT_LIMITS):
        cols = [(c, n) for t, c, n in TEXT_LIMITS if t == table]
        counts = db[table].agg(*[F.count_if(F.char_length(c) > n).alias(c) for c, n in cols])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(n).cast("int").alias("max_length"), F.col(c).cast("long").alias("violations"))
            for c, n in cols])).alias("r")).select("r.*"))
    return _union_all(frames)


def domain_violations(db: Db) -> DataFrame:
    return check_domain(db)


def invalid_prices(db: Db) -> DataFrame:
    """Ingredients whose price is <= 0 (NULL passes), with the price rule's message."""
    return (db["ingredients"].where(F.col("price_per_unit") <= 0)
            .select("name", "price_per_unit", F.lit(PRICE_MESSAGE).alias("message")))


def invalid_recipe_amounts(db: Db) -> DataFrame:
    """Recipe rows whose amount is <= 0 (NULL passes), copies one row each."""
    return (db["ingredients_in_recipes"].where(F.col("amount") <= 0)
            .select("recipe", "ingredient", "amount", F.lit(AMOUNT_MESSAGE).alias("message")))


def with_unit_cost_flag(production: DataFrame, db: Db) -> DataFrame:
    """Adds ``_costed``: whether the batch's recipe has a unit cost."""
    costed = broadcast_if_small(unit_costs(db["ingredients_in_recipes"], db["ingredients"]).select(
        F.col("recipe").alias("_costed_recipe"), F.lit(True).alias("_costed")))
    return (production.join(costed, F.col("recipe") == F.col("_costed_recipe"), "left")
            .withColumn("_costed", F.coalesce("_costed", F.lit(False))).drop("_costed_recipe"))


def invalid_production_rows(db: Db) -> DataFrame:
    """Batches the costing rule rejects: amount <= 0, else a recipe without unit cost."""
    flagged = with_unit_cost_flag(db["production"], db)
    message = (F.when(F.col("amount") <= 0, F.lit(AMOUNT_MESSAGE))
               .when(~F.col("_costed"), F.lit(NO_UNIT_COST_MESSAGE)))
    return (flagged.withColumn("message", message).where(F.col("message").isNotNull())
            .select("shift_date", "department", "recipe", "amount", "message"))


def with_key_rows(rows: DataFrame, key: list[Column], weight: str | None = None,
                  name: str = "_key_rows") -> DataFrame:
    """Adds ``name``: how many rows (or the sum of ``weight``) share each row's key.

    The counts are aggregated map-side and only those of repeated keys are joined
    back, so a key holding a large share of the rows is collapsed before the
    shuffle and its join is split by adaptive execution, where a window would put
    every row of that key in one task. Weights must be whole numbers from 1 up.
    """
    names = [f"_key{i}" for i in range(len(key))]
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    repeated = (rows.groupBy(*[k.alias(n) for k, n in zip(key, names)]).agg(amount.alias("_repeats"))
                .where(F.col("_repeats") > 1))
    cond = reduce(lambda a, b: a & b, [k.eqNullSafe(F.col(n)) for k, n in zip(key, names)])
    return rows.join(repeated, cond, "left").select(
        *rows.columns, F.coalesce("_repeats", F.lit(1).cast("long")).alias(name))


def normalize_shift_dates(db: Db) -> DataFrame:
    """Shifts with the date truncated to the day and the number of rows sharing the truncated key."""
    shifts = db["shifts"].select(day("date_of_shift").alias("date_of_shift"), "department", "cost")
    return with_key_rows(shifts, [F.col("date_of_shift"), F.col("department")], name="rows_for_key")


# Rules of the integrity report, per table, as row-level conditions.
def _row_rules(table: str) -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    not_null = {"employees": ["name", "surname"], "ingredients": ["price_per_unit"],
                "production": ["amount"]}.get(table, [])
    if not_null:
        rules.append(("not_null", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in not_null])))
    limits = [(c, n) for t, c, n in TEXT_LIMITS if t == table]
    if limits:
        rules.append(("too_long", reduce(lambda a, b: a | b, [F.char_length(c) > n for c, n in limits])))
    positive = {"ingredients": "price_per_unit", "ingredients_in_recipes": "amount",
                "production": "amount"}.get(table)
    if positive:
        rules.append(("not_positive", F.col(positive) <= 0))
    return rules


def rows_by_key(df: DataFrame, table: str) -> DataFrame:
    """Each distinct row once with ``_copies``, the number of times it occurs, and ``_key_rows`` and
    ``_key_copies``, the distinct and all rows that hold its key. Dates with a time get their day as ``_day``.

    Rows are shuffled once, by the first two key columns: copies, keys and the batches of a shift then
    meet in the same task.
    """
    date = DATE_COLUMNS.get(table)
    timed = date is not None and not isinstance(df.schema[date].dataType, T.DateType)
    rows = df.withColumn("_day", day(date)) if timed else df
    key = ["_day" if timed and c == date else c for c in KEYS[table]]
    distinct = dealt(rows, *key[:2]).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    same_key = Window.partitionBy(*key)
    return distinct.select("*", F.count(F.lit(1)).over(same_key).alias("_key_rows"),
                           F.sum("_copies").over(same_key).alias("_key_copies"))


def with_missing_flag(rows: DataFrame, cols: list[str], missing: DataFrame, flag: str) -> DataFrame:
    """Adds ``flag``: whether the values of ``cols`` are a row of ``missing``, which has as many columns.

    Keys without a parent are few beside the rows, so they are found first and stored, and the rows stay where they are.
    """
    names = [f"_m{i}" for i in range(len(cols))]
    keys = broadcast_if_small(stored(missing.toDF(*names), "missing_keys").withColumn("_missing", F.lit(True)))
    held = [F.col("_day") if "_day" in rows.columns and c in DATE_COLUMNS.values() else F.col(c) for c in cols]
    cond = reduce(lambda a, b: a & b, [c == F.col(n) for c, n in zip(held, names)])
    return (rows.join(keys, cond, "left").withColumn(flag, F.col("_missing").isNotNull()).drop("_missing", *names))


def with_parent_flags(rows: DataFrame, db: Db, table: str, bridge: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Flags ``rows`` of ``table`` whose parents ``db`` lacks, and batches whose recipe isn't in ``bridge`` (recipe).

    Returns the rows and, for each rule, a column with its name where the row breaks it.
    """
    flags = []
    for i, fk in enumerate(FOREIGN_KEYS):
        if fk.child == table:
            rows = with_missing_flag(rows, list(fk.columns), orphans(db, fk).drop("_rows"), f"_orphan{i}")
            flags.append(F.when(F.col(f"_orphan{i}"), F.lit("orphan")))
    if table == "production":
        unknown = db[table].select("recipe").distinct().join(bridge.select("recipe").distinct(), "recipe", "left_anti")
        rows = with_missing_flag(rows, ["recipe"], unknown, "_no_ingredients")
        flags.append(F.when(F.col("_no_ingredients") | F.col("recipe").isNull(), F.lit("no_ingredients")))
    return rows, flags


def table_violations(db: Db, table: str) -> DataFrame:
    """table_name, rule, row_text, copies for one table's offending distinct rows."""
    flags = [F.when(cond, F.lit(name)) for name, cond in _row_rules(table)]
    flags.append(F.when(F.col("_key_copies") > 1, F.lit("duplicate_key")))
    rows, parent_flags = with_parent_flags(rows_by_key(db[table], table), db, table, db["ingredients_in_recipes"])
    rules = rows.withColumn("_rules", F.array_distinct(F.array_compact(F.array(*flags, *parent_flags))))
    offending = rules.where(F.size("_rules") > 0)
    exploded = offending.select(row_text(db[table]).alias("row_text"), "_copies", F.explode("_rules").alias("rule"))
    return (exploded.groupBy("rule", "row_text").agg(F.sum("_copies").alias("copies"))
            .select(F.lit(table).alias("table_name"), "rule", "row_text", "copies"))


def integrity_report(db: Db) -> DataFrame:
    """Every distinct row of the eight tables breaking a rule: table_name, rule, row_text, copies."""
    return _union_all([table_violations(db, t) for t in SNAPSHOT_TABLES])


# The same results stated as SQL (DuckDB dialect) stating what the integrity checks return,
# over views named as the tables. Built from the same metadata as the checks.
def _sql_key(table: str, col: str) -> str:
    return f"CAST({col} AS DATE)" if DATE_COLUMNS.get(table) == col else col


def _sql_key_text(table: str, cols: list[str]) -> str:
    parts = [f"strftime(CAST({c} AS DATE), '%Y-%m-%d')" if DATE_COLUMNS.get(table) == c
             else f"CAST({c} AS VARCHAR)" for c in cols]
    return " || '|' || ".join(parts)


NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t in SNAPSHOT_TABLES for c in NOT_NULL[t])

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_sql_key_text(t, KEYS[t])} AS key_text, COUNT(*) AS rows FROM {t} "
    f"GROUP BY {', '.join(_sql_key(t, c) for c in KEYS[t])} HAVING COUNT(*) > 1"
    for t in SNAPSHOT_TABLES)

DOUBLE_BOOKED_WORKERS_SQL = """
SELECT employee, CAST(shift_date AS DATE) AS shift_date, COUNT(*) AS assignments,
       COUNT(DISTINCT department) AS departments
FROM workers_on_shifts GROUP BY 1, 2 HAVING COUNT(*) >= 2"""


def _orphan_sql(fk: ForeignKey) -> str:
    child = ", ".join(f"{_sql_key(fk.child, c)} AS k{i}" for i, c in enumerate(fk.columns))
    parent = ", ".join(f"{_sql_key(fk.parent, c)} AS k{i}" for i, c in enumerate(fk.parent_columns))
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in fk.columns)
    match = " AND ".join(f"p.k{i} = c.k{i}" for i in range(len(fk.columns)))
    keys = ", ".join(f"c.k{i}" for i in range(len(fk.columns)))
    return (f"SELECT '{fk.name}' AS foreign_key, COUNT(*) AS orphan_rows, "
            f"COUNT(DISTINCT ({keys})) AS missing_keys "
            f"FROM (SELECT {child} FROM {fk.child} WHERE {not_null}) c "
            f"WHERE NOT EXISTS (SELECT 1 FROM (SELECT {parent} FROM {fk.parent}) p WHERE {match})")


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(_orphan_sql(fk) for fk in FOREIGN_KEYS)

DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"COUNT(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
    for t, c, n in TEXT_LIMITS)

INVALID_PRICES_SQL = f"""
SELECT name, price_per_unit, '{PRICE_MESSAGE}' AS message FROM ingredients WHERE price_per_unit <= 0"""

INVALID_RECIPE_AMOUNTS_SQL = f"""
SELECT recipe, ingredient, amount, '{AMOUNT_MESSAGE}' AS message FROM ingredients_in_recipes WHERE amount <= 0"""

INVALID_PRODUCTION_ROWS_SQL = f"""
WITH costed AS (
  SELECT DISTINCT b.recipe FROM ingredients_in_recipes b JOIN ingredients i ON b.ingredient = i.name
  WHERE b.amount > 0 AND i.price_per_unit > 0)
SELECT shift_date, department, recipe, amount,
       CASE WHEN amount <= 0 THEN '{AMOUNT_MESSAGE}' ELSE '{NO_UNIT_COST_MESSAGE}' END AS message
FROM production p
WHERE amount <= 0 OR NOT EXISTS (SELECT 1 FROM costed c WHERE c.recipe = p.recipe)"""

NORMALIZE_SHIFT_DATES_SQL = """
SELECT CAST(date_of_shift AS DATE) AS date_of_shift, department, cost,
       COUNT(*) OVER (PARTITION BY CAST(date_of_shift AS DATE), department) AS rows_for_key
FROM shifts"""


def _integrity_report_sql() -> str:
    from larder.schema import SNAPSHOT_SCHEMAS

    def text(col: str, dtype: T.DataType) -> str:
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            return f"COALESCE(strftime({col}, '%Y-%m-%d %H:%M:%S'), '')"
        return f"COALESCE(CAST({col} AS VARCHAR), '')"

    parts = []
    for t in SNAPSHOT_TABLES:
        fields = SNAPSHOT_SCHEMAS[t].fields
        cols = ", ".join(f.name for f in fields)
        row_text_sql = " || '|' || ".join(text(f.name, f.dataType) for f in fields)
        keys = ", ".join(_sql_key(t, c) for c in KEYS[t])
        rules = []
        not_null = {"employees": ["name", "surname"], "ingredients": ["price_per_unit"],
                    "production": ["amount"]}.get(t, [])
        if not_null:
            rules.append(("not_null", " OR ".join(f"{c} IS NULL" for c in not_null)))
        limits = [(c, n) for tt, c, n in TEXT_LIMITS if tt == t]
        if limits:
            rules.append(("too_long", " OR ".join(f"COALESCE(length({c}) > {n}, FALSE)" for c, n in limits)))
        positive = {"ingredients": "price_per_unit", "ingredients_in_recipes": "amount",
                    "production": "amount"}.get(t)
        if positive:
            rules.append(("not_positive", f"COALESCE({positive} <= 0, FALSE)"))
        rules.append(("duplicate_key", "key_rows > 1"))
        for fk in FOREIGN_KEYS:
            if fk.child != t:
                continue
            match = " AND ".join(
                f"{_sql_key(fk.parent, pc)} = " + (f"CAST(r.{c} AS DATE)" if DATE_COLUMNS.get(t) == c else f"r.{c}")
                for c, pc in zip(fk.columns, fk.parent_columns))
            not_null_key = " AND ".join(f"r.{c} IS NOT NULL" for c in fk.columns)
            rules.append(("orphan", f"({not_null_key} AND NOT EXISTS (SELECT 1 FROM {fk.parent} WHERE {match}))"))
        if t == "production":
            rules.append(("no_ingredients",
                          "NOT EXISTS (SELECT 1 FROM ingredients_in_recipes b WHERE b.recipe = r.recipe)"))
        base = (f"(SELECT *, SUM(copies) OVER (PARTITION BY {keys}) AS key_rows FROM "
                f"(SELECT {cols}, COUNT(*) AS copies FROM {t} GROUP BY ALL)) r")
        for name in dict.fromkeys(n for n, _ in rules):
            cond = " OR ".join(f"({c})" for n, c in rules if n == name)
            parts.append(f"SELECT '{t}' AS table_name, '{name}' AS rule, {row_text_sql} AS row_text, copies FROM {base} WHERE {cond}")
    union = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, rule, row_text, SUM(copies) AS copies FROM ({union}) GROUP BY 1, 2, 3"


# The same results stated as SQL (DuckDB dialect) for the integrity report.
INTEGRITY_REPORT_SQL = _integrity_report_sql()
