"""Inserts of arriving employees, departments and production batches.

Every arriving row carries ``source``, the number its sender knows it by. The
rules are checked against the existing tables only, so rows that arrive
together cannot vouch for each other; of arriving batches with one key, the
first acceptable one by ``source`` is kept.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import day
from larder.operators.ordering import number_rows
from larder.schema import KEYS, TEXT_LIMITS

Db = Mapping[str, DataFrame]


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _too_long(table: str) -> Column:
    return _any([F.char_length(c) > n for t, c, n in TEXT_LIMITS if t == table])


def _found(rows: DataFrame, existing: DataFrame, on: dict[str, str | Column], flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``existing`` holds their values. Only keys that arrive are looked up."""
    names = [f"_{flag}{i}" for i in range(len(on))]
    wanted = rows.select(*[F.col(c).alias(n) for c, n in zip(on, names)]).distinct()
    held = existing.select(*[(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(on.values(), names)])
    held = held.join(wanted, names, "left_semi").distinct().withColumn(flag, F.lit(True))
    match = reduce(lambda a, b: a & b, [F.col(c) == F.col(n) for c, n in zip(on, names)])
    return rows.join(held, match, "left").drop(*names).withColumn(flag, F.coalesce(flag, F.lit(False)))


def check_employees(db: Db, arriving: DataFrame) -> DataFrame:
    """source, name, surname, phone and ``reason``: the first rule a row breaks, NULL if it is accepted."""
    reason = (F.when(F.col("name").isNull() | F.col("surname").isNull(), "not_null")
              .when(_too_long("employees"), "too_long"))
    return arriving.select("source", "name", "surname", "phone", reason.alias("reason"))


def check_departments(db: Db, arriving: DataFrame) -> DataFrame:
    """source, name, manager and ``reason``; a manager must be an existing employee or NULL."""
    rows = _found(arriving, db["employees"], {"manager": "id"}, "employed")
    reason = (F.when(_too_long("departments"), "too_long")
              .when(F.col("manager").isNotNull() & ~F.col("employed"), "orphan"))
    return rows.select("source", "name", "manager", reason.alias("reason"))


def check_production(db: Db, arriving: DataFrame) -> DataFrame:
    """source, shift_date (a day), department, recipe, amount and ``reason``."""
    key = KEYS["production"]
    cols = ["source", *key, "amount"]
    rows = arriving.select(*cols)
    rows = _found(rows, db["recipes"], {"recipe": "name"}, "known")
    rows = _found(rows, db["shifts"], {"shift_date": day("date_of_shift"), "department": "department"}, "planned")
    rows = _found(rows, db["ingredients_in_recipes"], {"recipe": "recipe"}, "composed")
    rows = _found(rows, db["production"], {"shift_date": day("shift_date"), "department": "department",
                                           "recipe": "recipe"}, "taken")
    reason = (F.when(_any([F.col(c).isNull() for c in cols[1:]]), "not_null")
              .when(_too_long("production"), "too_long")
              .when(F.col("amount") <= 0, "not_positive")
              .when(~F.col("known") | ~F.col("planned"), "orphan")
              .when(~F.col("composed"), "no_ingredients")
              .when(F.col("taken"), "duplicate_key"))
    rows = rows.select(*cols, reason.alias("reason"))
    first = (rows.where(F.col("reason").isNull()).groupBy(*[F.col(c).alias(f"_{c}") for c in key])
             .agg(F.min("source").alias("_first")))
    match = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in key])
    later = F.when(F.col("source") > F.col("_first"), "duplicate_key")
    return rows.join(first, match, "left").select(*cols, F.coalesce("reason", later).alias("reason"))


CHECKS = {"employees": check_employees, "departments": check_departments, "production": check_production}


def with_new_ids(checked: DataFrame, existing: DataFrame) -> DataFrame:
    """Accepted rows with ``id``: the numbers after the highest existing id, in the order of ``source``."""
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    ranked = number_rows(checked.where(F.col("reason").isNull()), [F.col("source").asc_nulls_last()], "_rank")
    return ranked.join(F.broadcast(top)).withColumn("id", (F.col("_top") + F.col("_rank")).cast("long")).drop(
        "_top", "_rank")
