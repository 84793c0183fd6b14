"""Repair names that miss their parent only by case, edge spaces or Unicode form."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.joins import broadcast_if_small

Db = Mapping[str, DataFrame]
# (table, column, parent table) of the names that are checked.
CHECKED = [("ingredients_in_recipes", "recipe", "recipes"), ("ingredients_in_recipes", "ingredient", "ingredients"),
           ("production", "recipe", "recipes"), ("price_updates", "name", "ingredients")]


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """The form that alike names share. Spark has no function for Unicode forms; only distinct names come here."""
    return names.str.strip().str.normalize("NFC").str.lower().str.normalize("NFC")


def name_repairs(db: Db) -> DataFrame:
    """table_name, column_name, name, row_count, candidates, repaired: every name that equals no parent exactly.

    ``candidates`` counts the parent names alike to it; ``repaired`` is that parent's name if it is the only one.
    """
    parents = {}
    for parent in {p for *_, p in CHECKED}:
        names = db[parent].select("name").where(F.col("name").isNotNull()).distinct()
        parents[parent] = names, (names.groupBy(plain_name("name").alias("_plain"))
                                  .agg(F.count(F.lit(1)).alias("_n"), F.min("name").alias("_parent")))

    def misses(table: str, column: str, parent: str) -> DataFrame:
        exact, alike = parents[parent]
        held = (db[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name"))
                .agg(F.count(F.lit(1)).alias("row_count")).join(exact, "name", "left_anti"))
        return held.withColumn("_plain", plain_name("name")).join(alike, "_plain", "left").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "name", "row_count",
            F.coalesce("_n", F.lit(0)).cast("long").alias("candidates"), F.when(F.col("_n") == 1, F.col("_parent")).alias("repaired"))

    return reduce(DataFrame.unionByName, [misses(*c) for c in CHECKED])


def with_repaired_names(rows: DataFrame, table: str, repairs: DataFrame) -> DataFrame:
    """``rows`` of ``table`` with repaired names; no row is added, dropped or merged, and all else stays."""
    columns = rows.columns
    for column in [c for t, c, _ in CHECKED if t == table]:
        own = broadcast_if_small(repairs.where((F.col("table_name") == table) & (F.col("column_name") == column)
                                               & F.col("repaired").isNotNull())
                                 .select(F.col("name").alias("_name"), "repaired"))
        rows = (rows.join(own, F.col(column) == F.col("_name"), "left")
                .withColumn(column, F.coalesce("repaired", column)).drop("_name", "repaired"))
    return rows.select(*columns)
