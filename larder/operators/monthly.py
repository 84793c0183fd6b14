"""Publish the fact tables by month, with statistics of each month that merge.

Each month is a partition of its own, so reports read only their months. A
month's statistics hold a sketch of the distinct values of each column; sketches
of several months merge without reading a row again, and so a new month is
simply added.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import day

Db = Mapping[str, DataFrame]
# Published tables with the column that tells a row's month.
FACTS = {"shifts": "date_of_shift", "production": "shift_date", "workers_on_shifts": "shift_date"}
# 2^14 registers: a standard error of 0.8 percent.
SKETCH_SIZE = 14


def by_month(rows: DataFrame, date_column: str, after: dt.date | None = None) -> DataFrame:
    """``rows`` with their ``month``, its first day; with ``after``, only those of later months."""
    if after:
        following = (after.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        rows = rows.where(F.col(date_column) >= F.lit(f"{following} 00:00:00").cast("timestamp_ntz"))
    return rows.withColumn("month", F.trunc(day(date_column), "MM"))


def month_statistics(rows: DataFrame, table: str) -> DataFrame:
    """table_name, column_name, month, rows, nulls, sketch: one row for each month and column of ``rows``."""
    columns = [c for c in rows.columns if c != "month"]

    def measured(column: str) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.count_if(F.col(column).isNull()).alias("nulls"),
                        F.hll_sketch_agg(F.col(column).cast("string"), F.lit(SKETCH_SIZE)).alias("sketch"))

    found = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.array(*map(measured, columns)).alias("columns"))
    return (found.select("month", "rows", F.inline("columns"))
            .select(F.lit(table).alias("table_name"), "column_name", "month", "rows", "nulls", "sketch"))


def publish(db: Db, folder: str) -> None:
    """Write the months of ``db`` that ``folder`` doesn't have yet, and their statistics.

    A month counts as published once its statistics are written, so one that was stopped is written again.
    """
    spark = db["shifts"].sparkSession
    for table, date_column in FACTS.items():
        last = last_month(spark, folder, table)
        new = by_month(db[table], date_column, last)
        _write_months(new.hint("rebalance", "month"), f"{folder}/facts/{table}")
        written = published(spark, folder, table)
        written = written.where(F.col("month") > F.lit(last)) if last else written
        _write_months(month_statistics(written, table).coalesce(1), f"{folder}/statistics/{table}")


def _write_months(rows: DataFrame, target: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target)


def last_month(spark: SparkSession, folder: str, table: str) -> dt.date | None:
    """The latest published month of a table."""
    try:
        return spark.read.parquet(f"{folder}/statistics/{table}").agg(F.max("month")).first()[0]
    except Exception as err:  # nothing published yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None


def published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A published table with its ``month``; a filter on ``month`` leaves the others unread."""
    return spark.read.parquet(f"{folder}/facts/{table}")


def published_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, column_name, month, rows, nulls, distinct_in_month, distinct_so_far of all published months."""
    stored = reduce(DataFrame.unionByName, [spark.read.parquet(f"{folder}/statistics/{t}") for t in FACTS])
    so_far = Window.partitionBy("table_name", "column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return stored.select("table_name", "column_name", "month", "rows", "nulls",
                         F.hll_sketch_estimate("sketch").cast("double").alias("distinct_in_month"),
                         F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("distinct_so_far"))
