"""Patterns in the facts: long work streaks, mistyped batches, and the amounts to expect next."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import day
from larder.operators.dealing import dealt
from larder.operators.joins import broadcast_if_small

Db = Mapping[str, DataFrame]
PERIOD_DAYS = 28
SHOWN_PERIODS = 13
# A forecast is the mean of so many periods before.
AVERAGED_PERIODS = 6


def work_streaks(db: Db, min_days: int = 7) -> DataFrame:
    """employee, first_day, last_day, days, departments: runs of ``min_days`` or more consecutive days, all worked."""
    rows = db["workers_on_shifts"].select("employee", day("shift_date").alias("_day"), "department")
    worked = dealt(rows, "employee").distinct()
    # Along a run of days, a day and its rank grow alike, so their difference names the run.
    rank = F.dense_rank().over(Window.partitionBy("employee").orderBy("_day"))
    return (worked.withColumn("_run", F.date_sub("_day", rank)).groupBy("employee", "_run")
            .agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
                 F.count_distinct("department").alias("departments"))
            .withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("long")).where(F.col("days") >= min_days)
            .select("employee", "first_day", "last_day", "days", "departments"))


def unusual_batches(db: Db, factor: int = 10) -> DataFrame:
    """Batches whose amount is ``factor`` times the recipe's median or more, or that part of it or less.

    The median is taken over counts per amount, of which a recipe has a bounded number however often it is made.
    """
    made = db["production"].where(F.col("amount") > 0)
    usual = (made.groupBy("recipe", "amount").agg(F.count(F.lit(1)).alias("_n")).groupBy("recipe")
             .agg(F.percentile("amount", F.lit(0.5), F.col("_n")).cast("decimal(7,3)").alias("usual_amount")))
    return (made.join(broadcast_if_small(usual), "recipe")
            .where((F.col("amount") >= factor * F.col("usual_amount")) | (factor * F.col("amount") <= F.col("usual_amount")))
            .select(day("shift_date").alias("shift_date"), "department", "recipe", "amount", "usual_amount"))


def production_forecast(db: Db) -> DataFrame:
    """recipe, period_start, actual, forecast: the last periods of four weeks and the coming one.

    A period's forecast is the mean of the recipe's periods before it, ``AVERAGED_PERIODS`` at most and none
    before its first batch. Periods count back from the latest day with a batch.
    """
    made = db["production"].where(F.col("amount") > 0).select("recipe", day("shift_date").alias("_day"), "amount")
    last = made.agg(F.max("_day").alias("_last"))
    totals = (made.groupBy("recipe", "_day").agg(F.sum("amount").alias("amount")).join(F.broadcast(last))  # a single row
              .groupBy("recipe", "_last", F.floor(F.datediff("_last", "_day") / PERIOD_DAYS).cast("int").alias("_ago"))
              .agg(F.sum("amount").alias("amount")))
    # Every period from the recipe's first one on, made or not; the coming one is -1 ago.
    first = totals.groupBy("recipe", "_last").agg(F.max("_ago").alias("_first"))
    reach = F.least("_first", F.lit(SHOWN_PERIODS + AVERAGED_PERIODS))
    periods = first.select("recipe", "_last", "_first", F.explode(F.sequence(reach, F.lit(-1))).alias("_ago"))
    earlier = Window.partitionBy("recipe").orderBy(F.col("_ago").desc()).rowsBetween(-AVERAGED_PERIODS, -1)
    actual = F.when(F.col("_ago") >= 0, F.coalesce("amount", F.lit(0)))
    return (periods.join(totals.drop("_last"), ["recipe", "_ago"], "left").withColumn("actual", actual.cast("decimal(18,2)"))
            .withColumn("forecast", F.avg(F.col("actual").cast("double")).over(earlier))
            .where((F.col("_ago") < SHOWN_PERIODS) & (F.col("_ago") < F.col("_first")))
            .select("recipe", F.date_sub("_last", PERIOD_DAYS * (F.col("_ago") + 1) - 1).alias("period_start"), "actual", "forecast"))


WORK_STREAKS_SQL = """
WITH worked AS (SELECT DISTINCT employee, CAST(shift_date AS DATE) AS d FROM workers_on_shifts),
runs AS (SELECT employee, MIN(d) AS first_day, MAX(d) AS last_day
         FROM (SELECT *, d - CAST(ROW_NUMBER() OVER (PARTITION BY employee ORDER BY d) AS INTEGER) AS run FROM worked)
         GROUP BY employee, run HAVING COUNT(*) >= 7)
SELECT r.employee, first_day, last_day, CAST(last_day - first_day + 1 AS BIGINT) AS days, COUNT(DISTINCT w.department) AS departments
FROM runs r JOIN workers_on_shifts w ON w.employee = r.employee AND CAST(w.shift_date AS DATE) BETWEEN first_day AND last_day
GROUP BY ALL"""

UNUSUAL_BATCHES_SQL = """
WITH made AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY recipe ORDER BY amount) AS place, COUNT(*) OVER (PARTITION BY recipe) AS n
              FROM production WHERE amount > 0),
usual AS (SELECT recipe, CAST(SUM(amount) * (CASE WHEN COUNT(*) = 2 THEN 0.5 ELSE 1.0 END) AS DECIMAL(7,3)) AS usual_amount
          FROM made WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY recipe)
SELECT CAST(shift_date AS DATE) AS shift_date, department, recipe, amount, usual_amount
FROM made JOIN usual USING (recipe) WHERE amount >= 10 * usual_amount OR 10 * amount <= usual_amount"""
