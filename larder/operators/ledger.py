"""Account statement of shift costs: every posting of the change feeds with its running total.

A running total over a whole shift would put a busy shift's postings into one
task. Here postings are summed within the day on which they were made, and each
day's sum is carried over to the later ones through a summary with one row per shift and day.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import day
from larder.operators.changes import AS_OF_CHANGES_SQL_CTE, once_per_seq, production_changes_as_of
from larder.operators.costing import WAGE
from larder.sources.tables import stored

Db = Mapping[str, DataFrame]
SHIFT = ["shift_date", "department"]


def postings(changes: DataFrame, feed: str, cost_before: Column, cost_after: Column) -> DataFrame:
    """shift_date, department, feed, seq, changed_at, amount: one row per change and shift that it names.

    The after image adds its cost and the before image subtracts its own; where both name one shift, their sum is posted.
    """
    def posting(image: str, amount: Column) -> Column:
        return F.struct(day(f"{image}.shift_date").alias("shift_date"), F.col(f"{image}.department").alias("department"),
                        amount.cast("decimal(18,2)").alias("amount"))

    before, after = F.col("before").isNotNull(), F.col("after").isNotNull()
    one_shift = (before & after & day("before.shift_date").eqNullSafe(day("after.shift_date"))
                 & F.col("before.department").eqNullSafe(F.col("after.department")))
    posted = F.when(one_shift, F.array(posting("after", cost_after - cost_before))).otherwise(F.array_compact(F.array(
        F.when(after, posting("after", cost_after)), F.when(before, posting("before", -cost_before)))))
    return (changes.select("seq", "changed_at", F.explode(posted).alias("p"))
            .select("p.shift_date", "p.department", F.lit(feed).alias("feed"), "seq", "changed_at", "p.amount"))


def with_running_total(rows: DataFrame) -> DataFrame:
    """``rows`` with ``running_total``: the shift's amounts so far, by changed_at, then feed, then seq."""
    rows = rows.withColumn("_day", F.to_date("changed_at"))
    within = (Window.partitionBy(*SHIFT, "_day").orderBy("changed_at", "feed", "seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*SHIFT).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*SHIFT, "_day").agg(F.sum("amount").alias("_sum"))
               .select(*[F.col(c).alias(f"_c{c}") for c in (*SHIFT, "_day")], F.sum("_sum").over(earlier).alias("_carried")))
    same = (F.col("shift_date").eqNullSafe(F.col("_cshift_date")) & F.col("department").eqNullSafe(F.col("_cdepartment"))
            & (F.col("_day") == F.col("_c_day")))
    total = F.col("_within") + F.coalesce("_carried", F.lit(Decimal("0.00")))
    return (rows.withColumn("_within", F.sum("amount").over(within)).join(carried, same)
            .withColumn("running_total", total.cast("decimal(18,2)"))
            .select(*SHIFT, "feed", "seq", "changed_at", "amount", "running_total"))


def shift_cost_ledger(db: Db, wage: Decimal = WAGE) -> DataFrame:
    """Every cost posting of both feeds, production at the prices in force when each change was made."""
    production = production_changes_as_of(db).where(F.col("reason").isNull())

    def cost(unit: str, image: str) -> Column:
        return F.round(F.col(unit) * F.coalesce(f"{image}.amount", F.lit(Decimal("0.00"))), 2)

    pay = F.lit(wage).cast("decimal(18,2)")
    posted = (postings(production, "production", cost("_ub", "before"), cost("_ua", "after"))
              .unionByName(postings(once_per_seq(db["assignment_changes"]), "assignment", pay, pay)))
    return with_running_total(stored(posted, "postings"))  # read twice, but priced once


SHIFT_COST_LEDGER_SQL = f"""WITH {AS_OF_CHANGES_SQL_CTE},
moves AS (SELECT DISTINCT * FROM assignment_changes),
images AS (
  SELECT 'production' AS feed, seq, changed_at, after.shift_date AS shift_time, after.department AS department,
         ROUND(ua * after.amount, 2) AS amount FROM acc WHERE after IS NOT NULL
  UNION ALL SELECT 'production', seq, changed_at, before.shift_date, before.department,
                   -ROUND(ub * COALESCE(before.amount, 0), 2) FROM acc WHERE before IS NOT NULL
  UNION ALL SELECT 'assignment', seq, changed_at, after.shift_date, after.department, 10.00 FROM moves WHERE after IS NOT NULL
  UNION ALL SELECT 'assignment', seq, changed_at, before.shift_date, before.department, -10.00
            FROM moves WHERE before IS NOT NULL),
posted AS (SELECT CAST(shift_time AS DATE) AS shift_date, department, feed, seq, changed_at, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
           FROM images GROUP BY 1, 2, 3, 4, 5)
SELECT *, CAST(SUM(amount) OVER (PARTITION BY shift_date, department ORDER BY changed_at, feed, seq
                                 ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS running_total FROM posted"""
