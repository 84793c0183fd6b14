"""Global numbering, positional picks and seeded random picks.

A global ``row_number()`` over an unpartitioned window runs in one task.
``number_rows`` instead range-partitions the rows on the order key, sorts
each partition, checkpoints them, counts the rows per partition (one small row per
partition), and adds each partition's running offset to the row's position
in its partition: the numbering is spread over all tasks and only the
per-partition counts, bounded by the partition count, are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import work_dir

Db = Mapping[str, DataFrame]


def number_rows(df: DataFrame, order: list[Column], name: str = "row_num",
                partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1..n in the given order, without gaps or repeats, computed in parallel."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal in the order key are interchangeable; a tiebreak taken from the input position
    # spreads a heavily repeated key over several range partitions instead of one.
    tie = F.monotonically_increasing_id().alias("_tie")
    ordered = [*order, F.col("_tie").asc()]
    tagged = (df.select("*", tie).repartitionByRange(n, *ordered).sortWithinPartitions(*ordered)
              .drop("_tie")
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    # The boundaries of a range shuffle are sampled anew whenever it runs, so the rows and
    # their counts must come from one run of it.
    work_dir(spark)
    tagged = tagged.checkpoint()
    # monotonically_increasing_id is (partition index << 33) + position in the partition.
    local = F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
            .drop("_pid", "_local", "_offset"))


def rank_rows(df: DataFrame, order: list[Column], name: str = "row_num") -> DataFrame:
    return number_rows(df, order, name)


def number_shifts(db: Db) -> DataFrame:
    """All shifts numbered by date_of_shift (with time of day), department, then cost NULL first."""
    order = [F.col("date_of_shift").asc(), F.col("department").asc(), F.col("cost").asc_nulls_first()]
    return number_rows(db["shifts"], order).select("row_num", "date_of_shift", "department", "cost")


def nth_row(df: DataFrame, order: list[Column], positions: Iterable[int], name: str = "row_num") -> DataFrame:
    """Rows at the given 1-based positions of the order; positions out of range give no row."""
    wanted = sorted({int(k) for k in positions})
    numbered = number_rows(df, order, name)
    return numbered.where(F.col(name).isin(wanted))


def nth_recipe_by_name(db: Db, positions: Iterable[int] = (1,)) -> DataFrame:
    """row_num, name of the recipes at the given positions of name order (code points)."""
    return nth_row(db["recipes"], [F.col("name").asc()], positions).select("row_num", "name")


def random_pick(df: DataFrame, seed: int, k: int = 1, key: list[str] | None = None) -> DataFrame:
    """k distinct rows chosen by a seeded hash of the row: the same seed and rows give the same pick
    however the data is split or ordered. A top-k, so only k rows per task reach the final merge."""
    cols = key or df.columns
    rank = F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) for c in cols])
    return (df.dropDuplicates().withColumn("_rank", rank)
            .orderBy(F.col("_rank").asc(), *[F.col(c).asc_nulls_first() for c in cols])
            .limit(k).drop("_rank"))


def random_department_pick(db: Db, seed: int = 0, k: int = 1) -> DataFrame:
    return random_pick(db["departments"], seed, k).select("id", "name", "manager")


def sort_rows(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Multi-key sort; state the NULL order of every key (asc_nulls_last, desc_nulls_first, ...)."""
    return df.orderBy(*keys)


# The same results stated as SQL (DuckDB dialect) for the numbering queries, default parameters.
NUMBER_SHIFTS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY date_of_shift, department, cost NULLS FIRST) AS row_num,
       date_of_shift, department, cost
FROM shifts"""

NTH_RECIPE_BY_NAME_SQL = """
SELECT row_num, name FROM (SELECT ROW_NUMBER() OVER (ORDER BY name) AS row_num, name FROM recipes)
WHERE row_num IN (1)"""


def previous_in_key(df: DataFrame, key: str, order: str, value: str, name: str = "_previous",
                    first: str = "_first_of_key", buckets: int | None = None) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row with the same ``key`` in ``order`` (unique per
    key), and ``first``: whether the row is its key's first.

    Rows are cut into ranges of ``order`` (``buckets`` ranges over the whole span, 4x the shuffle
    partitions by default) and the previous row is looked up inside each (key, range); each
    range's last value is carried to the next range of the key through a per-range summary. A
    key holding a large share of the rows is thus spread over its ranges instead of one task.
    """
    n = buckets or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span = df.agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    lo = span.select("_lo").scalar()
    width = span.select(F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / n))).scalar()
    ranged = df.withColumn("_range", F.floor((F.col(order) - lo) / width))
    inside = Window.partitionBy(key, "_range").orderBy(order)
    ranged = (ranged.withColumn("_prev", F.lag(value).over(inside))
              .withColumn("_head", F.row_number().over(inside) == 1))
    summary = ranged.groupBy(key, "_range").agg(F.max_by(value, order).alias("_last"))
    across = Window.partitionBy(key).orderBy("_range")
    summary = summary.select(key, "_range", F.lag("_last").over(across).alias("_carry"),
                             (F.row_number().over(across) == 1).alias("_first_range"))
    return (ranged.join(summary, [key, "_range"])
            .withColumn(name, F.when(F.col("_head"), F.col("_carry")).otherwise(F.col("_prev")))
            .withColumn(first, F.col("_head") & F.col("_first_range"))
            .drop("_range", "_prev", "_head", "_carry", "_first_range"))
