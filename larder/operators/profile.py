"""Row counts and data profiles of the plant tables.

Each table is profiled in a single aggregation pass (exact distinct counts
share one expand-and-aggregate; the approximate profile uses HyperLogLog++
sketches, merged map-side) and the wide result is unpivoted to one row per
column.

The approximate profile's default relative standard deviation, 0.015, gives
2^13 registers per sketch (standard error about 1.15%), so a 5% error bound
holds with more than four standard errors to spare on every column while the
sketches stay small enough to merge cheaply.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import ts_text
from larder.schema import ALL_TABLES, SNAPSHOT_TABLES

Db = Mapping[str, DataFrame]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def table_row_counts(db: Db, tables: list[str] | None = None) -> DataFrame:
    """table_name, rows for the eight tables and three feeds."""
    return _union_all([row_count(db[t]).select(F.lit(t).alias("table_name"), "rows")
                       for t in (tables or ALL_TABLES)])


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Profile text of a value: integers in plain digits, decimals with two places,
    timestamps as yyyy-MM-dd HH:mm:ss, text as is."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return ts_text(c)
    if isinstance(dtype, T.DecimalType):
        return c.cast("decimal(38,2)").cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_table(df: DataFrame, table: str, approximate: bool = False, rsd: float = 0.015) -> DataFrame:
    """One row per column: rows, nulls, distinct (exact or approximate), and for the exact profile
    min and max as text.

    Rows, NULLs, minima, maxima and approximate distinct counts come from one
    aggregation pass. Exact distinct counts are one small aggregation per
    column (each reads only its own column of the Parquet files, so together
    they read what one scan would), which avoids multiplying every row by the
    number of columns as a combined distinct aggregation does.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if approximate:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"_dist{i}"))
        else:
            aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        parts = [F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.col("_rows").alias("rows"), F.col(f"_null{i}").cast("long").alias("nulls")]
        if approximate:
            parts.append(F.col(f"_dist{i}").cast("long").alias("approx_distinct"))
        else:
            parts += [value_text(F.col(f"_min{i}"), f.dataType).alias("min_value"),
                      value_text(F.col(f"_max{i}"), f.dataType).alias("max_value")]
        rows.append(F.struct(*parts))
    stats = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if approximate:
        return stats
    distinct = _union_all([
        df.select(F.col(f.name).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        .agg(F.count(F.lit(1)).alias("distinct_values")).select(F.lit(f.name).alias("column_name"), "distinct_values")
        for f in fields])
    return (stats.join(F.broadcast(distinct), "column_name")
            .select("table_name", "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value"))


def table_profile(db: Db) -> DataFrame:
    return _union_all([profile_table(db[t], t) for t in SNAPSHOT_TABLES])


def approx_table_profile(db: Db, rsd: float = 0.015) -> DataFrame:
    return _union_all([profile_table(db[t], t, approximate=True, rsd=rsd) for t in SNAPSHOT_TABLES])


# The same results stated as SQL (DuckDB dialect) for the row counts.
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in ALL_TABLES)


def _profile_sql() -> str:
    from larder.schema import SNAPSHOT_SCHEMAS

    def text(expr: str, dtype: T.DataType) -> str:
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
        return f"CAST({expr} AS VARCHAR)"

    parts = []
    for t in SNAPSHOT_TABLES:
        for f in SNAPSHOT_SCHEMAS[t].fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) FILTER (WHERE {f.name} IS NULL) AS nulls, COUNT(DISTINCT {f.name}) AS distinct_values, "
                f"{text(f'MIN({f.name})', f.dataType)} AS min_value, {text(f'MAX({f.name})', f.dataType)} AS max_value "
                f"FROM {t}")
    return "\nUNION ALL\n".join(parts)


# The same results stated as SQL (DuckDB dialect) for the exact profile.
TABLE_PROFILE_SQL = _profile_sql()
