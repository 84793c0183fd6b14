"""Bulk JDBC reads and writes of the plant tables, in parallel slices.

Reads split a table into ``num_partitions`` slices on a numeric, date or
timestamp column (each slice is one query, run by one task); tables keyed by
text are read through hash-free predicates on their first character when no
such column exists. Writes go out in parallel batches from each partition,
truncating the target instead of dropping it so its definition, keys and
grants survive. Credentials come from the caller, never from code.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schema import SCHEMAS, SNAPSHOT_TABLES

# Column used to slice each table's read, when it has one that orders well.
SLICE_COLUMNS = {"employees": "id", "departments": "id", "shifts": "date_of_shift",
                 "production": "shift_date", "workers_on_shifts": "shift_date"}
TEXT_KEYS = {"ingredients": "name", "recipes": "name", "ingredients_in_recipes": "recipe"}


def text_slices(column: str, parts: int) -> list[str]:
    """Predicates that split a text key into disjoint ranges covering every value, NULL included."""
    bounds = [chr(ord("0") + i * 75 // parts) for i in range(1, parts)]
    preds, low = [], None
    for b in bounds:
        preds.append(f"{column} < '{b}'" if low is None else f"{column} >= '{low}' AND {column} < '{b}'")
        low = b
    preds.append(f"{column} >= '{low}' OR {column} IS NULL" if low is not None else "1 = 1")
    return preds


def read_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 fetch_size: int = 10000, extra: Mapping[str, str] | None = None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    opts.update(extra or {})
    return opts


def slice_options(column: str, low, high, parts: int) -> dict[str, str]:
    """Options that slice a read between the column's lowest and highest value; none for an empty table.

    Rows outside the two values, or with NULL, fall into the first or last slice.
    """
    if low is None or high is None:
        return {}
    low, high = (str(int(v)) if isinstance(v, Decimal) else str(v) for v in (low, high))
    return {"partitionColumn": column, "lowerBound": low, "upperBound": high, "numPartitions": str(parts)}


def value_range(spark: SparkSession, opts: Mapping[str, str], column: str) -> tuple:
    """The lowest and highest value of a column, asked of the database."""
    asked = {k: v for k, v in opts.items() if k != "dbtable"}
    asked["query"] = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {opts['dbtable']}"
    return tuple(spark.read.format("jdbc").options(**asked).load().first())


def jdbc_read(spark: SparkSession, url: str, table: str, num_partitions: int = 8,
              bounds: tuple[str, str] | None = None, **conn) -> DataFrame:
    """Read one table in parallel slices and cast it to its declared schema.

    ``bounds`` are the lowest and highest value of the table's slice column
    (as text); without them they are asked of the database first. Text-keyed
    tables are sliced by predicates on the key's first character.
    """
    opts = read_options(url, table, **conn)
    column = SLICE_COLUMNS.get(table)
    if column:
        low, high = bounds or value_range(spark, opts, column)
        df = spark.read.format("jdbc").options(**opts, **slice_options(column, low, high, num_partitions)).load()
    else:
        props = {k: v for k, v in opts.items() if k not in ("url", "dbtable")}
        df = spark.read.jdbc(url, table, predicates=text_slices(TEXT_KEYS[table], num_partitions), properties=props)
    schema = SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 10000,
               num_partitions: int | None = None, **conn) -> None:
    """Write a table in parallel batches; ``overwrite`` truncates the target and keeps its definition."""
    writer = (df.write.format("jdbc").options(**read_options(url, table, **conn))
              .option("batchsize", batch_size).option("truncate", "true").mode(mode))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.save()


def export_tables(db: Mapping[str, DataFrame], url: str, tables: list[str] | None = None, **conn) -> list[str]:
    """Replace the database's plant tables with ``db``'s, parents first."""
    done = []
    for table in tables or SNAPSHOT_TABLES:
        jdbc_write(db[table], url, table, **conn)
        done.append(table)
    return done


def import_tables(spark: SparkSession, url: str, tables: list[str] | None = None, num_partitions: int = 8,
                  bounds: Mapping[str, tuple[str, str]] | None = None, **conn) -> dict[str, DataFrame]:
    """Read the plant tables from the database into typed DataFrames."""
    return {t: jdbc_read(spark, url, t, num_partitions, (bounds or {}).get(t), **conn)
            for t in tables or SNAPSHOT_TABLES}
