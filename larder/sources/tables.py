"""Parquet tables with declared schemas.

A ``Tables`` object maps table names to DataFrames. Tables read from a folder
are scanned lazily, so a job only touches the files it uses and Catalyst can
push filters and column pruning into each scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schema import SCHEMAS
from larder.session import work_dir


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Full scan of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name))


class Tables(Mapping):
    """Name -> DataFrame, read on first use from ``path`` or given directly."""

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = set(self._frames)
        if self.path is not None:
            names |= set(SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, for snapshot-in, snapshot-out jobs."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.path, merged)


def read_tables(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def write_table(df: DataFrame, path: str, name: str, mode: str = "overwrite") -> str:
    """Write one table as Parquet and return its location."""
    target = table_path(path, name)
    df.write.mode(mode).parquet(target)
    return target


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the session's shared working folder, and read again."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_tables(db: Mapping[str, DataFrame], path: str, names: Iterable[str] | None = None) -> dict[str, str]:
    """Create or replace the given tables (all of ``db`` by default) under ``path``."""
    return {name: write_table(db[name], path, name) for name in (names or list(db))}


def load_rows(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Literal rows for one table; omitted columns are NULL, extra keys are an error."""
    schema = SCHEMAS[name]
    unknown = {k for row in rows for k in row} - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"unknown columns for {name}: {sorted(unknown)}")
    data = [tuple(row.get(f) for f in schema.fieldNames()) for row in rows]
    return spark.createDataFrame(data, schema)


def scan_table(db: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Full scan of one table, as the listing reports do."""
    return db[name].select(*[F.col(c) for c in db[name].columns])
