"""The insert job: arriving rows in, new snapshot tables and a quarantine out."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.inserts import CHECKS, with_new_ids
from larder.plans._output import RejectedRows, output_dir
from larder.sources import read_tables, write_table


def insert_rows(spark: SparkSession, path: str, arriving: Mapping[str, DataFrame], out: str | None = None,
                all_or_nothing: bool = False) -> DataFrame:
    """Add ``arriving`` rows of employees, departments and production to the tables of ``path``.

    Writes the new tables under ``out`` and rejected rows with their reason under ``out/quarantine``.
    With ``all_or_nothing`` one rejected row raises RejectedRows and no table is written.
    Returns table_name, source, id (NULL for batches and rejected rows) and reason of every arriving row.
    """
    db = read_tables(spark, path)
    staging = output_dir(spark, "insert_rows_checked")
    checked = {t: spark.read.parquet(write_table(CHECKS[t](db, rows), staging, t)) for t, rows in arriving.items()}
    if all_or_nothing:
        bad = [t for t, rows in checked.items() if not rows.where(F.col("reason").isNotNull()).isEmpty()]
        if bad:
            raise RejectedRows(f"Rejected rows for {', '.join(bad)}; nothing was inserted")
    target = output_dir(spark, "insert_rows", out)
    verdicts = []
    for table, rows in checked.items():
        rejected = rows.where(F.col("reason").isNotNull())
        write_table(rejected, f"{target}/quarantine", table)
        if "id" in db[table].columns:
            accepted = spark.read.parquet(write_table(with_new_ids(rows, db[table]), staging, f"{table}_accepted"))
        else:
            accepted = rows.where(F.col("reason").isNull()).withColumn("id", F.lit(None).cast("long"))
        added = accepted.select(*[F.col(f.name).cast(f.dataType) for f in db[table].schema.fields])
        write_table(db[table].unionByName(added), target, table)
        verdicts += [v.select(F.lit(table).alias("table_name"), "source", "id", "reason")
                     for v in (accepted, rejected.withColumn("id", F.lit(None).cast("long")))]
    return reduce(DataFrame.unionByName, verdicts)
