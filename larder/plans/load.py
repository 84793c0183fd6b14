"""The load job: raw extracts in, validated typed tables and a quarantine out."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.loading import LOAD_ORDER, PARENTS, validate
from larder.plans._output import RejectedRows, output_dir
from larder.sources import read_tables, write_table
from larder.sources.tables import stored


def load_plant_tables(spark: SparkSession, path: str, out: str | None = None,
                      all_or_nothing: bool = False) -> DataFrame:
    """Read the eight raw tables with their declared schemas, validate them parent-first, write
    the accepted rows as typed tables under ``out`` and the rejected distinct rows, with their
    rule names, under ``out/quarantine``. Returns table_name, rows_read, rows_loaded, rows_rejected.

    A table is validated as soon as its parents are accepted; tables whose parents are done run
    as concurrent Spark jobs. Each table's checked rows are stored once in the shared working folder
    for its two writes and its counts, and its accepted rows are read back from the written table,
    which cuts the lineage before the children join against them; a lost executor only recomputes its
    own partitions. Rerunning with the same ``out`` rewrites the same tables.

    With ``all_or_nothing`` the tables are checked in a folder of their own first: one rejected
    row raises RejectedRows and nothing is written under ``out``.
    """
    raw = read_tables(spark, path)
    target = output_dir(spark, "load_plant_tables", None if all_or_nothing else out)
    accepted: dict[str, DataFrame] = {}
    futures: dict[str, Future] = {}

    def load_one(table: str) -> tuple:
        for parent in PARENTS[table]:
            futures[parent].result()
        checked = stored(validate(table, raw[table], accepted), "checked_rows")
        clean = checked.where(F.size("rules") == 0).drop("_copies", "rules")
        written = spark.read.parquet(write_table(clean, target, table))
        write_table(checked.where(F.size("rules") > 0), f"{target}/quarantine", table)
        counts = checked.agg(
            F.sum("_copies").alias("rows_read"),
            F.count_if(F.size("rules") == 0).alias("rows_loaded"),
            F.count_if(F.size("rules") > 0).alias("rows_rejected")).collect()[0]
        accepted[table] = written
        return (table, *[int(counts[c] or 0) for c in ("rows_read", "rows_loaded", "rows_rejected")])

    with ThreadPoolExecutor(max_workers=len(LOAD_ORDER)) as pool:
        for table in LOAD_ORDER:
            futures[table] = pool.submit(load_one, table)
        stats = [futures[t].result() for t in LOAD_ORDER]
    if all_or_nothing:
        bad = [f"{table} ({rejected})" for table, _, _, rejected in stats if rejected]
        if bad:
            raise RejectedRows(f"Rejected rows in {', '.join(bad)}; nothing was loaded")
        target = output_dir(spark, "load_plant_tables", out)
        for table, rows in accepted.items():
            write_table(rows, target, table)
    report = spark.createDataFrame(stats, "table_name string, rows_read long, rows_loaded long, rows_rejected long")
    return spark.read.parquet(write_table(report, f"{target}/report", "load_report"))
