"""Delete, update and id-assignment jobs: read the snapshot, write the new one.

Each job writes its new snapshot tables and its report under ``out`` and
returns the main result read back from what it wrote.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from larder.operators import mutations
from larder.plans._output import output_dir
from larder.sources import read_tables, write_table


def _write_all(spark: SparkSession, parts: dict[str, DataFrame], target: str, main: str,
               reports: Iterable[str] = ()) -> DataFrame:
    for name, df in parts.items():
        folder = f"{target}/report" if name in reports else target
        write_table(df, folder, name)
    folder = f"{target}/report" if main in reports else target
    return spark.read.parquet(f"{folder}/{main}.parquet")


def delete_blockers(spark: SparkSession, path: str) -> DataFrame:
    return mutations.delete_blockers(read_tables(spark, path))


def delete_departments_by_name(spark: SparkSession, path: str, names: Iterable[str] = ("Packing",),
                               out: str | None = None) -> DataFrame:
    parts = mutations.delete_departments_by_name(read_tables(spark, path), names)
    target = output_dir(spark, "delete_departments_by_name", out)
    return _write_all(spark, parts, target, "departments", reports=("refused",))


def delete_employees_set_null(spark: SparkSession, path: str, ids: Iterable[int] = (1,),
                              out: str | None = None) -> DataFrame:
    parts = mutations.delete_employees_set_null(read_tables(spark, path), ids)
    target = output_dir(spark, "delete_employees_set_null", out)
    return _write_all(spark, parts, target, "report", reports=("report",))


def delete_ingredients_cascade(spark: SparkSession, path: str, names: Iterable[str] = ("salt",),
                               out: str | None = None) -> DataFrame:
    parts = mutations.delete_ingredients_cascade(read_tables(spark, path), names)
    target = output_dir(spark, "delete_ingredients_cascade", out)
    return _write_all(spark, parts, target, "report", reports=("report",))


def delete_recipes_cascade(spark: SparkSession, path: str, names: Iterable[str] = ("house sausage classic",),
                           out: str | None = None) -> DataFrame:
    parts = mutations.delete_recipes_cascade(read_tables(spark, path), names)
    target = output_dir(spark, "delete_recipes_cascade", out)
    return _write_all(spark, parts, target, "report", reports=("report",))


def update_department_managers(spark: SparkSession, path: str, managers: Mapping[int, int | None] | None = None,
                               out: str | None = None) -> DataFrame:
    parts = mutations.update_department_managers(read_tables(spark, path), managers)
    target = output_dir(spark, "update_department_managers", out)
    return _write_all(spark, parts, target, "departments", reports=("refused",))


def assign_employee_ids(spark: SparkSession, path: str, last_id: int = 0, out: str | None = None) -> DataFrame:
    """Arriving employees get ids last_id+1..last_id+n; the new high-water mark is stored."""
    parts = mutations.assign_ids(read_tables(spark, path)["employees"], last_id)
    target = output_dir(spark, "assign_employee_ids", out)
    return _write_all(spark, {"employees": parts["rows"], "high_water_mark": parts["high_water_mark"]},
                      target, "employees")


def assign_department_ids(spark: SparkSession, path: str, last_id: int = 0, out: str | None = None) -> DataFrame:
    parts = mutations.assign_ids(read_tables(spark, path)["departments"], last_id)
    target = output_dir(spark, "assign_department_ids", out)
    return _write_all(spark, {"departments": parts["rows"], "high_water_mark": parts["high_water_mark"]},
                      target, "departments")


def department_maintenance(spark: SparkSession, path: str) -> DataFrame:
    return mutations.department_maintenance(read_tables(spark, path))
