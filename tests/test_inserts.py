"""The insert job on a few existing and arriving rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from larder.plans.inserts import RejectedRows, insert_rows
from larder.schema import SNAPSHOT_SCHEMAS
from larder.sources import write_table

NIGHT = dt.datetime(2025, 1, 2, 22, 0)
DAY = dt.date(2025, 1, 2)
EXISTING = {
    "employees": [(2**53 + 1, "Ann", "Lee", None)],
    "departments": [(4, "Packing", None)],
    "recipes": [("ham",), ("bare",), ("pie",)],
    "ingredients": [("salt", Decimal("1.00"))],
    "ingredients_in_recipes": [("ham", "salt", Decimal("1.00")), ("pie", "salt", Decimal("1.00"))],
    "shifts": [(NIGHT, 4, None)],
    "production": [(NIGHT, 4, "ham", Decimal("5.00"))],
    "workers_on_shifts": [],
}


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("plant"))
    for name, rows in EXISTING.items():
        write_table(spark.createDataFrame(rows, SNAPSHOT_SCHEMAS[name]), folder, name)
    return folder


def arriving(spark, batches):
    return {
        "employees": spark.createDataFrame(
            [(9, "Bo", "Ek", None), (3, "Cy", "Fox", "1"), (5, None, "Ash", None), (6, "x" * 33, "Ash", None)],
            "source long, name string, surname string, phone string"),
        "departments": spark.createDataFrame([(1, "A", 2**53 + 1), (2, "B", 7), (3, None, None)],
                                             "source long, name string, manager long"),
        "production": spark.createDataFrame(
            batches, "source long, shift_date date, department long, recipe string, amount decimal(6,2)"),
    }


def test_every_arriving_row_gets_its_id_or_reason(spark, plant, tmp_path):
    one = Decimal("1.00")
    batches = [(1, DAY, 4, "ham", one), (2, DAY, 4, "pie", Decimal("0.00")), (3, DAY, 4, "pie", one),
               (4, DAY, 4, "pie", one), (5, DAY, 4, "bare", one), (6, DAY, 5, "pie", one), (7, None, 4, "pie", one)]
    rows = insert_rows(spark, plant, arriving(spark, batches), out=str(tmp_path)).collect()
    got = {(r.table_name, r.source): r.id or r.reason for r in rows}
    assert len(rows) == len(got) == 14
    top = 2**53 + 1
    assert got == {
        ("employees", 3): top + 1, ("employees", 9): top + 2, ("employees", 5): "not_null",
        ("employees", 6): "too_long", ("departments", 1): 5, ("departments", 2): "orphan", ("departments", 3): 6,
        ("production", 1): "duplicate_key", ("production", 2): "not_positive", ("production", 3): None,
        ("production", 4): "duplicate_key", ("production", 5): "no_ingredients", ("production", 6): "orphan",
        ("production", 7): "not_null"}
    assert spark.read.parquet(f"{tmp_path}/production.parquet").count() == 2
    assert spark.read.parquet(f"{tmp_path}/employees.parquet").count() == 3
    assert spark.read.parquet(f"{tmp_path}/quarantine/production.parquet").count() == 6


def test_all_or_nothing_writes_no_table(spark, plant, tmp_path):
    with pytest.raises(RejectedRows):
        insert_rows(spark, plant, arriving(spark, []), out=str(tmp_path), all_or_nothing=True)
    assert os.listdir(tmp_path) == []
