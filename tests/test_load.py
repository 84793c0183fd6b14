"""The load job against a row-by-row restatement of its rules."""

from __future__ import annotations

import pytest

from larder.plans._output import RejectedRows
from larder.plans.load import load_plant_tables
from tests.brute import load


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_load_counts_match_plain_check(spark, request, tmp_path, tables):
    path = request.getfixturevalue(tables)
    out = str(tmp_path / "load")
    report = {r["table_name"]: (r["rows_read"], r["rows_loaded"], r["rows_rejected"])
              for r in load_plant_tables(spark, path, out=out).collect()}
    assert report == load(path)
    for table, (_, loaded, rejected) in report.items():
        assert spark.read.parquet(f"{out}/{table}.parquet").count() == loaded
        assert spark.read.parquet(f"{out}/quarantine/{table}.parquet").count() == rejected


def test_rerun_leaves_same_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "load")
    first = sorted(load_plant_tables(spark, sf0001, out=out).collect())
    rows = sorted(spark.read.parquet(f"{out}/production.parquet").collect())
    second = sorted(load_plant_tables(spark, sf0001, out=out).collect())
    assert first == second
    assert rows == sorted(spark.read.parquet(f"{out}/production.parquet").collect())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_load_report_matches_sql(spark, request, tmp_path, tables):
    from larder.operators.loading import LOAD_PLANT_TABLES_SQL
    from tests.oracle import assert_same_rows, duck
    path = request.getfixturevalue(tables)
    assert_same_rows(load_plant_tables(spark, path, out=str(tmp_path / "load")), duck(path), LOAD_PLANT_TABLES_SQL)


def test_all_or_nothing_load(spark, sf0001, tmp_path):
    out = tmp_path / "load"
    with pytest.raises(RejectedRows, match="production"):
        load_plant_tables(spark, sf0001, out=str(out), all_or_nothing=True)
    assert not out.exists()
    # The accepted rows of an ordinary load break no rule, so they load whole.
    load_plant_tables(spark, sf0001, out=str(tmp_path / "clean"))
    report = load_plant_tables(spark, str(tmp_path / "clean"), out=str(out), all_or_nothing=True).collect()
    assert all(r["rows_rejected"] == 0 for r in report)
    for r in report:
        assert spark.read.parquet(f"{out}/{r['table_name']}.parquet").count() == r["rows_loaded"]
