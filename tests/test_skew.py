"""One key holding over a third of all rows: the key-heavy queries still match SQL exactly."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.operators import  loading
from larder.plans import load as load_jobs
from larder.schema import ALL_TABLES
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def skewed(sf0001, tmp_path_factory):
    """The smallest tables, with production given one hot key: made-up batches of the house
    recipe on one shift (varying amounts, some exact copies), as many as all other rows together."""
    folder = tmp_path_factory.mktemp("skewed")
    for name in ALL_TABLES:
        shutil.copyfile(f"{sf0001}/{name}.parquet", folder / f"{name}.parquet")
    prod = pq.read_table(f"{sf0001}/production.parquet")
    n = prod.num_rows
    hot = pa.table({
        "shift_date": pa.array([dt.datetime(2025, 3, 3, 0, 0)] * n, pa.timestamp("us")),
        "department": pa.array([1] * n, pa.int64()),
        "recipe": pa.array(["house sausage classic"] * n),
        "amount": pa.array([Decimal(f"{(i % 50) + 1}.25") for i in range(n)], pa.decimal128(6, 2)),
    }).cast(prod.schema)
    pq.write_table(pa.concat_tables([prod, hot]), folder / "production.parquet")
    return str(folder)


def test_hot_key_load(spark, skewed, tmp_path):
    assert_same_rows(load_jobs.load_plant_tables(spark, skewed, out=str(tmp_path / "load")), duck(skewed),
                     loading.LOAD_PLANT_TABLES_SQL)
