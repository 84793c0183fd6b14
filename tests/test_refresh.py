"""Jobs that bring several tables up to date: the whole refresh, name repairs and written shift costs."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators.costing import SHIFT_COST_SQL
from larder.operators.ledger import with_running_total
from tests.oracle import duck


def shift_costs(path: str, **tables: str) -> dict:
    """Every shift's cost by SQL, with some tables read from elsewhere."""
    con = duck(path)
    for name, at in tables.items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{at}/{name}.parquet/*.parquet')")
    return {r[:2]: r[2] for r in con.execute(SHIFT_COST_SQL).fetchall()}


def plain(name: str) -> str:
    return unicodedata.normalize("NFD", unicodedata.normalize("NFC", name.strip()).lower())


def test_running_total_of_a_busy_shift(spark):
    """Made-up postings, most of them to one shift and some at the same instant."""
    day = dt.date(2027, 1, 1)
    rows = [(day, i % 7 and 1 or i % 3, "ab"[i % 2], i, dt.datetime(2027, 1, 1) + dt.timedelta(hours=i * 7919 % 1500 // 2),
             Decimal(i % 11 - 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "shift_date date, department long, feed string, seq long, changed_at timestamp_ntz, amount decimal(18,2)")
    total, want = defaultdict(Decimal), {}
    for r in sorted(rows, key=lambda r: (r[4], r[2], r[3])):
        total[r[1]] += r[5]
        want[r[3]] = total[r[1]]
    assert {r["seq"]: r["running_total"] for r in with_running_total(df.withColumn("x", F.lit(1))).collect()} == want
