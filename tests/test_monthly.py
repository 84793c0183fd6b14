"""Published months with their statistics, and forecasts per period."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import monthly, patterns
from tests.brute import read_rows


def test_adding_a_month_reads_and_writes_only_that_month(spark, sf0001, tmp_path):
    columns = {t: c for t, c in monthly.FACTS.items()}
    whole = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in columns}
    cut = dt.datetime(2026, 11, 1)
    at_once, bit_by_bit = str(tmp_path / "once"), str(tmp_path / "months")
    monthly.publish(whole, at_once)
    monthly.publish({t: df.where(F.col(columns[t]) < F.lit(cut)) for t, df in whole.items()}, bit_by_bit)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "months").rglob("*.parquet")}
    monthly.publish(whole, bit_by_bit)
    assert before and all(p.stat().st_mtime_ns == at for p, at in before.items())
    assert sorted(monthly.published_statistics(spark, bit_by_bit).collect()) == sorted(
        monthly.published_statistics(spark, at_once).collect())
    one = monthly.published(spark, at_once, "production").where(F.col("month") == F.lit(cut.date()))
    assert len(one.inputFiles()) > 0 and "PartitionFilters: [isnotnull(month" in one._jdf.queryExecution().toString()


def test_forecasts(spark, sf001):
    got = [tuple(r) for r in patterns.production_forecast({"production": spark.read.parquet(f"{sf001}/production.parquet")}).collect()]
    made = [(r["recipe"], r["shift_date"].date(), r["amount"]) for r in read_rows(sf001, "production") if r["amount"] and r["amount"] > 0]
    last = max(d for _, d, _ in made)
    totals, first = defaultdict(Decimal), {}
    for recipe, d, amount in made:
        ago = (last - d).days // 28
        totals[recipe, ago] += amount
        first[recipe] = max(first.get(recipe, 0), ago)
    want = {(recipe, last - dt.timedelta(28 * (ago + 1) - 1)): totals[recipe, ago] if ago >= 0 else None
            for recipe in first for ago in range(-1, min(13, first[recipe]))}
    assert {r[:2]: r[2] for r in got} == want and all(r[3] >= 0 for r in got) and len(got) == len(want)
    ours = naive = 0.0
    for recipe, start, actual, forecast in got:
        if actual is not None:
            ago = (last - start).days // 28
            ours += abs(forecast - float(actual))
            naive += abs(float(totals[recipe, ago + 1] - actual))
    assert ours < naive
