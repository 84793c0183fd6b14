"""Small operators on rows built here, including odd ones (NULLs, copies, times of day)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from larder.functions import concat_text, parse_date
from larder.operators import mutations, ordering
from larder.sources import Tables, load_rows


def test_concat_text_and_parse_date(spark):
    df = spark.createDataFrame([("a", None, "2017-01-02"), (None, "b", "01.04.2017"), ("x", "y", "junk")],
                               "p string, q string, d string")
    rows = df.select(concat_text("p", F.lit(" "), "q").alias("t"), parse_date("d").alias("d")).collect()
    assert [r["t"] for r in rows] == ["a ", " b", "x y"]
    assert [r["d"] for r in rows] == [dt.date(2017, 1, 2), dt.date(2017, 4, 1), None]


def test_number_rows_is_gapless_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    numbered = ordering.number_rows(df, [F.col("v").asc()], partitions=5).collect()
    assert sorted(r["row_num"] for r in numbered) == list(range(1, 5001))
    assert all(r["row_num"] == r["v"] + 1 for r in numbered)


def test_nth_row_positions_out_of_range_give_nothing(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    got = ordering.nth_row(df, [F.col("name").asc()], [0, 2, 3, 9]).collect()
    assert sorted((r["row_num"], r["name"]) for r in got) == [(2, "b"), (3, "c")]


def test_random_pick_ignores_row_order_and_split(spark):
    df = spark.range(0, 50).select(F.col("id").alias("id"), (F.col("id") % 3).alias("m"))
    a = ordering.random_pick(df.repartition(3), seed=9, k=4).collect()
    b = ordering.random_pick(df.orderBy(F.desc("id")).repartition(11), seed=9, k=4).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and len(a) == 4


def test_delete_rows_and_price_changes(spark):
    before = load_rows(spark, "ingredients", [{"name": "kasza", "price_per_unit": D("0.50")},
                                              {"name": "krew", "price_per_unit": D("10.50")}])
    after = load_rows(spark, "ingredients", [{"name": "kasza", "price_per_unit": D("1.90")},
                                             {"name": "krew", "price_per_unit": D("10.50")}])
    assert [r["message"] for r in mutations.price_changes(before, after).collect()] == [
        "Price of kasza has changed from 0.50 to 1.90"]
    keys = spark.createDataFrame([("kasza",), ("kasza",)], "name string")
    assert [r["name"] for r in mutations.delete_rows(before, keys, ["name"]).collect()] == ["krew"]


def test_previous_in_key_across_ranges(spark):
    # Made-up series: one key with many rows spread over many ranges, one key with a single row.
    rows = [("hot", s, s * 10) for s in range(1, 400, 3)] + [("cold", 50, 7)]
    df = spark.createDataFrame(rows, "k string, s long, v long")
    got = {(r["k"], r["s"]): (r["_previous"], r["_first_of_key"])
           for r in ordering.previous_in_key(df, "k", "s", "v", buckets=17).collect()}
    hot = sorted(s for k, s, _ in rows if k == "hot")
    assert got[("hot", hot[0])] == (None, True)
    assert all(got[("hot", b)] == (a * 10, False) for a, b in zip(hot, hot[1:]))
    assert got[("cold", 50)] == (None, True)


def test_price_intervals_follow_greatest_seq_across_ranges(spark):
    from larder.operators.changes import price_intervals
    # Made-up price history: seq 3 is made after seq 5, so seq 5's price stays in force.
    day = [dt.datetime(2027, 1, d) for d in (1, 5, 9, 20)]
    rows = [(1, "kasza", D("1.00"), day[0]), (5, "kasza", D("5.00"), day[1]),
            (3, "kasza", D("3.00"), day[2]), (7, "kasza", D("7.00"), day[3]), (2, "krew", D("2.00"), day[1])]
    df = spark.createDataFrame(rows, "seq long, name string, price_per_unit decimal(6,2), changed_at timestamp_ntz")
    got = sorted(tuple(r) for r in price_intervals(df, ranges=4).collect())
    assert got == [("kasza", day[0], day[1], D("1.00")), ("kasza", day[1], day[2], D("5.00")),
                   ("kasza", day[2], day[3], D("5.00")), ("kasza", day[3], None, D("7.00")),
                   ("krew", day[1], None, D("2.00"))]
