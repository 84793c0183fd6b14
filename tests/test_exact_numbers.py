"""Ids and sequence numbers stay exact however large the table or the values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder.operators.merge import ASSIGNMENT_MERGE, merge_changes
from larder.operators.mutations import assign_ids
from larder.operators.ordering import nth_row

BIG = 2 ** 53


def test_assigned_ids_have_no_gaps(spark, tmp_path):
    people = spark.range(30_000).select(((F.col("id") * 7919) % 30_011).alias("id"),
                                        F.concat(F.lit("name"), F.col("id")).alias("name"), F.rand(3).alias("phone"))
    path = str(tmp_path / "people")
    assign_ids(people, last_id=500)["rows"].write.parquet(path)
    rows = spark.read.parquet(path).orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(501, 30_501))
    supplied = [r["supplied_id"] for r in rows]
    assert supplied == sorted(supplied)


def test_nth_row_of_a_table_with_other_columns(spark):
    table = spark.range(20_000).select((19_999 - F.col("id")).alias("k"), F.rand(1).alias("other"))
    assert sorted(r["k"] for r in nth_row(table, [F.col("k")], (1, 777, 20_000)).collect()) == [0, 776, 19_999]


def test_merge_keeps_large_integers(spark):
    day = dt.datetime(2027, 1, 5)
    held = spark.createDataFrame([(BIG + 5, day, 1), (BIG + 7, day, None)],
                                 "employee long, shift_date timestamp_ntz, department long")
    image = "struct<employee:long,shift_date:timestamp_ntz,department:long>"
    feed = spark.createDataFrame([
        (BIG + 1, "U", (BIG + 5, day, 1), (BIG + 5, day, BIG + 3)),
        (BIG + 3, "D", (BIG + 9, day, 1), None),  # no such row
        (BIG + 5, "I", None, (BIG + 7, day, 4)),  # already on a shift that day
        (BIG + 7, "I", None, (BIG + 11, day, None)),
    ], f"seq long, op string, before {image}, after {image}")
    out = merge_changes(held, feed, ASSIGNMENT_MERGE).collect()
    assert {(r["employee"], r["department"]) for r in out if r["_kind"] == "row"} == {
        (BIG + 5, BIG + 3), (BIG + 7, None)}
    assert {r["seq"] for r in out if r["_kind"] == "rejected"} == {BIG + 3, BIG + 5, BIG + 7}
