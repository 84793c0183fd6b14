"""The seq-ordered merges against a plain sequential replay over the whole tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from larder.operators.merge import ASSIGNMENT_MERGE, merge_changes
from larder.schema import SCHEMAS
from tests.brute import replay


def odd_feed(spark, folder: str, table: str):
    """A table and a made-up feed with a NULL in each column of an after image, missing images and unknown ops."""
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    fields = [f.name for f in rows.schema.fields]
    sample = [r.asDict() for r in rows.dropna().dropDuplicates(["shift_date"]).orderBy("shift_date").limit(8).collect()]
    fresh = [{**r, "department": 99_000 + i} | ({"employee": 99_000 + i} if "employee" in r else {})
             for i, r in enumerate(sample)]
    changes = [("I", None, {**fresh[0], c: None}) for c in fields] + [("U", sample[1], {**fresh[1], c: None}) for c in fields]
    changes += [("I", None, None), ("U", None, fresh[2]), ("U", sample[2], None), ("D", None, None), ("X", sample[3], fresh[3]),
                (None, sample[3], fresh[3]), ("D", {**sample[3], "department": None}, None), ("I", None, fresh[4]),
                ("I", None, fresh[4]), ("D", fresh[4], None), ("I", None, fresh[4]), ("U", sample[5], fresh[5])]
    return rows, changes


def test_rows_moved_along_chains_of_keys_with_redelivered_changes(spark):
    """Made-up assignments that change hands several times, each change delivered twice, with some that must fail."""
    day = dt.datetime(2027, 1, 4)
    people = [{"employee": 10 * i, "shift_date": day, "department": i} for i in range(40)]
    changes = []
    for step in range(6):  # to the next employee; every fifth finds that one taken
        for i in range(40):
            before = {"employee": 10 * i + step, "shift_date": day, "department": i}
            changes.append(("U", before, {**before, "employee": 10 * (i + 1) if i % 5 == step else 10 * i + step + 1}))
    changes += [("D", {"employee": 10 * i + 6, "shift_date": day, "department": i}, None) for i in range(0, 40, 2)]
    feed = [{"seq": n, "op": op, "before": b, "after": a, "changed_at": day} for n, (op, b, a) in enumerate(changes)]
    columns = ["employee", "shift_date", "department"]
    expected, rejected = replay(people, feed, columns, ["employee", "shift_date"], False)
    merged = merge_changes(spark.createDataFrame(people, SCHEMAS["workers_on_shifts"]),
                           spark.createDataFrame(feed + feed[::-1], SCHEMAS["assignment_changes"]), ASSIGNMENT_MERGE).collect()
    assert Counter(tuple(r[c] for c in columns) for r in merged if r["_kind"] == "row") == expected
    assert sorted((r["seq"], r["reason"]) for r in merged if r["_kind"] == "rejected") == sorted(rejected.items())
    assert {"not_found", "duplicate_key"} == set(rejected.values())
