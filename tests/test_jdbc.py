"""JDBC slicing: the read predicates cover every key exactly once (no database server is contacted;
the predicates are evaluated by DuckDB in this process)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from larder.sources.jdbc import read_options, slice_options, text_slices


def test_text_slices_cover_each_value_once():
    preds = text_slices("recipe", 6)
    assert len(preds) == 6
    # Made-up keys for the test, including odd ones: empty text, symbols, accents, digits, NULL.
    values = ["", " lead", "0", "9z", "Z", "a", "house sausage classic", "żurek", "~", None]
    con = duckdb.connect()
    con.execute("CREATE TABLE keys (recipe VARCHAR)")
    con.executemany("INSERT INTO keys VALUES (?)", [(v,) for v in values])
    hits = " + ".join(f"CAST(COALESCE({p}, FALSE) AS INTEGER)" for p in preds)
    counts = con.execute(f"SELECT recipe, {hits} FROM keys").fetchall()
    assert all(n == 1 for _, n in counts), counts


def test_credentials_only_when_given():
    assert "password" not in read_options("jdbc:x", "employees")
    opts = read_options("jdbc:x", "employees", user="u", password="p")
    assert opts["user"] == "u" and opts["password"] == "p" and opts["dbtable"] == "employees"


def test_slices_span_the_columns_values():
    assert slice_options("id", None, None, 8) == {}
    assert slice_options("id", Decimal("1.0000000000"), Decimal("9007199254740997"), 4) == {
        "partitionColumn": "id", "lowerBound": "1", "upperBound": "9007199254740997", "numPartitions": "4"}
    days = slice_options("shift_date", dt.datetime(2024, 1, 1), dt.datetime(2026, 12, 31, 22, 5), 8)
    assert (days["lowerBound"], days["upperBound"]) == ("2024-01-01 00:00:00", "2026-12-31 22:05:00")
