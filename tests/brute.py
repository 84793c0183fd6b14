"""Plain sequential replays of the change feeds, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq


def _day(v):
    return v.date() if isinstance(v, dt.datetime) else v


def read_rows(path: str, table: str) -> list[dict]:
    return pq.read_table(f"{path}/{table}.parquet").to_pylist()


def replay(snapshot: list[dict], feed: list[dict], columns: list[str], key: list[str],
           check_amount: bool) -> tuple[Counter, dict[int, str]]:
    """Final multiset of rows (dates as days) and the rejected seqs with the reason."""
    def as_row(d):
        return tuple(_day(d[c]) if c == "shift_date" else d[c] for c in columns)

    idx = [columns.index(k) for k in key]

    def key_of(row):
        return tuple(row[i] for i in idx)

    rows = Counter(as_row(r) for r in snapshot)
    keys = Counter(key_of(r) for r in rows.elements())
    once = {c["seq"]: c for c in feed}
    rejected = {}
    for seq in sorted(once):
        c = once[seq]
        op, before, after = c["op"], c["before"], c["after"]
        b = as_row(before) if before else None
        a = as_row(after) if after else None
        if op not in ("I", "U", "D") or op != "I" and b is None or op != "D" and a is None:
            rejected[seq] = "malformed"
        elif a is not None and None in a:
            rejected[seq] = "not_null"
        elif a is not None and check_amount and after["amount"] <= 0:
            rejected[seq] = "not_positive"
        elif op != "I" and rows[b] == 0:
            rejected[seq] = "not_found"
        elif op != "D" and keys[key_of(a)] - (op == "U" and key_of(b) == key_of(a)) > 0:
            rejected[seq] = "duplicate_key"
        if seq in rejected:
            continue
        if op in ("U", "D"):
            rows[b] -= 1
            keys[key_of(b)] -= 1
        if op in ("I", "U"):
            rows[a] += 1
            keys[key_of(a)] += 1
    return +rows, rejected


# Declared text limits and row rules of the load, restated for the plain check.
LIMITS = {"employees": {"name": 32, "surname": 32, "phone": 16}, "departments": {"name": 32},
          "ingredients": {"name": 256}, "recipes": {"name": 32},
          "ingredients_in_recipes": {"recipe": 32, "ingredient": 32}, "production": {"recipe": 32}}
REQUIRED = {"employees": ["name", "surname"], "ingredients": ["price_per_unit"], "production": ["amount"]}
POSITIVE = {"ingredients": "price_per_unit", "ingredients_in_recipes": "amount", "production": "amount"}
KEYS = {"employees": ["id"], "departments": ["id"], "ingredients": ["name"], "recipes": ["name"],
        "shifts": ["date_of_shift", "department"], "ingredients_in_recipes": ["recipe", "ingredient"],
        "production": ["shift_date", "department", "recipe"], "workers_on_shifts": ["shift_date", "employee"]}
PARENTS = {"departments": [(["manager"], "employees", ["id"])],
           "shifts": [(["department"], "departments", ["id"])],
           "ingredients_in_recipes": [(["recipe"], "recipes", ["name"]), (["ingredient"], "ingredients", ["name"])],
           "production": [(["recipe"], "recipes", ["name"]),
                          (["shift_date", "department"], "shifts", ["date_of_shift", "department"])],
           "workers_on_shifts": [(["employee"], "employees", ["id"]),
                                 (["shift_date", "department"], "shifts", ["date_of_shift", "department"])]}
ORDER = ["employees", "departments", "shifts", "recipes", "ingredients", "ingredients_in_recipes",
         "production", "workers_on_shifts"]


def load(path: str) -> dict[str, tuple[int, int, int]]:
    """table -> (rows_read, rows_loaded, rows_rejected) of the load job, computed row by row."""
    accepted: dict[str, list[dict]] = {}
    result = {}
    for t in ORDER:
        raw = [{k: _day(v) for k, v in r.items()} for r in read_rows(path, t)]
        cols = list(raw[0].keys()) if raw else []
        distinct = {tuple(r[c] for c in cols): r for r in raw}
        keys = Counter(tuple(r[c] for c in KEYS[t]) for r in distinct.values())
        parent_keys = {p: {tuple(r[c] for c in pc) for r in accepted[p]}
                       for _, p, pc in PARENTS.get(t, [])}
        costed = {r["recipe"] for r in accepted.get("ingredients_in_recipes", [])
                  if r["amount"] is not None and r["amount"] > 0}
        good = []
        for r in distinct.values():
            bad = any(r[c] is None for c in REQUIRED.get(t, []))
            bad |= any(r[c] is not None and len(r[c]) > n for c, n in LIMITS.get(t, {}).items())
            pos = POSITIVE.get(t)
            bad |= pos is not None and r[pos] is not None and r[pos] <= 0
            bad |= keys[tuple(r[c] for c in KEYS[t])] > 1
            for cc, p, _ in PARENTS.get(t, []):
                k = tuple(r[c] for c in cc)
                bad |= None not in k and k not in parent_keys[p]
            bad |= t == "production" and r["recipe"] not in costed
            if not bad:
                good.append(r)
        accepted[t] = good
        result[t] = (len(raw), len(good), len(distinct) - len(good))
    return result
