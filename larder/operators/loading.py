"""Validation of raw extracts before they become the typed plant tables.

Dates are truncated to the day on every table, exact copies collapse to one
row, and each remaining row is checked against the row rules of the
integrity report (not_null, too_long, not_positive), the table's key
(a key held by two remaining rows rejects both) and its foreign keys, which
must find an *accepted* parent row; a NULL key passes. Parents are validated
before their children so rejections cascade.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.integrity import _row_rules, rows_by_key, with_parent_flags
from larder.schema import DATE_COLUMNS, FOREIGN_KEYS, KEYS

# Load order: every parent before its children.
LOAD_ORDER = ["employees", "departments", "shifts", "recipes", "ingredients", "ingredients_in_recipes",
              "production", "workers_on_shifts"]

# The accepted tables each table's checks read: its foreign keys' parents, and for production
# the recipe rows that give a recipe its unit cost.
PARENTS = {t: sorted({fk.parent for fk in FOREIGN_KEYS if fk.child == t}
                     | ({"ingredients_in_recipes"} if t == "production" else set()))
           for t in LOAD_ORDER}


def truncate_dates(df: DataFrame, table: str) -> DataFrame:
    """The table with its date column as a DATE (time of day dropped, no zone applied)."""
    col = DATE_COLUMNS.get(table)
    if col is None:
        return df
    return df.select(*[F.to_date(c).alias(c) if c == col else F.col(c) for c in df.columns])


def validate(table: str, raw: DataFrame, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``raw`` (dates truncated) with ``_copies`` and ``rules``, the broken rules
    (empty when the row is accepted). ``accepted`` holds the already accepted parent tables."""
    given = truncate_dates(raw, table)
    flags = [F.when(cond, F.lit(name)) for name, cond in _row_rules(table)]
    flags.append(F.when(F.col("_key_rows") > 1, F.lit("duplicate_key")))
    costed = accepted["ingredients_in_recipes"].where(F.col("amount") > 0) if table == "production" else None
    rows, parent_flags = with_parent_flags(rows_by_key(given, table), {**accepted, table: given}, table, costed)
    rules = F.array_distinct(F.array_compact(F.array(*flags, *parent_flags)))
    return rows.select(*given.columns, "_copies", rules.alias("rules"))


def _load_sql() -> str:
    from larder.schema import SNAPSHOT_SCHEMAS, TEXT_LIMITS

    ctes, report = [], []
    for t in LOAD_ORDER:
        cols = [f.name for f in SNAPSHOT_SCHEMAS[t].fields]
        date_col = DATE_COLUMNS.get(t)
        sel = ", ".join(f"CAST({c} AS DATE) AS {c}" if c == date_col else c for c in cols)
        conds = []
        not_null = {"employees": ["name", "surname"], "ingredients": ["price_per_unit"],
                    "production": ["amount"]}.get(t, [])
        conds += [f"{c} IS NULL" for c in not_null]
        conds += [f"COALESCE(length({c}) > {n}, FALSE)" for tt, c, n in TEXT_LIMITS if tt == t]
        positive = {"ingredients": "price_per_unit", "ingredients_in_recipes": "amount",
                    "production": "amount"}.get(t)
        if positive:
            conds.append(f"COALESCE({positive} <= 0, FALSE)")
        conds.append("key_rows > 1")
        for fk in FOREIGN_KEYS:
            if fk.child != t:
                continue
            match = " AND ".join(f"p.{pc} = d.{c}" for c, pc in zip(fk.columns, fk.parent_columns))
            not_null_key = " AND ".join(f"d.{c} IS NOT NULL" for c in fk.columns)
            conds.append(f"({not_null_key} AND NOT EXISTS (SELECT 1 FROM {fk.parent}_ok p WHERE {match}))")
        if t == "production":
            conds.append("NOT EXISTS (SELECT 1 FROM ingredients_in_recipes_ok b WHERE b.recipe = d.recipe "
                         "AND b.amount > 0)")
        keys = ", ".join(KEYS[t])
        ctes.append(f"{t}_d AS (SELECT *, COUNT(*) OVER (PARTITION BY {keys}) AS key_rows FROM "
                    f"(SELECT DISTINCT {sel} FROM {t}))")
        ctes.append(f"{t}_flag AS (SELECT d.*, ({' OR '.join(conds)}) AS bad FROM {t}_d d)")
        ctes.append(f"{t}_ok AS (SELECT * FROM {t}_flag WHERE NOT bad)")
        report.append(f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read, "
                      f"(SELECT COUNT(*) FROM {t}_ok) AS rows_loaded, "
                      f"(SELECT COUNT(*) FROM {t}_flag WHERE bad) AS rows_rejected")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(report)


# The same results stated as SQL (DuckDB dialect): the load job's report.
LOAD_PLANT_TABLES_SQL = _load_sql()
