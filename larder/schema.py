"""Declared schemas and constraint metadata of the plant tables.

Every table is read with its declared StructType, never inferred. Dates of the
raw extracts are ``TIMESTAMP_NTZ`` (a wall-clock time with no zone); money and
amounts are exact decimals. The constraint metadata below drives the integrity
jobs, so a rule is declared once and checked everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(6, 2)
SHIFT_COST = T.DecimalType(8, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEES = _struct(("id", T.LongType()), ("name", T.StringType()), ("surname", T.StringType()),
                    ("phone", T.StringType()))
INGREDIENTS = _struct(("name", T.StringType()), ("price_per_unit", MONEY))
DEPARTMENTS = _struct(("id", T.LongType()), ("name", T.StringType()), ("manager", T.LongType()))
RECIPES = _struct(("name", T.StringType()))
SHIFTS = _struct(("date_of_shift", TS), ("department", T.LongType()), ("cost", SHIFT_COST))
INGREDIENTS_IN_RECIPES = _struct(("recipe", T.StringType()), ("ingredient", T.StringType()),
                                 ("amount", MONEY))
PRODUCTION = _struct(("shift_date", TS), ("department", T.LongType()), ("recipe", T.StringType()),
                     ("amount", MONEY))
WORKERS_ON_SHIFTS = _struct(("employee", T.LongType()), ("shift_date", TS),
                            ("department", T.LongType()))

PRODUCTION_CHANGES = _struct(("seq", T.LongType()), ("op", T.StringType()), ("before", PRODUCTION),
                             ("after", PRODUCTION), ("changed_at", TS))
ASSIGNMENT_CHANGES = _struct(("seq", T.LongType()), ("op", T.StringType()),
                             ("before", WORKERS_ON_SHIFTS), ("after", WORKERS_ON_SHIFTS),
                             ("changed_at", TS))
PRICE_UPDATES = _struct(("seq", T.LongType()), ("name", T.StringType()), ("price_per_unit", MONEY),
                        ("changed_at", TS))

# The eight snapshot tables in load order: parents before children.
SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "shifts": SHIFTS,
    "recipes": RECIPES,
    "ingredients": INGREDIENTS,
    "ingredients_in_recipes": INGREDIENTS_IN_RECIPES,
    "production": PRODUCTION,
    "workers_on_shifts": WORKERS_ON_SHIFTS,
}
FEED_SCHEMAS: dict[str, T.StructType] = {
    "production_changes": PRODUCTION_CHANGES,
    "assignment_changes": ASSIGNMENT_CHANGES,
    "price_updates": PRICE_UPDATES,
}
SCHEMAS: dict[str, T.StructType] = {**SNAPSHOT_SCHEMAS, **FEED_SCHEMAS}

# Reporting order of the eight tables (as the schema declares them).
SNAPSHOT_TABLES = ["employees", "departments", "ingredients", "recipes", "ingredients_in_recipes",
                   "shifts", "production", "workers_on_shifts"]
ALL_TABLES = SNAPSHOT_TABLES + list(FEED_SCHEMAS)

# Date columns, compared as days (time of day dropped) wherever keys are matched.
DATE_COLUMNS = {"shifts": "date_of_shift", "production": "shift_date",
                "workers_on_shifts": "shift_date"}

# NOT NULL columns of the DDL.
NOT_NULL = {
    "employees": ["id", "name", "surname"],
    "ingredients": ["name", "price_per_unit"],
    "departments": ["id"],
    "recipes": ["name"],
    "shifts": ["date_of_shift", "department"],
    "ingredients_in_recipes": ["recipe", "ingredient"],
    "production": ["shift_date", "department", "recipe", "amount"],
    "workers_on_shifts": ["employee", "shift_date", "department"],
}

# Declared text lengths, in characters.
TEXT_LIMITS = [
    ("employees", "name", 32), ("employees", "surname", 32), ("employees", "phone", 16),
    ("departments", "name", 32), ("ingredients", "name", 256), ("recipes", "name", 32),
    ("ingredients_in_recipes", "recipe", 32), ("ingredients_in_recipes", "ingredient", 32),
    ("production", "recipe", 32),
]

# Primary and unique keys. One shift per person per day: (shift_date, employee).
KEYS = {
    "employees": ["id"],
    "departments": ["id"],
    "ingredients": ["name"],
    "recipes": ["name"],
    "shifts": ["date_of_shift", "department"],
    "ingredients_in_recipes": ["recipe", "ingredient"],
    "production": ["shift_date", "department", "recipe"],
    "workers_on_shifts": ["shift_date", "employee"],
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str  # 'restrict', 'cascade' or 'set null'

    @property
    def name(self) -> str:
        def side(table: str, cols: tuple[str, ...]) -> str:
            return f"{table}.{cols[0]}" if len(cols) == 1 else f"{table}.({','.join(cols)})"
        return f"{side(self.child, self.columns)}->{side(self.parent, self.parent_columns)}"


FOREIGN_KEYS = [
    ForeignKey("departments", ("manager",), "employees", ("id",), "set null"),
    ForeignKey("shifts", ("department",), "departments", ("id",), "restrict"),
    ForeignKey("ingredients_in_recipes", ("recipe",), "recipes", ("name",), "cascade"),
    ForeignKey("ingredients_in_recipes", ("ingredient",), "ingredients", ("name",), "cascade"),
    ForeignKey("production", ("recipe",), "recipes", ("name",), "restrict"),
    ForeignKey("production", ("shift_date", "department"), "shifts", ("date_of_shift", "department"),
               "restrict"),
    ForeignKey("workers_on_shifts", ("employee",), "employees", ("id",), "restrict"),
    ForeignKey("workers_on_shifts", ("shift_date", "department"), "shifts",
               ("date_of_shift", "department"), "restrict"),
]

# Messages of the price and amount rules, word for word.
PRICE_MESSAGE = "Price cannot equal or be below 0"
AMOUNT_MESSAGE = "Amount cannot equal or be below 0"
NO_UNIT_COST_MESSAGE = "Recipe has no unit cost"
