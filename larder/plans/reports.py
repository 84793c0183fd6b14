"""Report, lookup, integrity and profile jobs over a folder of plant tables.

Each job reads the tables it needs (lazily, with their declared schemas) and
returns the report as a DataFrame; nothing is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from larder.operators import integrity, ordering, patterns, profile, reports
from larder.sources import read_tables


def _db(spark: SparkSession, path: str):
    return read_tables(spark, path)


def recipe_composition(spark: SparkSession, path: str) -> DataFrame:
    return reports.recipe_composition(_db(spark, path))


def department_managers(spark: SparkSession, path: str) -> DataFrame:
    return reports.department_managers(_db(spark, path))


def department_manager_ids(spark: SparkSession, path: str) -> DataFrame:
    return reports.department_manager_ids(_db(spark, path))


def managers(spark: SparkSession, path: str) -> DataFrame:
    return reports.managers(_db(spark, path))


def department_directory(spark: SparkSession, path: str) -> DataFrame:
    return reports.department_directory(_db(spark, path))


def department_directory_lines(spark: SparkSession, path: str) -> DataFrame:
    return reports.department_directory_lines(_db(spark, path))


def regular_employees(spark: SparkSession, path: str, null_aware: bool = True) -> DataFrame:
    return reports.regular_employees(_db(spark, path), null_aware)


def non_manager_employees(spark: SparkSession, path: str) -> DataFrame:
    return reports.non_manager_employees(_db(spark, path))


def shifts_per_employee(spark: SparkSession, path: str) -> DataFrame:
    return reports.shifts_per_employee(_db(spark, path))


def shifts_per_department(spark: SparkSession, path: str) -> DataFrame:
    return reports.shifts_per_department(_db(spark, path))


def frequent_recipes(spark: SparkSession, path: str, min_batches: int = 50) -> DataFrame:
    return reports.frequent_recipes(_db(spark, path), min_batches)


def recipes_introduced_after(spark: SparkSession, path: str, after: str | dt.date = "2024-01-10") -> DataFrame:
    return reports.recipes_introduced_after(_db(spark, path), after)


def production_totals_after(spark: SparkSession, path: str, after: str | dt.date = "2026-12-01") -> DataFrame:
    return reports.production_totals_after(_db(spark, path), after)


def surname_counts(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    return reports.surname_counts(_db(spark, path), name)


def production_by_amount(spark: SparkSession, path: str, amount: Decimal | str = Decimal("60.00")) -> DataFrame:
    return reports.production_by_amount(_db(spark, path), amount)


def production_after(spark: SparkSession, path: str, after: str | dt.date = "2026-12-01") -> DataFrame:
    return reports.production_after(_db(spark, path), after)


def production_using_ingredient(spark: SparkSession, path: str, ingredient: str = "salt",
                                amount: Decimal | str = Decimal("60.00"), hint: str | None = None) -> DataFrame:
    return reports.production_using_ingredient(_db(spark, path), ingredient, amount, hint)


def production_ingredients(spark: SparkSession, path: str, recipe: str = reports.HOUSE_RECIPE,
                           amount: Decimal | str = Decimal("60.00"), hint: str | None = None) -> DataFrame:
    return reports.production_ingredients(_db(spark, path), recipe, amount, hint)


def production_with_shifts(spark: SparkSession, path: str, hint: str | None = None) -> DataFrame:
    return reports.production_with_shifts(_db(spark, path), hint)


def null_violations(spark: SparkSession, path: str) -> DataFrame:
    return integrity.null_violations(_db(spark, path))


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.duplicate_keys(_db(spark, path))


def double_booked_workers(spark: SparkSession, path: str) -> DataFrame:
    return integrity.double_booked_workers(_db(spark, path))


def orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    return integrity.orphan_rows(_db(spark, path))


def domain_violations(spark: SparkSession, path: str) -> DataFrame:
    return integrity.domain_violations(_db(spark, path))


def invalid_prices(spark: SparkSession, path: str) -> DataFrame:
    return integrity.invalid_prices(_db(spark, path))


def invalid_recipe_amounts(spark: SparkSession, path: str) -> DataFrame:
    return integrity.invalid_recipe_amounts(_db(spark, path))


def invalid_production_rows(spark: SparkSession, path: str) -> DataFrame:
    return integrity.invalid_production_rows(_db(spark, path))


def normalize_shift_dates(spark: SparkSession, path: str) -> DataFrame:
    return integrity.normalize_shift_dates(_db(spark, path))


def integrity_report(spark: SparkSession, path: str) -> DataFrame:
    return integrity.integrity_report(_db(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return profile.table_row_counts(_db(spark, path))


def table_profile(spark: SparkSession, path: str) -> DataFrame:
    return profile.table_profile(_db(spark, path))


def approx_table_profile(spark: SparkSession, path: str, rsd: float = 0.015) -> DataFrame:
    return profile.approx_table_profile(_db(spark, path), rsd)


def number_shifts(spark: SparkSession, path: str) -> DataFrame:
    return ordering.number_shifts(_db(spark, path))


def nth_recipe_by_name(spark: SparkSession, path: str, positions: Iterable[int] = (1,)) -> DataFrame:
    return ordering.nth_recipe_by_name(_db(spark, path), positions)


def random_department_pick(spark: SparkSession, path: str, seed: int = 0, k: int = 1) -> DataFrame:
    return ordering.random_department_pick(_db(spark, path), seed, k)


def work_streaks(spark: SparkSession, path: str) -> DataFrame:
    """People who worked a week or longer without a day off."""
    return patterns.work_streaks(read_tables(spark, path))


def unusual_batches(spark: SparkSession, path: str) -> DataFrame:
    """Batches whose amount was probably mistyped by a factor of ten."""
    return patterns.unusual_batches(read_tables(spark, path))


def production_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Kilograms of each recipe to expect in the next four weeks, beside past forecasts and what was made."""
    return patterns.production_forecast(read_tables(spark, path))
