"""Change-feed jobs: cost deltas, balance refresh, price updates and their audit.

Jobs with steps write their snapshot and quarantine tables under ``out``
(a new folder in the shared working folder by default) and return the main
result read back from what they wrote, so a rerun after a stop rewrites the
same tables from the same inputs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from larder.operators import changes, ledger
from larder.operators.costing import WAGE
from larder.plans._output import output_dir
from larder.sources import read_tables, write_table


def production_cost_deltas(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Material-cost deltas per shift from the production feed; rejected changes are quarantined."""
    deltas, rejected = changes.production_cost_deltas(read_tables(spark, path))
    target = output_dir(spark, "production_cost_deltas", out)
    write_table(rejected, f"{target}/quarantine", "production_changes")
    return spark.read.parquet(write_table(deltas, target, "production_cost_deltas"))


def labour_cost_deltas(spark: SparkSession, path: str, wage: Decimal = WAGE) -> DataFrame:
    return changes.labour_cost_deltas(read_tables(spark, path), wage)


def refresh_shift_costs(spark: SparkSession, path: str, wage: Decimal = WAGE, out: str | None = None) -> DataFrame:
    """Write the refreshed shifts snapshot plus the unmatched deltas, the too-large balances and
    the rejected production changes; return the new shifts."""
    parts = changes.refresh_shift_costs(read_tables(spark, path), wage)
    target = output_dir(spark, "refresh_shift_costs", out)
    written = write_table(parts["shifts"], target, "shifts")
    write_table(parts["unmatched"], f"{target}/report", "unmatched_deltas")
    write_table(spark.read.parquet(written).where("abs(cost) > 999999.99"), f"{target}/report", "too_large")
    write_table(parts["rejected"], f"{target}/quarantine", "production_changes")
    return spark.read.parquet(written)


def shift_cost_as_of(spark: SparkSession, path: str) -> DataFrame:
    deltas, _ = changes.shift_cost_as_of(read_tables(spark, path))
    return deltas


def apply_price_updates(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the new ingredients snapshot and quarantine the rejected updates with their reason."""
    updated, rejected = changes.apply_price_updates(read_tables(spark, path))
    target = output_dir(spark, "apply_price_updates", out)
    write_table(rejected, f"{target}/quarantine", "price_updates")
    return spark.read.parquet(write_table(updated, target, "ingredients"))


def price_change_audit(spark: SparkSession, path: str) -> DataFrame:
    return changes.price_change_audit(read_tables(spark, path))


def ingredient_price_history(spark: SparkSession, path: str) -> DataFrame:
    """Each ingredient's price as periods of validity."""
    return changes.ingredient_price_history(read_tables(spark, path))


def recipe_cost_changes(spark: SparkSession, path: str) -> DataFrame:
    return changes.recipe_cost_changes(read_tables(spark, path))


def shift_cost_ledger(spark: SparkSession, path: str, wage: Decimal = WAGE) -> DataFrame:
    """Every cost posting of both change feeds, with each shift's running total."""
    return ledger.shift_cost_ledger(read_tables(spark, path), wage)
