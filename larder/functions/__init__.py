"""Column expressions shared by the operators."""

from larder.functions.columns import (
    cents_to_money, concat_text, date_text, day, exact_unit_cost, money_text, null_as_text, parse_date,
    random_letters, round_position, ts_text, uniform, uniform_cents,
)

__all__ = ["cents_to_money", "concat_text", "date_text", "day", "exact_unit_cost", "money_text", "null_as_text",
           "parse_date", "random_letters", "round_position", "ts_text", "uniform", "uniform_cents"]
