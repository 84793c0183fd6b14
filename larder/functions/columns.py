"""Column expressions: days, exact money, text forms and seeded randomness.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day(c: str | Column) -> Column:
    """Date part of a wall-clock timestamp (no time zone is applied)."""
    return F.to_date(_col(c))


def ts_text(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def date_text(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def money_text(c: str | Column) -> Column:
    """A decimal with exactly two places and a leading digit: 0.50, -3.00."""
    return _col(c).cast("decimal(38,2)").cast("string")


def null_as_text(c: str | Column) -> Column:
    """Text of a value, with NULL written as the four letters ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def exact_unit_cost(weighted: str, amount: str) -> Column:
    """``weighted / amount`` rounded half away from zero to cents, computed exactly.

    ``weighted`` names a positive sum of amount * price (four places) and
    ``amount`` a positive sum of amounts (two places). With N = weighted * 10^4
    and D = amount * 10^2 as integers, the cents are (2N + D) div 2D; the
    integral division keeps every digit, where a decimal quotient would be cut
    to 38 digits.
    """
    cents = F.expr(f"(2 * `{weighted}` * 10000 + `{amount}` * 100) div (2 * `{amount}` * 100)")
    return cents_to_money(cents)


def cents_to_money(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(6,2)")


def uniform(seed: int, *keys: str | Column) -> Column:
    """A repeatable uniform number in [0, 1) drawn from the seed and the row's key.

    It depends only on the values hashed, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed).cast("long"), *[_col(k) for k in keys])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def round_position(seed: int, n: int | Column, *keys: str | Column) -> Column:
    """A position from 1 to n: a uniform number in [1, n] rounded to the nearest integer.

    Because the draw is rounded, the first and last positions get half
    the weight of the others.
    """
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.round(F.lit(1.0) + uniform(seed, *keys) * (n_col - 1)).cast("long")


def uniform_cents(seed: int, lo_cents: int, hi_cents: int, *keys: str | Column) -> Column:
    """A uniform amount with two places from lo_cents/100 to hi_cents/100, both included."""
    span = hi_cents - lo_cents + 1
    cents = F.lit(lo_cents) + F.floor(uniform(seed, *keys) * span).cast("long")
    return cents_to_money(cents)


def random_letters(seed: int, length: int, *keys: str | Column) -> Column:
    """``length`` random upper-case ASCII letters A to Z."""
    parts = [_col(k) for k in keys]
    return F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(length)),
                    lambda i: F.char(F.lit(65) + F.pmod(F.xxhash64(F.lit(seed).cast("long"), i, *parts),
                                                        F.lit(26)))),
        "")


def concat_text(*cols: str | Column) -> Column:
    """Concatenation where a NULL part counts as empty text (never NULL as a whole)."""
    return F.concat_ws("", *[_col(c).cast("string") for c in cols])


def parse_date(c: str | Column) -> Column:
    """A date from text written yyyy-MM-dd or dd.MM.yyyy (MM is the month); NULL when neither fits."""
    text = F.trim(_col(c))
    return F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")),
                      F.try_to_timestamp(text, F.lit("dd.MM.yyyy"))).cast("date")
