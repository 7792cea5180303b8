"""Exact arithmetic for counts, byte totals, percentages and money.

Byte totals are summed as decimal(38,0) so that a hot table cannot overflow a
64-bit sum. Percentages and savings are rounded half up from the exact ratio
with integer arithmetic, never by rounding a double, so the boundary cases
(6 of 119 is 5.0%, 101 of 2,000 is 5.1%) come out the same on every engine.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES = "decimal(38,0)"
# Savings are computed in micro-units: factor and price are each scaled by 1e6,
# so cents = bytes * factor_micro * price_micro / (1e12 bytes per TB * 1e12 / 100 cents).
MICRO = 10**6
_CENTS_DIVISOR = 10**12 * MICRO * MICRO // 100


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unfiltered(flag: str | Column = "used_partition_filter") -> Column:
    """True only where the query ran without a partition filter; a NULL flag is not unfiltered."""
    return F.coalesce(col(flag) == F.lit(False), F.lit(False))


def exact_sum(c: str | Column) -> Column:
    """Sum of an integer column as decimal(38,0); NULLs add nothing, an empty group gives 0."""
    return F.coalesce(F.sum(col(c).cast(BYTES)), F.lit(0).cast(BYTES))


def unfiltered_count(flag: str | Column = "used_partition_filter") -> Column:
    return F.count_if(is_unfiltered(flag))


def unfiltered_bytes(
    bytes_col: str | Column = "bytes_processed", flag: str | Column = "used_partition_filter"
) -> Column:
    return exact_sum(F.when(is_unfiltered(flag), col(bytes_col)))


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Quotient of two non-negative integers, truncated, computed exactly.

    numerator - numerator % denominator is a multiple of the denominator, so the
    division that follows has an integral result and loses nothing.
    """
    return ((numerator - numerator % denominator) / denominator).cast("long")


def pct_tenths(part: str | Column, total: str | Column) -> Column:
    """100 * part / total in tenths of a percent, rounded half up; 0 when total is 0."""
    p, t = col(part).cast("long"), col(total).cast("long")
    return F.when(t > 0, floor_div(p * 2000 + t, t * 2)).otherwise(F.lit(0).cast("long"))


def pct_rounded(part: str | Column, total: str | Column) -> Column:
    """100 * part / total rounded half up to one decimal, as a double; 0.0 when total is 0."""
    return pct_tenths(part, total) / F.lit(10.0)


def micro_units(value: float | Column) -> Column:
    """A money amount or factor as an integer count of millionths."""
    if isinstance(value, Column):
        return F.round(value * F.lit(float(MICRO))).cast(BYTES)
    return F.lit(Decimal(round(value * MICRO))).cast(BYTES)


def savings_cents(
    bytes_total: str | Column, price_per_tb: float | Column, pruning_factor: float | Column
) -> Column:
    """bytes / 1e12 * factor * price in cents, rounded half up from the exact value."""
    numerator = col(bytes_total).cast(BYTES) * micro_units(pruning_factor) * micro_units(price_per_tb)
    twice = numerator * F.lit(2).cast(BYTES) + F.lit(Decimal(_CENTS_DIVISOR)).cast(BYTES)
    return floor_div(twice, F.lit(Decimal(2 * _CENTS_DIVISOR)).cast(BYTES))


def cost_cents(bytes_total: str | Column, price_per_tb: float | Column) -> Column:
    """bytes / 1e12 * price in cents, rounded half up: the price of a scan without pruning."""
    return savings_cents(bytes_total, price_per_tb, 1.0)


def cents_to_usd(cents: str | Column) -> Column:
    return col(cents).cast("double") / F.lit(100.0)


def usd_text(amount: str | Column) -> Column:
    """A USD amount for people: thousands separators and two decimals, e.g. 12,345.60."""
    return F.format_number(col(amount), 2)
