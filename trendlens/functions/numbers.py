"""Percentages and the three rounding modes used in published results.

Results depend on the order of floating-point operations: dividing before multiplying, and the
choice of rounding mode, determine the last digit when a value is close to a rounding tie.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total * 100``, or null when the total is zero."""
    return F.try_divide(part, total) * 100


def percent_change(current: str, previous: str) -> Column:
    """Return ``(current - previous) / previous * 100``, or null when ``previous`` is zero."""
    return percent(F.col(current) - F.col(previous), previous)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the column, returning 0 for empty or all-null input."""
    return or_zero(F.sum(value))


def round_scaled(value: Column, places: int) -> Column:
    """Scale by a power of ten, round half to even and scale back: 0.125 becomes 0.12."""
    scale = 10**places
    return F.rint(value * scale) / scale


def round_exact(value: Column, places: int) -> Column:
    """Round the exact binary value to nearest: 2.675, stored as 2.67499..., becomes 2.67."""
    rounded_text = F.replace(F.format_number(value, places), F.lit(","))
    # Adding zero normalizes the -0.0 produced by tiny negative values to 0.0.
    return rounded_text.try_cast("double") + 0.0


def round_half_up(value: Column, places: int) -> Column:
    """Round the shortest decimal representation, ties away from zero: 2.675 becomes 2.68."""
    return F.round(value, places)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
