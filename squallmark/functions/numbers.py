"""Rounding, ratios and sums whose results do not depend on row order or partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type for monetary amounts and all stored metric values.
AMOUNT_TYPE = "decimal(24,6)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = _to_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def round_binary(value: Column, places: int) -> Column:
    """Round a double half-to-even using its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the decimal string representation, so they round 2.675
    (actually 2.67499999...) up to 2.68. This splits the value into high and low parts that can each
    be scaled without error, allowing an exact comparison with the rounding midpoint.
    """
    if not 0 <= places <= 9:
        raise ValueError("The split is only exact for 0 to 9 places.")
    scale = 10.0**places
    midpoint = F.floor(value * scale) + 0.5
    high_part = value.cast("float").cast("double")
    direction = F.signum((high_part * scale - midpoint) + (value - high_part) * scale)
    rounded = F.rint(midpoint + direction / 2) / scale
    return F.when(F.abs(value) < 2.0**52 / scale, rounded).otherwise(value)


def to_thousandths(value: Column | str) -> Column:
    """Convert to whole thousandths, as doubles that sum exactly in any order up to 2**53."""
    return F.rint(_to_column(value) * 1000)


def rounded_sum(value: Column | str, places: int) -> Column:
    """Sum a group's doubles as exact decimals, rounding half away from zero."""
    return _divide_sum_and_round(_to_column(value), F.lit(1), places)


def rounded_mean(value: Column | str, places: int) -> Column:
    """Average a group's doubles as exact decimals, rounding half away from zero."""
    return _divide_sum_and_round(_to_column(value), F.count(value), places)


def _divide_sum_and_round(value: Column, divisor: Column, places: int) -> Column:
    """Divide a group's sum by ``divisor`` and round the result.

    Whole thousandths and remainders (in trillionths) are summed separately, so expensive decimal
    arithmetic runs once per group instead of once per row.
    """
    thousandths = to_thousandths(value)
    high_sum = F.sum(thousandths)
    low_sum = F.sum(F.rint((value - thousandths / 1000) * 1e12))
    total = high_sum.try_cast("long") * Decimal("1e-3") + low_sum.try_cast(
        "long"
    ) * Decimal("1e-12")
    rounded = F.round(F.try_divide(total, divisor), places).cast("double")
    overflow_fallback = F.try_divide(high_sum / 1000, divisor)
    return F.coalesce(rounded, overflow_fallback)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_variation(value: Column | str) -> Column:
    """Return whether a group's values differ, avoiding the floating-point error of a variance."""
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def rounded_ratio(dividend: Column | str, count: Column | str, places: int) -> Column:
    """Return the decimal quotient, rounded half away from zero, or null if ``count`` is 0."""
    return F.round(F.try_divide(_to_column(dividend).cast(AMOUNT_TYPE), count), places)


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(_to_column(count) * 100, total, 1).cast("double")


def relative_change(current: Column | str, prior: Column | str) -> Column:
    """Return (current - prior) / |prior|, or null if either is null or ``prior`` is 0."""
    return safe_divide(_to_column(current) - _to_column(prior), F.abs(prior))
