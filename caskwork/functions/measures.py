"""Metric expressions used in reports. Division by zero or null always returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, try_divide

SMALLEST_POSITIVE_DOUBLE = 5e-324
DEEP_DRAWDOWN_PCT = -10.0


def pure_alcohol(liters: Column, abv_pct: Column) -> Column:
    """Compute centiliters of pure alcohol as liters times ABV percentage."""
    return liters * abv_pct


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles. Sum inputs as exact decimals first so results do not depend on row order."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(part.cast("double") * 100, total)


def rate_per_100(count: Column, population: Column) -> Column:
    """Compute the rate per 100 residents."""
    return try_divide(count, population / 100.0)


def drawdown_pct(value: Column, peak: Column) -> Column:
    """Compute the drawdown from a peak as a negative percentage, or 0 at or above the peak.

    The peak is clamped to at least the smallest positive double, so a series that drops to zero and
    stays there returns -100 instead of dividing by zero.
    """
    positive_peak = greatest(peak, lit(SMALLEST_POSITIVE_DOUBLE))
    return least(lit(0.0), (value - positive_peak) / positive_peak) * 100


def is_deep_drawdown(drawdown: Column | str) -> Column:
    """Check for a drawdown of 10% or more. Rounding ensures a drop from 100 to 90 qualifies despite float error."""
    return F.round(drawdown, 6) <= DEEP_DRAWDOWN_PCT


def total_liters(liters: Column | str) -> Column:
    """Sum liters as an exact decimal, returning null if all values are null."""
    return F.sum(liters).cast("decimal(28,3)")


def total_dollars(dollars: Column | str) -> Column:
    """Sum dollars as an exact decimal, returning null if all values are null."""
    return F.sum(dollars).cast("decimal(28,2)")
