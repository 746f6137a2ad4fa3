"""Smoothing, rounding and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIOR_ROWS = 10


def smoothed_mean(
    total: Column,
    row_count: Column,
    prior: Column | float,
    prior_rows: int = PRIOR_ROWS,
) -> Column:
    """Return a group's mean shrunk towards ``prior``, using ``prior_rows`` as the pseudo-count."""
    return (total + F.lit(prior) * prior_rows) / (row_count + prior_rows)


def format_decimal(value: Column, scale: int) -> Column:
    """Format ``value`` to ``scale`` decimal places, rounding half to even. Formatting alone would round half up."""
    return F.format_string(f"%.{scale}f", F.bround(value.cast("double"), scale))


def round_to_units(value: Column) -> Column:
    """Round ``value`` to the nearest integer using half-even rounding."""
    return F.rint(value).try_cast("bigint")


def absolute_error(forecast_col: str, actual_col: str = "sales") -> Column:
    return F.abs(F.col(forecast_col).cast("double") - F.col(actual_col))


def tweedie_deviance(actual: Column, forecast: Column, power: float) -> Column:
    """Compute the Tweedie unit deviance for a variance power strictly between 1 and 2."""
    p_minus_one, two_minus_p = power - 1, 2 - power
    return 2 * (
        actual * forecast**-p_minus_one / p_minus_one
        + forecast**two_minus_p / two_minus_p
        - actual**two_minus_p / (p_minus_one * two_minus_p)
    )
