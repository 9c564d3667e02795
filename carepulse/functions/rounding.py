"""Rounding and exact means.

Two rounding rules are in use, and they differ at ties:

* the cleaning stage rounds **half to even** (``round_half_even``);
* the analytical queries round **half away from zero** (``round_half_up``).

Both scale by a power of ten and round to an integer, then unscale, so a
double such as 0.125 rounds the same way in every engine.

Means that are rounded afterwards go through ``exact_mean``: the values are
summed as decimals, so the result does not depend on how rows are split
across partitions, and a mean that lands exactly on a tie rounds the same way
on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to sum doubles exactly: 10 fractional digits cover every
# published measure; 30 digits of precision leave room for sums of billions
# of rows.
EXACT_DECIMAL = "decimal(30,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, ties to the even neighbour."""
    scale = 10.0**digits
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, ties away from zero."""
    scale = 10.0**digits
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def _all_exact(c: Column | str) -> Column:
    """Whether every non-null value of a group fits the exact decimal type."""
    return F.count_if(_col(c).isNotNull() & _col(c).try_cast(EXACT_DECIMAL).isNull()) == 0


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values, summed as decimals (null when there are none).

    A group with a value too large for them gets the plain mean of doubles.
    """
    exact = F.avg(_col(c).try_cast(EXACT_DECIMAL)).cast("double")
    return F.when(_all_exact(c), exact).otherwise(F.avg(_col(c).cast("double")))


def rounded_mean(c: Column | str, digits: int, half_even: bool = False, times: int = 1) -> Column:
    """Exact mean, multiplied by ``times`` and rounded to ``digits`` places, as a double."""
    mean = F.avg(_col(c).try_cast(EXACT_DECIMAL)) * times
    rounded = F.bround(mean, digits) if half_even else F.round(mean, digits)
    return F.when(_all_exact(c), rounded.cast("double")).otherwise(F.avg(_col(c).cast("double")) * times)


def rounded_value(c: Column | str, digits: int, half_even: bool = False) -> Column:
    """Round an already computed double through exact decimal arithmetic.

    Values too large for it have no fraction left to round and stay as they are.
    """
    value = _col(c).try_cast(EXACT_DECIMAL)
    rounded = F.bround(value, digits) if half_even else F.round(value, digits)
    return F.coalesce(rounded.cast("double"), _col(c).cast("double"))


def percent_half_up(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """``100 * numerator / denominator`` for non-negative counts, rounded
    half away from zero to ``digits`` places in exact integer arithmetic.

    Null when the denominator is zero or null.
    """
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    scale = 10**digits
    top = num * F.lit(200 * scale) + den
    bottom = den * F.lit(2)
    scaled = ((top - top % bottom) / bottom).cast("long")
    return F.when(den > 0, scaled.cast("double") / F.lit(float(scale)))
