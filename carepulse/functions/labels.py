"""Labelling helpers: value bins and first-match case labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality tiers over the 1-5 star rating: (lower, upper, label), where the
# first bin is closed on both sides and the others are open on the left.
QUALITY_TIERS = [
    (0.0, 2.0, "Below Average"),
    (2.0, 3.0, "Average"),
    (3.0, 4.0, "Above Average"),
    (4.0, 5.0, "Excellent"),
]

# Spending quartile labels, quartile 1 (lowest spending) first.
SPENDING_QUARTILE_LABELS = {
    1: "Lowest Spending",
    2: "Below Average",
    3: "Above Average",
    4: "Highest Spending",
}


def bin_values(c: Column | str, bins: Sequence[tuple[float, float, str]]) -> Column:
    """Label a value by the bin it falls in; values outside every bin -> null.

    The first bin includes its lower edge, every bin includes its upper edge,
    as in ``(lo, hi]`` bins with the lowest edge included.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, (lo, hi, label) in enumerate(bins):
        lower_ok = c >= F.lit(lo) if i == 0 else c > F.lit(lo)
        cond = lower_ok & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def quality_tier(star_rating: Column | str) -> Column:
    """Quality tier of a star rating, null when unrated or out of range."""
    return bin_values(star_rating, QUALITY_TIERS)


def case_label(cases: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """First-match labelling, like a searched ``CASE WHEN``.

    A condition that is null does not match, as in SQL.
    """
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr
