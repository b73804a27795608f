"""Valuation formulas on a row that carries a price and its as-of filing.

``close`` is taken as split-adjusted; share counts and per-share earnings are
brought to the price date with ``cum_split_factor`` (the product of all later
split ratios).  Division by zero gives NULL; ratios are never clamped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PE_FLOOR, PE_CAP = 0.01, 500.0
PB_FLOOR, PB_CAP = 0.01, 100.0


def split_adjusted_shares() -> Column:
    return F.coalesce(F.col("shares_diluted"), F.col("shares_basic")) * F.col("cum_split_factor")


def market_cap() -> Column:
    return F.col("close") * split_adjusted_shares()


def pe_ratio(floor: float = PE_FLOOR, cap: float = PE_CAP) -> Column:
    """close / split-adjusted diluted EPS, kept only when EPS > floor and the ratio <= cap."""
    eps = F.try_divide(F.col("eps_diluted"), F.col("cum_split_factor"))
    ratio = F.try_divide(F.col("close"), eps)
    return F.when((eps > floor) & (ratio <= cap), ratio)


def book_per_share() -> Column:
    return F.try_divide(F.col("stockholders_equity"), split_adjusted_shares())


def pb_ratio(floor: float = PB_FLOOR, cap: float = PB_CAP) -> Column:
    """close / book value per share, kept only when book > floor and the ratio <= cap."""
    book = book_per_share()
    ratio = F.try_divide(F.col("close"), book)
    return F.when((book > floor) & (ratio <= cap), ratio)
