"""Scalar rules on ids, symbols, dates and free-text reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword groups that label an index change reason, checked in this order;
# the first group with a keyword inside the lower-cased text wins, else OTHER.
REASON_RULES = [
    ("ACQUISITION", ["acquir", "merg", "bought", "takeover", "taken over", "purchased"]),
    ("MARKET_CAP", ["market cap", "capitalization", "size", "valuation"]),
    ("SPIN_OFF", ["spin", "split", "separat", "spun"]),
    ("BANKRUPTCY", ["bankruptcy", "chapter 11", "liquidat", "insolven", "receivership"]),
]
OTHER_EVENT = "OTHER"

# Text layouts accepted for dates on listing pages: ISO and "Month d, yyyy".
LISTING_DATE_FORMATS = ["yyyy-MM-dd", "MMMM d, yyyy"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_id(c, width: int = 10) -> Column:
    """Left-pad a company id with zeros to at least ``width`` characters; never truncates."""
    s = _col(c).cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def to_vendor_symbol(c) -> Column:
    """Vendor spelling of a ticker: share-class dots become dashes, NULL becomes ''."""
    return F.translate(F.coalesce(_col(c), F.lit("")), ".", "-")


def from_vendor_symbol(c) -> Column:
    """Our spelling of a vendor ticker: dashes become dots."""
    return F.translate(_col(c), "-", ".")


def classify_reason(c, rules=REASON_RULES, default: str = OTHER_EVENT) -> Column:
    """Label free text by the first keyword group found in it (case-insensitive)."""
    text = F.lower(_col(c))
    expr = None
    for label, keywords in rules:
        hit = None
        for k in keywords:
            cond = text.contains(k.lower())
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return F.coalesce(expr.otherwise(default), F.lit(default))


def parse_listing_date(c, formats=LISTING_DATE_FORMATS) -> Column:
    """Trimmed text read by the first matching layout; NULL when none fits."""
    text = F.trim(_col(c))
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])
