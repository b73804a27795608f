"""Column builders: scalar expressions that stay inside whole-stage codegen."""

from pitlake.functions.columns import (
    classify_reason,
    from_vendor_symbol,
    pad_id,
    parse_listing_date,
    to_vendor_symbol,
)
from pitlake.functions.ratios import book_per_share, market_cap, pb_ratio, pe_ratio, split_adjusted_shares

__all__ = [
    "pad_id",
    "to_vendor_symbol",
    "from_vendor_symbol",
    "classify_reason",
    "parse_listing_date",
    "split_adjusted_shares",
    "market_cap",
    "pe_ratio",
    "book_per_share",
    "pb_ratio",
]
