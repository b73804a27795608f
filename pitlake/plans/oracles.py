"""Reference SQL per query name, for the queries plain SQL over the raw tables can state.

Queries that start from listing pages have no entry: their first step is
HTML layout, which SQL cannot express.
"""

from pitlake.operators.filings import (
    ALIAS_RESOLUTION_SQL,
    FILING_LAG_SQL,
    FILTERED_FILINGS_SQL,
    FUNDAMENTALS_PANEL_SQL,
    LATEST_FILINGS_SQL,
    MISSING_FUNDAMENTALS_SQL,
    PREFERRED_UNITS_SQL,
    RESTATEMENTS_SQL,
)
from pitlake.operators.fundamentals import PERIOD_COLLAPSE_SQL, TTM_FUNDAMENTALS_SQL
from pitlake.operators.identifiers import FALLBACK_IDS_SQL, REGISTRY_ENTRIES_SQL
from pitlake.operators.known_ttm import KNOWN_TTM_SQL
from pitlake.operators.prices import BACKFILL_BARS_SQL, DUPLICATE_PRICE_KEYS_SQL, LATEST_BARS_SQL

ORACLE_SQL = {
    "registry_entries": REGISTRY_ENTRIES_SQL,
    "fallback_ids": FALLBACK_IDS_SQL,
    "backfill_bars": BACKFILL_BARS_SQL,
    "duplicate_price_keys": DUPLICATE_PRICE_KEYS_SQL,
    "price_bars_upsert_stream": LATEST_BARS_SQL,
    "preferred_units": PREFERRED_UNITS_SQL,
    "filtered_filings": FILTERED_FILINGS_SQL,
    "latest_filings": LATEST_FILINGS_SQL,
    "facts_upsert_stream": LATEST_FILINGS_SQL,
    "alias_resolution": ALIAS_RESOLUTION_SQL,
    "fundamentals_panel": FUNDAMENTALS_PANEL_SQL,
    "missing_fundamentals": MISSING_FUNDAMENTALS_SQL,
    "period_collapse": PERIOD_COLLAPSE_SQL,
    "ttm_fundamentals": TTM_FUNDAMENTALS_SQL,
    "known_ttm": KNOWN_TTM_SQL,
    "restatements": RESTATEMENTS_SQL,
    "filing_lag": FILING_LAG_SQL,
}
