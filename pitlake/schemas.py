"""Column layouts and defaults shared by the operators."""

import datetime as _dt

# Study span of the data set, inclusive on both ends.
SPAN_START = _dt.date(2015, 1, 1)
SPAN_END = _dt.date(2025, 12, 31)

# The 23 statement metrics, in the column order of the fundamentals tables.
METRICS = [
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_expenses",
    "rd_expenses",
    "sga_expenses",
    "operating_income",
    "net_income",
    "eps_basic",
    "eps_diluted",
    "total_assets",
    "current_assets",
    "cash_and_equivalents",
    "total_liabilities",
    "current_liabilities",
    "long_term_debt",
    "stockholders_equity",
    "operating_cash_flow",
    "capex",
    "dividends_paid",
    "stock_repurchases",
    "shares_basic",
    "shares_diluted",
]

# Daily bar columns after the key (date, ticker).
BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume", "dividends", "stock_splits"]
PRICE_COLUMNS = ["date", "ticker"] + BAR_VALUES

SPLIT_COLUMNS = ["split_multiplier", "split_shifted", "cum_split_factor"]
INDICATOR_COLUMNS = ["sma_50", "sma_200", "volatility_30d", "rsi_14"]
PRICE_FEATURE_COLUMNS = PRICE_COLUMNS + SPLIT_COLUMNS + INDICATOR_COLUMNS

FILING_KEY_COLUMNS = ["filing_date", "period_end", "form", "cik"]
ASOF_COLUMNS = PRICE_FEATURE_COLUMNS + FILING_KEY_COLUMNS + METRICS

RATIO_COLUMNS = ["market_cap", "pe_ratio", "pb_ratio"]
METADATA_COLUMNS = ["company_name", "gics_sector", "gics_sub_industry"]
FEATURE_COLUMNS = ASOF_COLUMNS + RATIO_COLUMNS + METADATA_COLUMNS

# Units in order of preference for a company's tag.
PREFERRED_UNITS = ["USD", "shares", "USD/shares"]
# Periodic report forms whose facts feed the statements.
PERIODIC_FORMS = ["10-Q", "10-K"]
