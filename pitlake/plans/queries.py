"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw Parquet tables (``listing_pages``, ``id_registry``,
``id_fallback``, ``price_bars``, ``backfill_responses``, ``facts_requests``,
``xbrl_facts``, ``metric_tags``).  Every query reads whole tables; the only
limits are where a limit is the point (the top-ten report, the sample).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.operators import analytics as an
from pitlake.operators import backtests as bt
from pitlake.operators import events as ev
from pitlake.operators import features as ft
from pitlake.operators import filings as fl
from pitlake.operators import fundamentals as fu
from pitlake.operators import id_review
from pitlake.operators import identifiers as ids
from pitlake.operators import indicators as ind
from pitlake.operators import membership as mb
from pitlake.operators import known_ttm as kt
from pitlake.operators import quality as qa
from pitlake.operators import return_peers as peers
from pitlake.operators import training_panel as panel
from pitlake.operators import volatility_model as vm
from pitlake.plans.datasets import Datasets
from pitlake.schemas import PRICE_FEATURE_COLUMNS
from pitlake.session import materialize, scratch_path


def _d(spark: SparkSession, data_dir: str) -> Datasets:
    return Datasets(spark, data_dir)


# pages --------------------------------------------------------------------------


def html_tables(spark, data_dir):
    """Every table row of every fetched page, spans expanded."""
    return _d(spark, data_dir).html_tables


def table_headers(spark, data_dir):
    """Flattened lower-cased header per table column."""
    return _d(spark, data_dir).table_headers


def matched_tables(spark, data_dir):
    """Per page, the first member-list table and the first change-log table."""
    return _d(spark, data_dir).matched_tables


def constituents_from_pages(spark, data_dir):
    """Current index members parsed from the member-list tables."""
    return _d(spark, data_dir).constituents


def changes_from_pages(spark, data_dir):
    """Index change log parsed from the change tables, within the study span."""
    return _d(spark, data_dir).changes


def unmatched_pages(spark, data_dir):
    """Fetched pages without a member-list or change-log table: the parse report of the page steps."""
    from pitlake.operators.pages import unmatched_pages as unmatched

    m = _d(spark, data_dir).matched_tables
    return unmatched(m, "members").unionByName(unmatched(m, "changes"))


# ids ----------------------------------------------------------------------------


def registry_entries(spark, data_dir):
    """Registry entries with ten-digit ids."""
    return _d(spark, data_dir).registry_entries


def fallback_ids(spark, data_dir):
    """The hand-kept fallback ids."""
    return _d(spark, data_dir).fallback_ids


def former_members(spark, data_dir):
    """Removed tickers that are not current members."""
    return _d(spark, data_dir).former_members


def id_crosswalk(spark, data_dir):
    """Ticker to id and name for every current and former member."""
    return _d(spark, data_dir).crosswalk


def unresolved_ids(spark, data_dir):
    """Crosswalk rows lacking a ticker, an id or a name."""
    return _d(spark, data_dir).unresolved_ids


def symbol_translation(spark, data_dir):
    """Vendor spelling of each crosswalk ticker and its round trip."""
    return ids.symbol_translation(_d(spark, data_dir).crosswalk)


def reused_tickers(spark, data_dir):
    """Former members whose ticker seems to belong to another company now."""
    d = _d(spark, data_dir)
    return id_review.reused_tickers(d.crosswalk, d.former_members, d.fallback_ids)


def registry_name_matches(spark, data_dir):
    """The registry entry with the most similar name for each former member."""
    d = _d(spark, data_dir)
    return id_review.registry_name_matches(d.former_members, d.registry_entries, d.crosswalk)


# membership and events --------------------------------------------------------------


def daily_membership(spark, data_dir):
    """Members on every calendar day of the span."""
    return _d(spark, data_dir).membership


def membership_intervals(spark, data_dir):
    """One row per unbroken stay of a ticker in the index."""
    return mb.membership_intervals(_d(spark, data_dir).spans)


def daily_member_counts(spark, data_dir):
    """Members per calendar day, zero-member days included."""
    d = _d(spark, data_dir)
    return mb.daily_member_counts(d.membership, mb.span_calendar(spark, d.start, d.end))


def membership_on(spark, data_dir, day: _dt.date | None = None):
    """Members of the index on one day (default: the last day of the span) with their ids."""
    d = _d(spark, data_dir)
    return mb.membership_on(d.spans, d.crosswalk, day or d.end)


def membership_conflicts(spark, data_dir):
    """Current members whose listed joining date contradicts the change log."""
    d = _d(spark, data_dir)
    return id_review.membership_conflicts(d.constituents, mb.membership_intervals(d.spans), d.start, d.end)


def entity_universe(spark, data_dir):
    """Every ticker ever a member, with its id, for fetching prices and filings."""
    return _d(spark, data_dir).universe


def reason_labels(spark, data_dir):
    """Event type of each distinct change reason."""
    return ev.reason_labels(_d(spark, data_dir).changes)


def corporate_events(spark, data_dir):
    """Ledger of index exits with their labelled cause."""
    return _d(spark, data_dir).corporate_events


def event_type_counts(spark, data_dir):
    """Exits per event type."""
    return ev.event_type_counts(_d(spark, data_dir).corporate_events)


def yearly_turnover(spark, data_dir):
    """Exits per year and event type."""
    return ev.yearly_turnover(_d(spark, data_dir).corporate_events)


# prices ------------------------------------------------------------------------------


def vendor_prices(spark, data_dir):
    """First vendor's bars for every ticker ever in the index, one per ticker and day."""
    return _d(spark, data_dir).vendor_prices


def missing_prices(spark, data_dir):
    """Tickers without any usable bar from the first vendor."""
    return _d(spark, data_dir).missing_prices


def pending_backfill(spark, data_dir):
    """Missing tickers still absent from the price table."""
    return _d(spark, data_dir).pending_backfill


def backfill_bars(spark, data_dir):
    """Bars parsed from the second vendor's successful replies."""
    return _d(spark, data_dir).backfill_bars


def backfill_failures(spark, data_dir):
    """Pending tickers the second vendor could not supply."""
    return _d(spark, data_dir).backfill_failures


def price_backfill(spark, data_dir):
    """Vendor prices completed with the second vendor's bars."""
    return _d(spark, data_dir).prices


def failure_log(spark, data_dir):
    """Unresolved tickers of every stage, one row per ticker and reason."""
    return _d(spark, data_dir).failure_log


def duplicate_price_keys(spark, data_dir):
    """Raw vendor keys that occur more than once."""
    from pitlake.operators.prices import duplicate_price_keys as dup

    return dup(_d(spark, data_dir).raw.price_bars)


# price indicators -------------------------------------------------------------------


def split_factors(spark, data_dir):
    """Split multiplier, next row's multiplier and cumulative later factor per bar."""
    p = _d(spark, data_dir).prices
    return ind.split_columns(p).select("ticker", "date", "split_multiplier", "split_shifted", "cum_split_factor")


def split_events(spark, data_dir):
    """Every split day with its ratio and the cumulative factor applied before it."""
    return ind.split_events(ind.split_columns(_d(spark, data_dir).prices))


def moving_averages(spark, data_dir):
    """50- and 200-row moving averages of close."""
    p = _d(spark, data_dir).prices
    return ind.moving_average_columns(p).select("ticker", "date", "sma_50", "sma_200")


def daily_returns(spark, data_dir):
    """Day-over-day returns of close and adjusted close."""
    p = _d(spark, data_dir).prices
    return ind.return_columns(p).select("ticker", "date", "ret_close", "ret_adj_close")


def rolling_volatility(spark, data_dir):
    """30-row sample deviation of close returns."""
    p = _d(spark, data_dir).prices
    return ind.volatility_column(p).select("ticker", "date", "volatility_30d")


def rsi_14(spark, data_dir):
    """14-row relative strength index with simple means."""
    p = _d(spark, data_dir).prices
    return ind.rsi_column(p).select("ticker", "date", "rsi_14")


def price_features(spark, data_dir):
    """Bars with split factors and the four indicators."""
    return _d(spark, data_dir).price_features.select(*PRICE_FEATURE_COLUMNS)


# filings -----------------------------------------------------------------------------


def preferred_units(spark, data_dir):
    """Unit used per company and tag."""
    return _d(spark, data_dir).preferred_units


def filtered_filings(spark, data_dir):
    """Usable facts: preferred unit, periodic forms, both dates."""
    return _d(spark, data_dir).filtered_filings


def latest_filings(spark, data_dir):
    """Most recently filed fact per company, tag, period end and form."""
    return _d(spark, data_dir).latest_filings


def alias_resolution(spark, data_dir):
    """Catalogue tag used per company and metric."""
    return _d(spark, data_dir).alias_resolution


def fundamentals_panel(spark, data_dir):
    """Wide statement panel with 23 metrics."""
    return _d(spark, data_dir).fundamentals


def missing_fundamentals(spark, data_dir):
    """Fetched entities without fundamentals."""
    return _d(spark, data_dir).missing_fundamentals


def period_collapse(spark, data_dir):
    """One fundamentals row per ticker and period end."""
    return _d(spark, data_dir).periods


def ttm_fundamentals(spark, data_dir):
    """TTM, forward-filled fundamentals per ticker and filing date."""
    return _d(spark, data_dir).ttm


def restatements(spark, data_dir):
    """Figures changed by a later filing of the same period."""
    return fl.restatements(_d(spark, data_dir).filtered_filings)


def filing_lag(spark, data_dir):
    """Days from period end to first filing per company and form."""
    return fl.filing_lag(_d(spark, data_dir).filtered_filings)


def approx_distinct_filers(spark, data_dir):
    """Estimated distinct filers per filing year."""
    return fl.approx_distinct_filers(_d(spark, data_dir).filtered_filings)


# features ------------------------------------------------------------------------------


def asof_filings(spark, data_dir):
    """Price features with the latest fundamentals filed on or before each day."""
    return _d(spark, data_dir).asof


def valuation_ratios(spark, data_dir):
    """Market cap, P/E and P/B per ticker and day."""
    return ft.valuation_ratios(_d(spark, data_dir).asof)


def daily_features(spark, data_dir):
    """The point-in-time daily feature table."""
    return _d(spark, data_dir).features


def member_features(spark, data_dir):
    """Feature rows on days the ticker was an index member."""
    d = _d(spark, data_dir)
    return ft.member_features(d.features, d.membership)


# analyses ---------------------------------------------------------------------------------


def valid_feature_rows(spark, data_dir):
    """Feature rows with a positive market cap and close."""
    return _d(spark, data_dir).valid


def ticker_history(spark, data_dir, ticker: str = "QZ", since: _dt.date = _dt.date(2020, 1, 1)):
    """One company's close, P/E, market cap and revenue from a start day on."""
    return an.ticker_history(_d(spark, data_dir).features, ticker, since)


def latest_snapshot(spark, data_dir):
    """Valid rows on the latest date of the table."""
    return _d(spark, data_dir).snapshot


def sector_market_cap(spark, data_dir):
    """Market cap per sector on the latest date."""
    return an.sector_market_cap(_d(spark, data_dir).snapshot)


def top_market_cap(spark, data_dir):
    """Ten largest companies on the latest date."""
    return an.top_market_cap(_d(spark, data_dir).snapshot)


def median_pe_by_date(spark, data_dir):
    """Exact daily median P/E."""
    return an.median_pe_by_date(_d(spark, data_dir).valid)


def approx_daily_pe_median(spark, data_dir):
    """Approximate daily median P/E."""
    return an.approx_daily_pe_median(_d(spark, data_dir).valid)


def rebased_prices(spark, data_dir):
    """Adjusted close rebased to 100 per ticker."""
    return an.rebased_prices(_d(spark, data_dir).valid)


def sector_performance(spark, data_dir):
    """Equal-weight rebased level per sector and day."""
    return an.sector_performance(_d(spark, data_dir).valid)


def feature_correlations(spark, data_dir):
    """Pairwise Pearson correlation of seven features."""
    return an.feature_correlations(_d(spark, data_dir).valid)


def feature_histograms(spark, data_dir):
    """Histograms of P/E and volatility."""
    return an.feature_histograms(an.histogram_series(_d(spark, data_dir).valid))


def density_curves(spark, data_dir):
    """Kernel density curves of P/E and volatility."""
    return an.density_curves(an.histogram_series(_d(spark, data_dir).valid))


def summary_statistics(spark, data_dir):
    """Moments and exact quartiles of every double feature column."""
    return an.summary_statistics(_d(spark, data_dir).features)


def column_profile(spark, data_dir):
    """Shape, types and non-NULL counts of the feature table."""
    return an.column_profile(_d(spark, data_dir).features)


def sample_preview(spark, data_dir, n: int = 20, seed: int = 42):
    """Repeatable sample of at most n feature rows."""
    return an.sample_preview(_d(spark, data_dir).features, n, seed)


def equal_weight_index(spark, data_dir):
    """Equal-weight index of members' close returns."""
    d = _d(spark, data_dir)
    returns = ind.return_columns(d.prices).select("ticker", "date", "ret_close")
    return an.equal_weight_index(d.membership, returns)


# quality ---------------------------------------------------------------------------------


def lookahead_rows(spark, data_dir):
    """Valid rows carrying a filing dated after the row (the filter of the valid rows, all columns kept)."""
    return qa.lookahead_rows(_d(spark, data_dir).features.where(an.is_valid_row()))


def range_violations(spark, data_dir):
    """Counts of out-of-range indicator values."""
    return qa.range_violations(_d(spark, data_dir).valid)


def price_spikes(spark, data_dir, threshold: float = 0.6):
    """Valid rows whose adjusted close moved beyond the threshold."""
    return qa.price_spikes(_d(spark, data_dir).valid, threshold)


def missing_report(spark, data_dir):
    """Share of NULLs for key feature columns by category."""
    return qa.missing_report(_d(spark, data_dir).features)


def stale_fundamentals(spark, data_dir, max_age_days: int = 120):
    """Feature rows whose latest filed fundamentals are more than ``max_age_days`` old."""
    return qa.stale_fundamentals(_d(spark, data_dir).features, max_age_days)


# research --------------------------------------------------------------------------------


def known_ttm(spark, data_dir):
    """Trailing-twelve-month figures as known on each filing day."""
    raw = _d(spark, data_dir).raw
    return kt.known_ttm(raw.xbrl_facts, raw.metric_tags)


def factor_backtest(spark, data_dir):
    """Next-month returns of index members by quintile of five factors."""
    d = _d(spark, data_dir)
    return bt.factor_backtest(d.features, d.membership)


def exit_event_study(spark, data_dir):
    """Abnormal returns around index exits by event type."""
    d = _d(spark, data_dir)
    returns = materialize(ind.return_columns(d.prices).select("ticker", "date", "ret_close"))
    return bt.exit_event_study(d.corporate_events, returns, an.equal_weight_index(d.membership, returns))


def volatility_forecast(spark, data_dir):
    """Volatility over the next 30 price rows, by a model of each year fitted to the past."""
    return vm.volatility_forecast(_d(spark, data_dir).price_features)


def survivorship_bias(spark, data_dir):
    """Yearly index return beside that of today's members, and how well the companies that left are priced."""
    d = _d(spark, data_dir)
    return bt.survivorship_bias(d.membership, ind.return_columns(d.prices), d.end)


def return_peers(spark, data_dir):
    """The five tickers whose daily returns correlate most with each ticker's."""
    return peers.return_peers(daily_returns(spark, data_dir))


def training_panel(spark, data_dir):
    """Members' ranked features with the return that followed, written as a training and a test dataset and read back."""
    d = _d(spark, data_dir)
    paths = panel.write_panel(panel.training_panel(d.features, d.membership), scratch_path(spark, "panel"))
    return spark.read.parquet(*paths.values())


def ttm_accuracy(spark, data_dir):
    """Trailing-twelve-month figures of the feature table beside those known on each filing day."""
    d = _d(spark, data_dir)
    return kt.ttm_accuracy(d.ttm, known_ttm(spark, data_dir), fu.ttm_metric_names(d.raw.metric_tags))
