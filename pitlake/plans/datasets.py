"""The dataset graph over one folder of raw tables.

:class:`Datasets` names every intermediate result of the build (parsed page
tables, member list, change log, crosswalk, membership, prices, filings, TTM
fundamentals, features) as a lazily built DataFrame, so Catalyst sees whole
chains at once and prunes columns up to the Parquet scans.  Only small tables
that many steps read are written when first used (see :meth:`Datasets._keep`).
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitlake.operators import analytics as an
from pitlake.operators import events as ev
from pitlake.operators import features as ft
from pitlake.operators import filings as fl
from pitlake.operators import fundamentals as fu
from pitlake.operators import identifiers as ids
from pitlake.operators import indicators as ind
from pitlake.operators import membership as mb
from pitlake.operators import pages as pg
from pitlake.operators import prices as pr
from pitlake.operators import quality as qa
from pitlake.schemas import SPAN_END, SPAN_START
from pitlake.session import materialize
from pitlake.sources.html import html_tables
from pitlake.sources.tables import Tables


class Datasets:
    """Every dataset of the build, derived from the raw tables in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        start: _dt.date = SPAN_START,
        end: _dt.date = SPAN_END,
        prices_override: DataFrame | None = None,
        materialize: bool = True,
        tables: dict[str, DataFrame] | None = None,
    ):
        """``tables`` replace raw tables of the folder, as when the price bars are kept as CSV."""
        self.spark = spark
        self.raw = Tables(spark, data_dir, tables)
        self.start = start
        self.end = end
        self._prices_override = prices_override
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a small, often reused table to the shared checkpoint folder once.

        The reference tables parsed from pages (member list, change log,
        crosswalk, membership spans) are a few rows per company but feed a
        dozen later steps; without this every consumer would re-parse the
        pages.  ``checkpoint`` is reliable: the files survive the loss of an
        executor and the lineage is cut.
        """
        if not self.materialize:
            return df
        return materialize(df)

    # pages -----------------------------------------------------------------
    @cached_property
    def html_tables(self) -> DataFrame:
        return self._keep(html_tables(self.raw.listing_pages))

    @cached_property
    def table_headers(self) -> DataFrame:
        # Read by the table choice and by both the member and change parsers.
        return self._keep(pg.table_headers(self.html_tables))

    @cached_property
    def matched_tables(self) -> DataFrame:
        return self._keep(pg.matched_tables(self.raw.listing_pages, self.table_headers))

    @cached_property
    def constituents(self) -> DataFrame:
        return self._keep(pg.constituents_from_pages(self.html_tables, self.table_headers, self.matched_tables))

    @cached_property
    def changes(self) -> DataFrame:
        return self._keep(
            pg.changes_from_pages(self.html_tables, self.table_headers, self.matched_tables, self.start, self.end)
        )

    # ids -------------------------------------------------------------------
    @cached_property
    def registry_entries(self) -> DataFrame:
        return ids.registry_entries(self.raw.id_registry)

    @cached_property
    def fallback_ids(self) -> DataFrame:
        return ids.fallback_ids(self.raw.id_fallback)

    @cached_property
    def former_members(self) -> DataFrame:
        return ids.former_members(self.changes, self.constituents)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self._keep(
            ids.id_crosswalk(self.constituents, self.changes, self.raw.id_registry, self.raw.id_fallback)
        )

    @cached_property
    def unresolved_ids(self) -> DataFrame:
        return ids.unresolved_ids(self.crosswalk)

    # membership and events ---------------------------------------------------
    @cached_property
    def spans(self) -> DataFrame:
        return self._keep(mb.membership_spans(self.constituents.select("ticker"), self.changes, self.start, self.end))

    @cached_property
    def membership(self) -> DataFrame:
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return mb.daily_membership(self.spans, self.crosswalk, parts)

    @cached_property
    def universe(self) -> DataFrame:
        return self._keep(mb.entity_universe(self.spans, self.crosswalk))

    @cached_property
    def corporate_events(self) -> DataFrame:
        return ev.corporate_events(self.changes)

    # prices ------------------------------------------------------------------
    @cached_property
    def vendor_prices(self) -> DataFrame:
        return pr.vendor_prices(self.raw.price_bars, self.universe)

    @cached_property
    def priced_tickers(self) -> DataFrame:
        """Tickers with at least one usable bar: the ticker set of ``vendor_prices``."""
        return self.vendor_prices.select("ticker").distinct()

    @cached_property
    def missing_prices(self) -> DataFrame:
        return pr.missing_prices(self.universe, self.priced_tickers)

    @cached_property
    def price_table(self) -> DataFrame:
        """The price table the backfill resumes from: the last written one, else the vendor's."""
        return self._prices_override if self._prices_override is not None else self.vendor_prices

    @cached_property
    def pending_backfill(self) -> DataFrame:
        if self._prices_override is None:
            return pr.pending_backfill(self.missing_prices, self.priced_tickers)
        return pr.pending_backfill(self.missing_prices, self._prices_override)

    @cached_property
    def backfill_bars(self) -> DataFrame:
        return pr.backfill_bars(self.raw.backfill_responses)

    @cached_property
    def backfill_failures(self) -> DataFrame:
        return pr.backfill_failures(self.pending_backfill, self.backfill_bars)

    @cached_property
    def prices(self) -> DataFrame:
        if self._prices_override is None:
            return pr.completed_prices(self.vendor_prices, self.universe, self.backfill_bars, self.raw.backfill_responses)
        return pr.price_backfill(
            self.price_table, self.pending_backfill, self.backfill_bars, self.raw.backfill_responses
        )

    @cached_property
    def price_features(self) -> DataFrame:
        return ind.price_features(self.prices)

    # filings -----------------------------------------------------------------
    @cached_property
    def preferred_units(self) -> DataFrame:
        return fl.preferred_units(self.raw.xbrl_facts)

    @cached_property
    def filtered_filings(self) -> DataFrame:
        return fl.filtered_filings(self.raw.xbrl_facts, self.preferred_units)

    @cached_property
    def latest_filings(self) -> DataFrame:
        return fl.latest_filings(fl.latest_by_unit(self.raw.xbrl_facts))

    @cached_property
    def catalogue_latest(self) -> DataFrame:
        """Latest facts of catalogue tags only: what the statement panel reads.

        Units are chosen per (company, tag), so dropping other tags first gives
        the same rows while every later step reads less.
        """
        facts = self.raw.xbrl_facts.join(self.raw.metric_tags.select("tag"), "tag", "left_semi")
        return fl.latest_filings(fl.latest_by_unit(facts))

    @cached_property
    def alias_resolution(self) -> DataFrame:
        return fl.alias_resolution(self.catalogue_latest, self.raw.metric_tags)

    @cached_property
    def fundamentals(self) -> DataFrame:
        return fl.fundamentals_panel(fl.metric_facts(self.catalogue_latest, self.raw.metric_tags), self.raw.facts_requests)

    @cached_property
    def missing_fundamentals(self) -> DataFrame:
        return fl.missing_fundamentals(self.raw.facts_requests, self.fundamentals)

    @cached_property
    def periods(self) -> DataFrame:
        return fu.period_collapse(self.fundamentals)

    @cached_property
    def ttm(self) -> DataFrame:
        return fu.ttm_fundamentals(self.periods, fu.ttm_metric_names(self.raw.metric_tags))

    # features ------------------------------------------------------------------
    @cached_property
    def asof(self) -> DataFrame:
        return ft.asof_filings(self.price_features, self.ttm)

    @cached_property
    def metadata(self) -> DataFrame:
        return ft.company_metadata(self.constituents)

    @cached_property
    def features(self) -> DataFrame:
        return ft.daily_features(self.asof, self.metadata)

    @cached_property
    def valid(self) -> DataFrame:
        return an.valid_feature_rows(self.features)

    @cached_property
    def snapshot(self) -> DataFrame:
        return an.latest_snapshot(self.valid)

    @cached_property
    def failure_log(self) -> DataFrame:
        return qa.failure_log(self.missing_prices, self.backfill_failures, self.missing_fundamentals, self.unresolved_ids)
