"""From parsed HTML tables to the member list and the change log.

Tables are identified by their headers, not by position on the page, so a
decoy table before the real one (or a layout change) does not break parsing.
All steps are joins and aggregations over ``html_tables`` output; the
per-table working sets (header rows, column maps) are tiny.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import parse_listing_date
from pitlake.schemas import SPAN_END, SPAN_START

# Keyword groups a table's headers must satisfy, per kind of table: every group
# needs some header that contains one of its keywords.
TABLE_KINDS = {
    "members": [["symbol", "ticker"], ["security", "company"], ["cik"], ["date"]],
    "changes": [["date"], ["ticker", "symbol"], ["removed"]],
}

CONSTITUENT_COLUMNS = ["ticker", "company_name", "gics_sector", "gics_sub_industry", "date_added", "cik"]
CHANGE_COLUMNS = [
    "date",
    "added_ticker",
    "added_company_name",
    "removed_ticker",
    "removed_company_name",
    "change_reason",
]


def table_headers(tables: DataFrame) -> DataFrame:
    """Flattened, lower-cased header of every column of every table.

    The header rows of a table are its leading all-``th`` rows.  A column's
    header joins its texts from those rows top to bottom with one space,
    skipping NULLs.  Every column position up to the widest row gets a row,
    with a NULL header when nothing names it.
    """
    keys = ["page_id", "table_no"]
    bounds = tables.groupBy(*keys).agg(
        F.min(F.when(~F.col("is_header"), F.col("row_no"))).alias("first_data_row"),
        F.max(F.size("cells")).alias("width"),
    )
    lead = (
        tables.join(bounds, keys)
        .where(F.col("is_header") & (F.col("first_data_row").isNull() | (F.col("row_no") < F.col("first_data_row"))))
        .select(*keys, "row_no", F.posexplode("cells").alias("col_no", "text"))
        .where(F.col("text").isNotNull())
        .groupBy(*keys, "col_no")
        .agg(F.sort_array(F.collect_list(F.struct("row_no", "text"))).alias("parts"))
        .select(
            *keys,
            F.col("col_no").cast("int").alias("col_no"),
            F.lower(F.trim(F.array_join(F.transform("parts", lambda p: p["text"]), " "))).alias("header"),
        )
    )
    positions = bounds.where(F.col("width") > 0).select(
        *keys, F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("col_no")
    )
    return (
        positions.join(lead, keys + ["col_no"], "left")
        .select(*keys, "col_no", F.when(F.col("header") != "", F.col("header")).alias("header"))
    )


def matched_tables(pages: DataFrame, headers: DataFrame, kinds: dict = TABLE_KINDS) -> DataFrame:
    """Per fetched page and kind, the first table whose headers satisfy every keyword group.

    ``table_no`` is NULL when no table of the page qualifies; such pages are
    reported by the callers instead of failing the job.
    """
    keys = ["page_id", "table_no"]
    flags = []
    checks = []
    for kind, groups in kinds.items():
        names = []
        for i, group in enumerate(groups):
            name = f"{kind}_{i}"
            hit = None
            for k in group:
                cond = F.coalesce(F.col("header").contains(k), F.lit(False))
                hit = cond if hit is None else (hit | cond)
            flags.append(F.max(hit.cast("int")).alias(name))
            names.append(name)
        ok = None
        for n in names:
            ok = (F.col(n) == 1) if ok is None else (ok & (F.col(n) == 1))
        checks.append(F.min(F.when(ok, F.col("table_no"))).alias(kind))
    per_table = headers.groupBy(*keys).agg(*flags)
    per_page = per_table.groupBy("page_id").agg(*checks)
    kind_names = list(kinds)
    fetched = pages.where(F.col("http_status") == 200).select(
        "page_id", F.explode(F.array(*[F.lit(k) for k in kind_names])).alias("kind")
    )
    picked = per_page.select(
        "page_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("table_no")) for k in kind_names])).alias("m"),
    ).select("page_id", "m.kind", F.col("m.table_no").cast("int").alias("table_no"))
    return fetched.join(picked, ["page_id", "kind"], "left").select("page_id", "kind", "table_no")


def unmatched_pages(matches: DataFrame, kind: str) -> DataFrame:
    """Fetched pages without a table of ``kind``: the report of pages that failed to parse."""
    return matches.where((F.col("kind") == kind) & F.col("table_no").isNull()).select(
        "page_id", "kind", F.lit(f"no {kind} table").alias("reason")
    )


def _column_map(headers: DataFrame, rules: list[tuple[str, object]]) -> DataFrame:
    """Column position per target name: each header takes the first rule it meets,
    and the leftmost header wins a target."""
    target = None
    for name, cond in rules:
        target = F.when(cond, F.lit(name)) if target is None else target.when(cond, F.lit(name))
    assigned = headers.where(F.col("header").isNotNull()).withColumn("target", target)
    return assigned.groupBy("page_id", "table_no").agg(
        *[F.min(F.when(F.col("target") == name, F.col("col_no"))).alias(f"{name}__col") for name, _ in rules]
    )


def _has(*words):
    h = F.col("header")
    out = None
    for w in words:
        c = h.contains(w)
        out = c if out is None else (out | c)
    return out


def constituent_rules():
    h = F.col("header")
    return [
        ("cik", h == "cik"),
        ("ticker", h.isin("symbol", "ticker")),
        ("company_name", h.isin("security", "company")),
        ("gics_sector", h.contains("gics sector") & ~h.contains("sub")),
        ("gics_sub_industry", h.contains("gics sub")),
        ("date_added", h.contains("date added") | (h == "date")),
    ]


def change_rules():
    return [
        ("date", _has("date")),
        ("added_ticker", _has("add") & _has("ticker", "symbol")),
        ("added_company_name", _has("add") & _has("compan", "name", "security")),
        ("removed_ticker", _has("rem") & _has("ticker", "symbol")),
        ("removed_company_name", _has("rem") & _has("compan", "name", "security")),
        ("change_reason", _has("reas", "note", "cause", "change")),
    ]


def _data_rows(tables: DataFrame, headers: DataFrame, matches: DataFrame, kind: str, rules) -> DataFrame:
    chosen = matches.where((F.col("kind") == kind) & F.col("table_no").isNotNull()).select("page_id", "table_no")
    cmap = _column_map(headers.join(chosen, ["page_id", "table_no"], "left_semi"), rules)
    rows = tables.where(~F.col("is_header")).join(chosen, ["page_id", "table_no"], "left_semi")
    return rows.join(cmap, ["page_id", "table_no"], "left")


def _cell(name: str):
    return F.get(F.col("cells"), F.col(f"{name}__col"))


def constituents_from_pages(tables: DataFrame, headers: DataFrame, matches: DataFrame) -> DataFrame:
    """Current index members: one row per data row of each page's member table.

    ``date_added`` is read as ISO or ``Month d, yyyy`` text and is NULL when
    unreadable (the row stays); ``cik`` is the cell text unchanged.
    """
    rows = _data_rows(tables, headers, matches, "members", constituent_rules())
    return rows.select(
        "page_id",
        "row_no",
        _cell("ticker").alias("ticker"),
        _cell("company_name").alias("company_name"),
        _cell("gics_sector").alias("gics_sector"),
        _cell("gics_sub_industry").alias("gics_sub_industry"),
        parse_listing_date(_cell("date_added")).alias("date_added"),
        _cell("cik").alias("cik"),
    )


def changes_from_pages(
    tables: DataFrame,
    headers: DataFrame,
    matches: DataFrame,
    start: _dt.date = SPAN_START,
    end: _dt.date = SPAN_END,
) -> DataFrame:
    """The index change log: data rows of each page's change table dated within [start, end].

    Rows whose date text does not read as a date (repeated headers, footnote
    marks, blanks) are dropped.  ``(page_id, row_no)`` orders the log.
    """
    rows = _data_rows(tables, headers, matches, "changes", change_rules())
    out = rows.select(
        "page_id",
        "row_no",
        parse_listing_date(_cell("date")).alias("date"),
        *[_cell(c).alias(c) for c in CHANGE_COLUMNS[1:]],
    )
    return out.where(F.col("date").between(F.lit(start), F.lit(end)))
