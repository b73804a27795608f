"""HTML tables of fetched pages as rows of cells.

Pages are parsed where they live: ``mapInPandas`` hands each executor Arrow
batches of pages and a small standard-library parser lays every ``<table>``
out as a browser would, expanding ``rowspan`` and ``colspan`` so that a
spanned cell's text repeats in every slot it covers.  Everything after that
(header flattening, table selection, column mapping) is plain Spark SQL.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The page parser travels with the task (pickled by value), so executors need
# no installed copy of this package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTML_TABLE_SCHEMA = "page_id bigint, table_no int, row_no int, is_header boolean, cells array<string>"

_ROW_GROUPS = ("thead", "tbody", "tfoot")
_SKIPPED = ("script", "style")


# A rowspan of 0 reaches to the end of the row group, which bounds every span.
_TO_GROUP_END = 65534


def _rowspan(value: str | None) -> int:
    return _TO_GROUP_END if (value or "").strip() == "0" else _span(value)


def _span(value: str | None) -> int:
    try:
        n = int((value or "1").strip())
    except ValueError:
        return 1
    return n if n >= 1 else 1


class _Table:
    """Grid layout state of one table."""

    def __init__(self, table_no: int):
        self.table_no = table_no
        self.rows: list[tuple[bool, list[str | None]]] = []
        # (row offset still to fill, column) -> text carried down by a rowspan
        self.pending: dict[int, tuple[int, str | None]] = {}
        self.row_cells: list[tuple[bool, str | None, int, int]] | None = None

    def start_row(self) -> None:
        self.row_cells = []

    def end_row(self) -> None:
        if self.row_cells is None:
            return
        grid: dict[int, str | None] = {}
        carried = {}
        for col, (left, text) in self.pending.items():
            grid[col] = text
            if left > 1:
                carried[col] = (left - 1, text)
        col = 0
        own = self.row_cells
        for _is_th, text, rowspan, colspan in own:
            while col in grid:
                col += 1
            for c in range(col, col + colspan):
                grid[c] = text
                if rowspan > 1:
                    carried[c] = (rowspan - 1, text)
            col += colspan
        self.pending = carried
        width = max(grid) + 1 if grid else 0
        cells = [grid.get(c) for c in range(width)]
        is_header = bool(own) and all(cell[0] for cell in own)
        self.rows.append((is_header, cells))
        self.row_cells = None

    def end_group(self) -> None:
        # A rowspan never reaches past its row group, as in a browser.
        if self.row_cells is not None:
            self.end_row()
        self.pending = {}


class _PageParser(HTMLParser):
    """Collects every table of a page; nested tables are numbered separately."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.stack: list[_Table] = []
        self.cell: dict | None = None
        self.skip_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in _SKIPPED:
            self.skip_depth += 1
            return
        if tag == "table":
            self._close_cell()
            table = _Table(len(self.tables))
            self.tables.append(table)
            self.stack.append(table)
            return
        if not self.stack:
            return
        table = self.stack[-1]
        if tag in _ROW_GROUPS:
            self._close_cell()
            table.end_group()
        elif tag == "tr":
            self._close_cell()
            if table.row_cells is not None:
                table.end_row()
            table.start_row()
        elif tag in ("td", "th"):
            self._close_cell()
            if table.row_cells is None:
                table.start_row()
            a = dict(attrs)
            self.cell = {
                "table": table,
                "is_th": tag == "th",
                "rowspan": _rowspan(a.get("rowspan")),
                "colspan": _span(a.get("colspan")),
                "parts": [],
            }
        elif tag == "br" and self.cell is not None:
            self.cell["parts"].append(" ")

    def handle_endtag(self, tag):
        if tag in _SKIPPED:
            self.skip_depth = max(0, self.skip_depth - 1)
            return
        if not self.stack:
            return
        table = self.stack[-1]
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_cell()
            table.end_row()
        elif tag in _ROW_GROUPS:
            self._close_cell()
            table.end_group()
        elif tag == "table":
            self._close_cell()
            table.end_group()
            self.stack.pop()

    def handle_data(self, data):
        if self.cell is not None and not self.skip_depth:
            self.cell["parts"].append(data)

    def _close_cell(self) -> None:
        cell = self.cell
        if cell is None:
            return
        self.cell = None
        text = "".join(cell["parts"]).strip()
        cell["table"].row_cells.append((cell["is_th"], text or None, cell["rowspan"], cell["colspan"]))

    def finish(self) -> list[_Table]:
        self.close()
        self._close_cell()
        while self.stack:
            self.stack.pop().end_group()
        return self.tables


def parse_tables(html: str | None) -> list[tuple[int, int, bool, list[str | None]]]:
    """Lay out every table of one page: ``(table_no, row_no, is_header, cells)`` rows."""
    if not html:
        return []
    parser = _PageParser()
    parser.feed(html)
    out = []
    for table in parser.finish():
        for row_no, (is_header, cells) in enumerate(table.rows):
            out.append((table.table_no, row_no, is_header, cells))
    return out


def _explode_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        page_ids, table_nos, row_nos, headers, cells = [], [], [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for table_no, row_no, is_header, row in parse_tables(html):
                page_ids.append(page_id)
                table_nos.append(table_no)
                row_nos.append(row_no)
                headers.append(is_header)
                cells.append(row)
        yield pd.DataFrame(
            {
                "page_id": pd.Series(page_ids, dtype="int64"),
                "table_no": pd.Series(table_nos, dtype="int32"),
                "row_no": pd.Series(row_nos, dtype="int32"),
                "is_header": pd.Series(headers, dtype="bool"),
                "cells": pd.Series(cells, dtype="object"),
            }
        )


def html_tables(pages: DataFrame) -> DataFrame:
    """Every table row of every successfully fetched page.

    Input: ``listing_pages`` (``page_id``, ``http_status``, ``html``).  Output:
    one row per ``<tr>`` with ``table_no`` and ``row_no`` counted from 0 in
    document order, ``is_header`` when all of the row's own cells are ``th``,
    and ``cells`` after span expansion (empty cells are NULL).  Error pages and
    pages without tables give no rows.
    """
    ok = pages.where(F.col("http_status") == 200).select("page_id", "html")
    return ok.mapInPandas(_explode_pages, HTML_TABLE_SCHEMA)
