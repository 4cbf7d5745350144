"""Column expressions that extract rows and cells from stored HTML pages.

Matching nested tags is the only step that Spark's built-in functions cannot express, so each page
is parsed once by an Arrow UDF. All downstream steps operate on the arrays it returns.
"""

import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from placetally.functions import ColumnOrName, as_column
from placetally.sources import markup
from placetally.sources.markup import Element, PageReader

# Pickle the parser modules by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pages and their cells use many times more memory as Python objects, so only this much HTML is
# converted at a time.
_CHUNK_BYTES = 1 << 20

_STRING_LIST_TYPE = pa.list_(pa.string())
_ROWS_TYPE = pa.list_(
    pa.struct(
        {"rank": pa.int64(), "cell_count": pa.int32(), "cells": _STRING_LIST_TYPE}
    )
)
_GRID_TYPE = pa.list_(pa.struct({"is_heading": pa.bool_(), "cells": _STRING_LIST_TYPE}))


@dataclass(frozen=True)
class Layout:
    """Selectors and options for locating records in a page.

    The container is the first match of ``tag``, ``.class`` or ``tag.class``. Rows and cells are
    its descendants at any depth. If ``row`` is None, the whole container is one row.
    """

    container: str
    row: str | None = "tr"
    cell: str = "td"
    skip_rows: int = 0
    min_cells: int = 1
    cells_read: int | None = None


def parse_table_rows(
    html: ColumnOrName, layout: Layout, max_rows: Column | int | None = None
) -> Column:
    """Return an array of ``(rank, cell_count, cells)``, or null if there is no closed container.

    Rank starts at 1 after the skipped rows. Rows with too few cells are included and count
    toward ``max_rows``; ``cells`` holds the text of the first ``layout.cells_read`` cells.
    """
    return _apply_page_udf(
        partial(_parse_ranked_rows, layout),
        _ROWS_TYPE,
        html,
        lit(max_rows).cast("bigint"),
    )


def parse_table_grid(html: ColumnOrName, container: str) -> Column:
    """Parse a table into an array of ``(is_heading, cells)``, laid out as a browser would.

    A cell's text is repeated in every column and row that it spans, ``th`` is treated like ``td``,
    and nested tables add no rows. ``is_heading`` marks rows that have no ``td``. Row spans are
    capped at the table's height, and column spans at the width of its widest row.
    """
    return _apply_page_udf(partial(_parse_grid_rows, container), _GRID_TYPE, html)


def _apply_page_udf(
    parse_page: Callable,
    return_type: pa.DataType,
    html: ColumnOrName,
    *extra_columns: Column
) -> Column:
    def parse_chunk(*columns: pa.Array) -> pa.Array:
        reader = PageReader()
        pages = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [parse_page(reader, *page) if page[0] else None for page in pages],
            return_type,
        )

    def parse_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            parse_chunk(*(column[row_slice] for column in columns))
            for row_slice in _iter_chunks(columns[0])
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    parse_udf = arrow_udf(parse_batch, from_arrow_type(return_type))
    # Mark the UDF nondeterministic, or the optimizer duplicates it into each filter on its result.
    return parse_udf.asNondeterministic()(
        make_valid_utf8(as_column(html)), *extra_columns
    )


def _iter_chunks(pages: pa.Array) -> Iterator[slice]:
    """Yield slices of whole pages, ending each slice as soon as it reaches ``_CHUNK_BYTES``."""
    start, size = 0, 0
    for end, length in enumerate(pc.binary_length(pages).to_pylist(), 1):
        size += length or 0
        if size >= _CHUNK_BYTES or end == len(pages):
            yield slice(start, end)
            start, size = end, 0


def _parse_ranked_rows(
    layout: Layout, reader: PageReader, html: str, max_rows: int | None
) -> list[tuple] | None:
    row_tag = layout.row and layout.row.lower()
    cell_tag = layout.cell.lower()
    row_limit = None if max_rows is None else layout.skip_rows + max(max_rows, 0)
    if row_tag:
        elements = reader.open(html, layout.container, [row_tag, cell_tag], row_limit)
    else:
        elements = reader.open(html, layout.container, [cell_tag])
    if elements is None:
        return None
    container, *descendants = elements
    rows = [e for e in descendants if e.tag.name == row_tag] if row_tag else [container]
    cells = [element for element in descendants if element.tag.name == cell_tag]
    starts = [cell.start for cell in cells]
    ranked_rows = []
    for rank, row in enumerate(rows[layout.skip_rows : row_limit], 1):
        row_cells = cells[
            bisect_left(starts, row.start + 1) : bisect_left(starts, row.end)
        ]
        ranked_rows.append(
            (
                rank,
                len(row_cells),
                list(map(reader.text, row_cells[: layout.cells_read])),
            )
        )
    return ranked_rows


def _parse_grid_rows(
    selector: str, reader: PageReader, html: str
) -> list[tuple] | None:
    elements = reader.open(html, selector, ["tr", "td", "th"])
    if elements is None:
        return None
    rows = _get_outermost_rows(elements)
    grid = [{} for _ in rows]
    width = _get_max_row_width(rows)
    for row_index, cells in enumerate(rows):
        column = 0
        for cell in cells:
            while column in grid[row_index]:
                column += 1
            grid[row_index][column] = text = reader.text(cell)
            if "colspan" in cell.tag.attributes or "rowspan" in cell.tag.attributes:
                spanned_columns = range(
                    column, column + _parse_span(cell, "colspan", width)
                )
                for row in grid[
                    row_index : row_index + _parse_span(cell, "rowspan", len(rows))
                ]:
                    row.update(dict.fromkeys(spanned_columns, text))
    return [
        (
            all(cell.tag.name == "th" for cell in cells),
            list(map(row.get, range(max(row, default=-1) + 1))),
        )
        for cells, row in zip(rows, grid)
    ]


def _get_outermost_rows(elements: list[Element]) -> list[list[Element]]:
    """Group cells by row, ignoring any elements nested inside a cell."""
    rows, cell_end = [], 0
    for element in elements[1:]:
        if element.start < cell_end:
            continue
        if element.tag.name == "tr":
            rows.append([])
        elif element.tag.name in ("td", "th") and rows:
            rows[-1].append(element)
            cell_end = element.end
    return rows


def _get_max_row_width(rows: list[list[Element]]) -> int:
    """Return the maximum number of cells in a row, including cells spanning from earlier rows."""
    width_deltas = [*map(len, rows), 0]
    for row_index, cells in enumerate(rows):
        for cell in cells:
            width_deltas[
                row_index + _parse_span(cell, "rowspan", len(rows) - row_index)
            ] -= 1
    return max(accumulate(width_deltas))


def _parse_span(cell: Element, attribute: str, limit: int) -> int:
    value = cell.tag.attributes.get(attribute, "").strip()
    return int(min(max(float(value), 1), limit)) if value.isdecimal() else 1
