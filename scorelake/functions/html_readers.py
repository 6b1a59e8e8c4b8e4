"""Arrow UDFs that parse an HTML column into nested columns of links, rows and tables.

The UDFs extract only structure and raw text. Cell filtering, deduplication and type casting are handled
downstream by Spark expressions.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scorelake.functions.html_tree import COMMENT_TAG, parse

_TEXT_TYPE = pa.string()
_ANCHOR_TYPE = pa.struct(
    {
        "href": _TEXT_TYPE,
        "first_text": _TEXT_TYPE,
        "parent_tag": _TEXT_TYPE,
        "parent": pa.map_(_TEXT_TYPE, _TEXT_TYPE),
    }
)
_CELLS_TYPE = pa.list_(
    pa.struct(
        {
            "tag": _TEXT_TYPE,
            "stat": _TEXT_TYPE,
            "text": _TEXT_TYPE,
            "link_text": _TEXT_TYPE,
        }
    )
)
_ROWS_TYPE = pa.list_(
    pa.struct({"section": _TEXT_TYPE, "section_no": pa.int32(), "cells": _CELLS_TYPE})
)
_TABLE_TYPE = pa.struct({"id": _TEXT_TYPE, "rows": _ROWS_TYPE})
_COMMENT_TYPE = pa.struct(
    {"comment_no": pa.int32(), "fragment": _TEXT_TYPE, "rows": _ROWS_TYPE}
)
_ALL_SECTIONS = ("thead", "tbody", "tfoot")


class PageReader(NamedTuple):
    """An extraction function for a parsed page, paired with its Arrow return type."""

    read: Callable[[Element], Any]
    arrow_type: pa.DataType
    skip_plain_rows: bool = False

    def udf(self):
        read, arrow_type, skip_plain_rows = self

        def read_pages(pages: pa.Array) -> pa.Array:
            texts = (str(html.as_buffer() or b"", "utf-8", "replace") for html in pages)
            return pa.array(
                (read(parse(text, skip_plain_rows)) for text in texts),
                arrow_type,
                size=len(pages),
            )

        return F.arrow_udf(read_pages, from_arrow_type(arrow_type))

    def __call__(self, html: str) -> Column:
        # Mark as nondeterministic so the optimizer does not copy the UDF into filters, which would reparse each page.
        return self.udf().asNondeterministic()(html)


def anchor_reader(parent_attributes: Sequence[str] = ()) -> PageReader:
    """Build a reader for anchors with an ``href``: first direct text, parent tag and the given parent attributes."""

    def read(page: Element) -> list[tuple]:
        parents = {
            child: parent for parent in page.iter() for child in parent.findall("a")
        }
        return [
            _extract_anchor(a, parents[a], parent_attributes)
            for a in page.iter("a")
            if a.get("href") is not None
        ]

    return PageReader(read, pa.list_(_ANCHOR_TYPE))


def row_reader(stats: Collection[str]) -> PageReader:
    """Build a reader for all table rows, keeping only the cells whose ``data-stat`` is in ``stats``."""

    def read(page: Element) -> list[list[tuple]]:
        return [
            [_extract_cell(cell) for cell in row if cell.get("data-stat") in stats]
            for row in page.iter("tr")
        ]

    return PageReader(read, pa.list_(_CELLS_TYPE))


def table_reader(table_ids: Sequence[str]) -> PageReader:
    """Build a reader that returns the rows of the first table matching each id, or null if there is no match."""
    return PageReader(
        lambda page: [
            _extract_rows_by_table_id(page, table_id) for table_id in table_ids
        ],
        pa.list_(_ROWS_TYPE),
    )


def box_score_reader(table_id_pattern: str, markers: Sequence[str]) -> PageReader:
    """Build a reader for the scorebox, the footers of tables with a matching id, and each marker's first comment."""
    table_id_regex = re.compile(table_id_pattern)

    def read(page: Element) -> tuple:
        clubs = _find_descendants(
            _find_descendants(_find_divs_by_class(page, "scorebox"), "strong"), "a"
        )
        details = _find_descendants(_find_divs_by_class(page, "scorebox_meta"), "div")
        tables = [
            table
            for table in page.iter("table")
            if table_id_regex.fullmatch(table.get("id", ""))
        ]
        comments = [comment.get("text") for comment in page.iter(COMMENT_TAG)]
        return (
            [_extract_text(club) for club in clubs],
            [_extract_text(detail) for detail in details],
            [(table.get("id"), list(_rows(table, ("tfoot",)))) for table in tables],
            [(marker, _find_comment_by_marker(comments, marker)) for marker in markers],
        )

    text_list_type = pa.list_(_TEXT_TYPE)
    fields = {
        "clubs": text_list_type,
        "details": text_list_type,
        "tables": pa.list_(_TABLE_TYPE),
        "comments": pa.map_(_TEXT_TYPE, _COMMENT_TYPE),
    }
    return PageReader(read, pa.struct(fields), skip_plain_rows=True)


def _extract_text(element: Element) -> str:
    return "".join(element.itertext())


def _extract_anchor(
    anchor: Element, parent: Element, parent_attributes: Sequence[str]
) -> tuple:
    first_text = anchor.text or next(
        (child.tail for child in anchor if child.tail), None
    )
    return (
        anchor.get("href"),
        first_text,
        parent.tag,
        [(name, parent.get(name)) for name in parent_attributes],
    )


def _extract_cell(cell: Element) -> tuple:
    if not len(cell):
        return cell.tag, cell.get("data-stat"), cell.text or "", None
    return (
        cell.tag,
        cell.get("data-stat"),
        _extract_text(cell),
        next(map(_extract_text, cell.iter("a")), None),
    )


def _rows(table: Element, sections: Collection[str]) -> Iterator[tuple]:
    section_counts = Counter()
    for section in table:
        if section.tag in sections:
            section_counts[section.tag] += 1
            for row in section.findall("tr"):
                yield section.tag, section_counts[section.tag], [
                    _extract_cell(cell) for cell in row if cell.tag in ("td", "th")
                ]


def _extract_rows_by_table_id(page: Element, table_id: str) -> list[tuple] | None:
    tables = (table for table in page.iter("table") if table.get("id") == table_id)
    return next((list(_rows(table, _ALL_SECTIONS)) for table in tables), None)


def _find_comment_by_marker(comments: list[str], marker: str) -> tuple | None:
    matches = (
        (comment_no, text)
        for comment_no, text in enumerate(comments, 1)
        if marker in text
    )
    return next(
        (
            (comment_no, text, _extract_rows_by_table_id(parse(text), marker))
            for comment_no, text in matches
        ),
        None,
    )


def _find_divs_by_class(page: Element, class_name: str) -> list[Element]:
    return [
        div for div in page.iter("div") if class_name in div.get("class", "").split()
    ]


def _find_descendants(ancestors: list[Element], tag: str) -> list[Element]:
    """Return the distinct ``tag`` descendants of ``ancestors`` in document order."""
    descendants = (
        element
        for ancestor in ancestors
        for element in ancestor.iter(tag)
        if element is not ancestor
    )
    return list(dict.fromkeys(descendants))
