"""Tables inside stored web pages, extracted on the executors.

Spark's XPath functions reject ordinary HTML (unclosed ``<br>``, entities), so
each task parses its batch of pages with the standard library's HTML parser
inside ``mapInPandas``. Work scales with the number of pages; every page is
parsed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

# Elements that never have children or an end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

#: Bytes of pages that go to a Python task at a time, and table rows that it hands back at a time.
BATCH_BYTES, BATCH_ROWS = 8 << 20, 10_000

TABLE_ROWS_SCHEMA = "page_id bigint, row_idx int, headers array<string>, cells array<string>"


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag, self.attrs, self.children = tag, attrs, []

    def text(self) -> str:
        parts: list[str] = []
        stack: list[object] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def find_all(self, tags: frozenset[str]) -> list[_Node]:
        """Descendant elements with one of ``tags``, in document order."""
        out, stack = [], list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                if node.tag in tags:
                    out.append(node)
                stack.extend(reversed(node.children))
        return out


class _TreeBuilder(HTMLParser):
    """Builds a plain element tree; an end tag closes up to its open element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def class_elements(html: str, token: str) -> list[_Node]:
    """Elements, in document order, whose class attribute holds ``token`` as a word."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    out, stack = [], list(reversed(builder.root.children))
    while stack:
        node = stack.pop()
        if isinstance(node, _Node):
            if token in node.attrs.get("class", "").split():
                out.append(node)
            stack.extend(reversed(node.children))
    return out


_ROW, _CELLS, _HEAD = frozenset({"tr"}), frozenset({"td", "th"}), frozenset({"th"})


def table_rows(html: str, css_class: str = "table", index: int = 1) -> list[tuple]:
    """Rows ``(row_idx, headers, cells)`` of the ``index``-th element of ``css_class``.

    The first ``tr`` gives the headers (its ``th`` texts) and no row; later rows
    give their ``td``/``th`` texts, stripped. Fewer matches give no rows.
    """
    found = class_elements(html or "", css_class)
    if len(found) <= index:
        return []
    rows = found[index].find_all(_ROW)
    if not rows:
        return []
    headers = [c.text().strip() for c in rows[0].find_all(_HEAD)]
    return [
        (i, headers, [c.text().strip() for c in tr.find_all(_CELLS)])
        for i, tr in enumerate(rows)
        if i > 0
    ]


def _extract(css_class: str, index: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = (
                (int(page_id), *row)
                for page_id, html in zip(pdf["page_id"], pdf["html"])
                for row in table_rows(html, css_class, index)
            )
            while out := list(islice(rows, BATCH_ROWS)):
                yield pd.DataFrame(out, columns=["page_id", "row_idx", "headers", "cells"])

    return run


def html_table_rows(pages: DataFrame, css_class: str = "table", index: int = 1) -> DataFrame:
    """Rows of the chosen class-table element of every page, as
    ``(page_id, row_idx, headers, cells)``; pages without it give no rows.

    Sets the session's bytes per Arrow batch to ``BATCH_BYTES``, so that a task holds few pages at
    a time. Spark's own bound counts rows, and pages are long."""
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return pages.select("page_id", "html").mapInPandas(
        _extract(css_class, index), TABLE_ROWS_SCHEMA
    )
