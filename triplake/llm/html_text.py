"""Render the visible text of web pages, laid out as blocks, lists and tables.

The page is read once.  Open elements form a stack; an element that HTML
closes by implication is closed when the next one starts.  When an element
closes, what it holds is laid out and handed to its parent, so deep nesting
needs no recursion.  Blocks are parted by blank lines, list items carry their
mark and indent, table cells are padded into columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from triplake.llm.common import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("annotation annotation-xml audio canvas datalist head iframe noscript object script style svg "
                   "template title video".split())
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
"""What can stand in a head; anything else ends it."""
PARAGRAPHS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
"""Blocks with a blank line before and after."""
BLOCKS = PARAGRAPHS | frozenset("address article aside body caption center dd details div dt fieldset figcaption footer "
                                "form header hgroup html li main menu nav optgroup option section summary "
                                "tbody td tfoot th thead tr".split())
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
          **{part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})
             for part in ("thead", "tbody", "tfoot")}}
"""Elements whose start closes others, and where the search for these stops."""
UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
SPACES = re.compile(r"[ \t\n\f\r]+")


class Element:
    """An open element: its tag and what it holds so far, in order.

    Visible inline elements add to ``parts`` of the element around them.
    """

    __slots__ = ("tag", "hidden", "parts", "cells", "count", "pre")

    def __init__(self, tag: str, hidden: bool, pre: bool, count: int = 0, parts: list | None = None):
        self.tag, self.hidden, self.pre, self.count = tag, hidden, pre, count
        self.parts: list[str | tuple[list[str], int]] = [] if parts is None else parts  # running text, or a block's lines and its margin
        self.cells: list = []  # of a row: its cells' lines; of a table: its rows


class Renderer(HTMLParser):
    """Reads one page; ``render`` returns its text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements with each tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        top = self.open[-1]
        if (top.tag == "head" and tag not in IN_HEAD) or (tag == "body" and self.places["head"]):
            self._close_through({"head"}, set())
            top = self.open[-1]
        if tag in BLOCKS and tag not in ("td", "th", "tr", "li", "option", "optgroup"):
            self._close_through({"p"}, {"td", "th", "table", "li", "div", "button"})
        if tag in CLOSES:
            closed, stop = CLOSES[tag]
            while self._close_through(closed, stop):
                pass
        top = self.open[-1]
        if tag == "br":
            top.parts.append("\n" if top.pre else "\x00")
        elif tag == "img" and not top.hidden:
            top.parts.append(dict(attrs).get("alt") or "")
        if tag in VOID:
            if tag == "hr":
                top.parts.append(([], 1))
            return
        given = dict(attrs) if attrs else {}
        hidden = (top.hidden or tag in HIDDEN or "hidden" in given
                  or bool(given.get("style") and UNSEEN_STYLE.search(given["style"])))
        start = given.get("start") or ""
        self.places[tag].append(len(self.open))
        self.open.append(Element(tag, hidden, top.pre or tag == "pre",
                                 int(start) - 1 if tag == "ol" and re.fullmatch(r"-?[0-9]{1,9}", start) else 0,
                                 None if hidden or tag in BLOCKS else top.parts))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag not in VOID:
            self._close_through({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead",
                                                                                  "tfoot", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close_through({"head"}, set())
        if not self.open[-1].hidden:
            self.open[-1].parts.append(data)

    def _close_through(self, tags: set[str], stop: set[str]) -> bool:
        """Close the innermost open element with one of the tags and all inside it, unless ``stop`` lies between."""
        at = self._innermost(tags)
        if not at or at < self._innermost(stop):
            return False
        while len(self.open) > at:
            self._close()
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of the tags; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def _close(self) -> None:
        element, parent = self.open.pop(), self.open[-1]
        tag = element.tag
        self.places[tag].pop()
        if element.hidden or tag not in BLOCKS:
            return
        lines = layout(element.parts, element.pre)
        if tag in ("td", "th"):
            row = self.open[self._innermost(("tr", "td", "th", "table"))]
            if row.tag == "tr":  # a form may stand between them
                row.cells.append(lines)
                return
        elif tag == "tr":
            row = element.cells + ([lines] if lines else [])
            if self.places["table"]:
                self.open[self.places["table"][-1]].cells.append(row)
                return
            lines = align([row])
        elif tag == "table":
            lines = lines + align(element.cells)
        elif tag == "li" and lines:
            parent.count += 1
            mark = f"{parent.count}. " if parent.tag == "ol" else "- "
            lines = [(" " * len(mark) if i else mark) + line if line else "" for i, line in enumerate(lines)]
        elif tag in ("dd", "blockquote"):
            lines = ["    " + line if line else "" for line in lines]
        nested = tag in ("ul", "ol") and bool(self.places["li"])
        parent.parts.append((lines, int(tag in PARAGRAPHS and not nested)))

    def render(self, page: str) -> str:
        self.feed(page)
        self.close()
        while len(self.open) > 1:
            self._close()
        return "\n".join(layout(self.open[0].parts, False))


def layout(parts: list[str | tuple[list[str], int]], pre: bool) -> list[str]:
    """Lines of running text and blocks; margins of neighbours collapse to the larger one."""
    lines: list[str] = []
    running: list[str] = []
    margin = 0

    def add(block: list[str], own: int) -> None:
        nonlocal margin, lines
        if block:
            if lines:
                lines.extend([""] * max(margin, own))
                lines.extend(block)
            else:
                lines = list(block) if len(parts) > 1 else block
            margin = own
        else:
            margin = max(margin, own)

    def flush() -> None:
        text = "".join(running)
        running.clear()
        if pre:
            block = text.replace("\x00", "\n").strip("\n").split("\n") if text.strip() else []
        else:
            block = [SPACES.sub(" ", line).strip(" ") for line in text.split("\x00")]
            while block and not block[-1]:
                block.pop()
            while block and not block[0]:
                block.pop(0)
        add(block, 0)

    for part in parts:
        if isinstance(part, str):
            running.append(part)
        else:
            if running:
                flush()
            add(*part)
    if running:
        flush()
    return lines


def align(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells as lines, each column as wide as its widest cell."""
    widths: list[int] = []
    for row in rows:
        for column, cell in enumerate(row):
            width = max(map(len, cell), default=0)
            if column < len(widths):
                widths[column] = max(widths[column], width)
            else:
                widths.append(width)
    lines = []
    for row in rows:
        for i in range(max(map(len, row), default=0)):
            cells = [(cell[i] if i < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
            lines.append("  ".join(cells).rstrip())
    return lines


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """The visible text of each page as ``(key, text)``.

    A null page has a null text and an empty one an empty text.  Broken markup
    is read as a browser would where that matters for text.  Repeated rows are
    kept; other columns are not read.
    """
    narrow = pages.select(pages[key].alias(key), pages[html].alias("html"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if page is None else Renderer().render(page.replace("\x00", ""))
                         for page in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=[key, "text"])

    return narrow.mapInArrow(rendered, f"{key} {narrow.schema[key].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
