"""Visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from silverline.llm.shared import with_short_batches

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "datalist", "iframe", "object", "audio", "video", "canvas"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "fieldset"}
#: Parts of formulas and drawings that are not shown where they stand.
UNDRAWN = {
    "annotation", "annotation-xml", "mphantom", "title", "desc", "metadata", "defs", "symbol", "clippath", "mask", "marker", "pattern",
}
#: Start tags that leave an open head open; any other one begins the body.
HEAD_CONTENT = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
BLOCKS = PARAGRAPHS | {
    "address", "article", "aside", "body", "caption", "dd", "details", "dialog", "div", "dt", "figcaption", "footer",
    "form", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "option", "section", "summary", "tr",
}
#: What an opening tag closes first, and the elements beyond which it closes nothing.
ROW_PARTS = {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th", "caption"}, {"tr", "table"}),
    "th": ({"td", "th", "caption"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": (ROW_PARTS, {"table"}),
    "tbody": (ROW_PARTS, {"table"}),
    "tfoot": (ROW_PARTS, {"table"}),
}
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.IGNORECASE)

#: An element is shown, takes its room unseen (parts of it may be seen), or is left out with all inside it.
SHOWN, UNSEEN, GONE = 0, 1, 2

#: Items and cells nested deeper than this are plain lines, as their indents would outgrow the page.
DEEPEST = 40
_SPACE = re.compile(r"[ \t\n\r\f]+")

#: Columns are padded to their widest cell up to this many characters.
CELL_WIDTH = 60


class Lines:
    """Text under construction: finished lines and the one being written."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.now: list[str] = []

    def add(self, text: str) -> None:
        if text[:1] == " " and (not self.now or self.now[-1][-1:] == " "):
            text = text[1:]
        if text:
            self.now.append(text)

    def end_line(self, always: bool = False) -> None:
        line = "".join(self.now).rstrip(" ")
        if line or always:
            self.done.append(line)
        self.now = []

    def end_paragraph(self) -> None:
        self.end_line()
        if self.done and self.done[-1]:
            self.done.append("")

    def finished(self) -> list[str]:
        self.end_line()
        while self.done and not self.done[-1]:
            self.done.pop()
        return self.done


class Table:
    """Rows of cells, each cell a list of lines."""

    def __init__(self) -> None:
        self.rows: list[list[list[str]]] = []
        self._rows_left: dict[int, int] = {}  # by column: rows that a cell above still covers
        self._covered: set[int] = set()

    def start_row(self) -> None:
        self.rows.append([])
        self._covered = set(self._rows_left)
        self._rows_left = {column: n - 1 for column, n in self._rows_left.items() if n > 1}

    def add(self, lines: list[str], columns: int, rows: int) -> None:
        """Put a cell into the first free column; the others that it covers stay empty."""
        row = self.rows[-1]
        while len(row) in self._covered:
            row.append([""])
        for column in range(len(row), len(row) + columns):
            if rows > 1:
                self._rows_left[column] = rows - 1
        row.extend([lines or [""], *([[""]] * (columns - 1))])

    def lines(self) -> Iterator[str]:
        widths: dict[int, int] = {}
        if not any(line for row in self.rows for cell in row for line in cell):
            return
        for row in self.rows:
            for column, cell in enumerate(row[:-1]):
                widths[column] = max(widths.get(column, 0), *(len(x) for x in cell if len(x) <= CELL_WIDTH), 0)
        for row in self.rows:
            for parts in zip_longest(*row, fillvalue=""):
                yield "  ".join(x.ljust(widths.get(i, 0)) for i, x in enumerate(parts)).rstrip()


def _span(value: str | None, most: int) -> int:
    return min(int(value), most) if value and value.isdecimal() and len(value) < 6 else 1


class PageText(HTMLParser):
    """Builds the open elements of a page and writes their visible text as it goes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, tuple[Lines | None, int, int]]] = []  # tag, how it shows, its text and spans
        self.places: dict[str, list[int]] = {}  # where each tag stands in ``open``
        self.texts = [Lines()]
        self.tables: list[Table] = []
        self.lists: list[int | None] = []

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._inside("svg", "math"):
            self.handle_endtag(tag)
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            # Outside drawings and formulas, a slash does not close an element.
            self.set_cdata_mode(tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self._leave_head()
        if tag in BLOCKS and tag != "html" and tag != "body":
            self._close({"p"}, {"td", "th", "caption", "li", "table", "button"})
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        if tag == "body":
            self._close({"head"}, set())
        given = dict(attrs)
        style = given.get("style") or ""
        shown = self.open[-1][1] if self.open else SHOWN
        if tag in HIDDEN or "hidden" in given or (tag == "dialog" and "open" not in given) or _NO_DISPLAY.search(style) or (tag in UNDRAWN and self._inside("svg", "math")):
            shown = GONE
        elif shown != GONE and (found := _VISIBILITY.search(style)):
            shown = SHOWN if found[1].lower() == "visible" else UNSEEN
        if tag in VOID:
            if shown != GONE and tag in ("br", "hr"):
                self.texts[-1].end_line(always=tag == "br")
            return
        own = None
        if shown != GONE:
            if tag in ("td", "th", "caption") and self.tables and len(self.texts) < DEEPEST:
                if tag == "caption" or not self.tables[-1].rows:
                    self.tables[-1].start_row()
                own = Lines()
            elif tag == "li" and len(self.texts) < DEEPEST:
                self.texts[-1].end_line()
                own = Lines()
            elif tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.lists):
                self.texts[-1].end_paragraph()
            elif tag in BLOCKS or (tag == "text" and self._inside("svg")):
                self.texts[-1].end_line()
            if tag == "table":
                self.tables.append(Table())
            elif tag == "tr" and self.tables:
                self.tables[-1].start_row()
            elif tag in ("ul", "ol", "menu"):
                start = given.get("start") or "1"
                self.lists.append((int(start) if start.isdecimal() and len(start) < 10 else 1) if tag == "ol" else None)
        if own:
            self.texts.append(own)
        # A cell with a rowspan of 0 reaches down to the last row.
        rows = _span(given.get("rowspan"), 65534) or 65534
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, shown, (own, _span(given.get("colspan"), 1000) or 1, rows)))

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._inside("p"):
            self.handle_starttag("p", [])
        self._close({tag}, {"table"} if tag not in ("table", "body", "html") else set(), inner=True)

    def _inside(self, *tags: str) -> bool:
        return any(self.places.get(tag) for tag in tags)

    def _innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def _pop(self) -> tuple[str, int, tuple[Lines | None, int, int]]:
        self.places[self.open[-1][0]].pop()
        return self.open.pop()

    def _leave_head(self) -> None:
        """End a head whose end tag was left out, unless one of its elements is still open."""
        if self.open and self.open[-1][0] == "head":
            self._pop()

    def _close(self, tags: set[str], within: set[str], inner: bool = False) -> None:
        """Close the innermost open element of ``tags``, and all inside it, but none beyond ``within``."""
        while (at := self._innermost(tags)) > self._innermost(within):
            while len(self.open) > at:
                self._finish(*self._pop())
            if inner or len(tags) < 2:
                return

    def _finish(self, tag: str, shown: int, kept: tuple[Lines | None, int, int]) -> None:
        if shown == GONE:
            return
        own, columns, rows = kept
        if own:
            self.texts.pop()
            lines = own.finished()
        if tag in ("td", "th", "caption") and own:
            self.tables[-1].add(lines, columns, rows)
        elif tag == "li" and own:
            mark = "- "
            if self.lists and self.lists[-1] is not None:
                mark = f"{self.lists[-1]}. "
                self.lists[-1] += 1
            indent = " " * len(mark)
            for number, line in enumerate(lines):
                self.texts[-1].done.append((indent if number else mark) + line if line else "")
        elif tag == "table":
            self.texts[-1].end_paragraph()
            self.texts[-1].done.extend(self.tables.pop().lines())
            self.texts[-1].end_paragraph()
        else:
            if tag in ("ul", "ol", "menu"):
                self.lists.pop()
            if tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.lists):
                self.texts[-1].end_paragraph()
            elif tag in BLOCKS or (tag == "text" and self._inside("svg")):
                self.texts[-1].end_line()

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._leave_head()
        if self.open and self.open[-1][1] != SHOWN:
            return
        if self._inside("pre"):
            first, *rest = data.split("\n")
            self.texts[-1].now.append(first)
            for line in rest:
                self.texts[-1].end_line(always=True)
                self.texts[-1].now.append(line)
        else:
            self.texts[-1].add(_SPACE.sub(" ", data))

    def text(self) -> str:
        while self.open:
            self._finish(*self._pop())
        return "\n".join(self.texts[0].finished()).strip("\n")


def visible_text(html: str | None) -> str:
    """All text a page shows: blocks on lines of their own, lists marked, table cells aligned."""
    page = PageText()
    page.feed(html or "")
    page.close()
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the visible text of each whole page.

    A null or empty page gives an empty text; broken markup is read as browsers do, with
    missing tags implied.  Every row gives one row.
    """
    with_short_batches(pages.sparkSession)
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], names=schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(render, schema)
