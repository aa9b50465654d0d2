"""Visible text of HTML pages, laid out as a reader sees it."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN = frozenset("head script style template noscript iframe object canvas audio video datalist title".split())
# Parts of drawings and formulas that aren't shown themselves.
UNDRAWN = frozenset("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html"
    " legend li main menu nav ol optgroup option p pre section select summary table textarea ul caption tr".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
APART = frozenset("mtd mtr td text th".split())  # elements in a line that are placed apart from each other
UNWRITTEN = frozenset("checkbox color file hidden image password radio range".split())  # types of input that show no text of their own
# Layout stays within these limits, so that the text of a page is never much longer than the page.  No text is cut.
MAX_OPEN = 512  # elements inside each other; deeper ones stand beside each other
MAX_NESTED = 16  # lists and tables inside each other; deeper ones are plain lines
MAX_CELL = 80  # characters that a cell adds to the width of its column
MAX_INDENT = 240  # characters before an aligned cell
MAX_COLUMNS = 100  # columns that cells can span
# Elements that a start tag closes by implication, and the ancestors that stop the search for them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, adding end tags that HTML lets authors leave out."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def _close(self, tags: set[str], limits: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in limits:
                return
            if self.open[at].tag in tags:
                del self.open[at:]
                return self._close(tags, limits)

    def _drawing(self) -> bool:
        """Whether a drawing or formula is open."""
        return any(node.tag in ("svg", "math") for node in self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "div", "table", "button"})
        if len(self.open) >= MAX_OPEN:
            self.open.pop()
        node = Node(tag, dict(attrs))
        if tag in UNDRAWN and self._drawing():
            node.attributes["hidden"] = None
        self.open[-1].children.append(node)
        if tag not in EMPTY:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas have elements that end with their start tag.
        if tag not in EMPTY and self._drawing():
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in ("table", "td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.open.pop()
        self.open[-1].children.append(unescape(data) if self.open[-1].tag == "textarea" else data)

    def close(self) -> None:
        if self.cdata_elem == "textarea":  # without an end tag it has the rest of the page
            rest, self.rawdata = self.rawdata, ""
            self.handle_data(rest)
        super().close()


class Lines:
    """Lines of text under construction: white space collapses, and blocks ask for gaps between lines."""

    def __init__(self):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = 0

    def text(self, data: str) -> None:
        self.words.append(data)

    def end(self, gap: int = 0) -> None:
        """End the current line; ``gap`` empty lines at least stand before the next text."""
        line = " ".join("".join(self.words).split())
        self.words = []
        if line:
            self.put([line])
        self.gap = max(self.gap, gap)

    def put(self, lines: list[str]) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        self.lines += lines


def hidden(node: Node) -> bool:
    """Whether an element is never shown."""
    own = node.attributes
    return node.tag in HIDDEN or "hidden" in own or bool(own.get("style") and INVISIBLE.search(own["style"])) or (node.tag == "input" and own.get("type") == "hidden")


def _marked(mark: str, lines: list[str]) -> list[str]:
    """Lines with a mark before the first, the others indented below it."""
    return [(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)]


def _list_lines(node: Node, depth: int) -> list[str]:
    """List items with a bullet or number, and indented without one what stands between them."""
    start = node.attributes.get("start") or "1"
    number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
    lines = []
    for is_item, run in groupby(node.children, lambda child: isinstance(child, Node) and child.tag == "li"):
        if not is_item:
            lines += _marked("  ", render(list(run), depth))
            continue
        for item in run:
            if not hidden(item):
                lines += _marked(f"{number}. " if node.tag == "ol" else "- ", render(item.children, depth))
                number += 1
    return lines


def _sort_table(node: Node, rows: list[list[Node] | None], beside: list[Node | str], row: list[Node] | None = None) -> None:
    """Sort what is in a table into rows of cells and what stands beside them.

    Cells without a row share one.  Rows and cells are also found inside
    elements that don't belong into a table, such as forms.  None stands
    between rows where a head, body or foot begins or ends.
    """
    for child in node.children:
        if isinstance(child, str) or child.tag == "table":
            beside.append(child)
        elif hidden(child):
            continue
        elif child.tag in ("td", "th"):
            if row is None:
                row = []
                rows.append(row)
            row.append(child)
        elif child.tag == "tr":
            row = None
            rows.append([])
            _sort_table(child, rows, beside, rows[-1])
        elif child.tag in ("thead", "tbody", "tfoot"):
            row = None
            rows.append(None)
            _sort_table(child, rows, beside)
            rows.append(None)
        else:
            rest = Node(child.tag, child.attributes)
            _sort_table(child, rows, rest.children, row)
            beside.append(rest)


def _span(cell: Node, name: str, most: int) -> int:
    """Columns or rows that a cell spans; 0 rows are all that follow."""
    value = (cell.attributes.get(name) or "1").strip()
    count = int(value) if re.fullmatch(r"[0-9]{1,5}", value) else 1
    return min(count or (most if name == "rowspan" else 1), most)


def _placed(rows: list[list[Node] | None], depth: int) -> Iterator[list[tuple[int, list[str]]]]:
    """Column and lines of each cell that has text, row by row.

    A cell that spans rows keeps its columns in the rows below it free, up to
    the end of the table's head, body or foot.
    """
    taken: dict[int, int] = {}  # column: number of the first row in which it is free again
    for number, row in enumerate(rows):
        if row is None:
            taken.clear()
            continue
        column, cells = 0, []
        for cell in row:
            while taken.get(column, 0) > number:
                column += 1
            if lines := render(cell.children, depth):
                cells.append((column, lines))
            width, height = _span(cell, "colspan", MAX_COLUMNS), _span(cell, "rowspan", 65534)
            if height > 1:
                taken.update((at, number + height) for at in range(column, min(column + width, MAX_COLUMNS)))
            column += width
        yield cells


def _table_lines(node: Node, depth: int) -> list[str]:
    """Cells in aligned columns, below what else the table has.

    A cell that is longer than its column's width moves the rest of its line.
    """
    found: list[list[Node] | None] = []
    beside: list[Node | str] = []
    _sort_table(node, found, beside)
    lines, rows = render(beside, depth), list(_placed(found, depth))
    widths: dict[int, int] = {}
    for column, cell in (placed for cells in rows for placed in cells):
        widths[column] = max(widths.get(column, 0), min(max(map(len, cell)), MAX_CELL))
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column] = min(at, MAX_INDENT)
        at += widths[column] + 2
    for cells in rows:
        number = 0
        while cells:
            parts, length = [], 0
            for column, cell in cells:
                if cell[number]:
                    gap = max(starts[column] - length, 2 if length else 0)
                    parts += [" " * gap, cell[number]]
                    length += gap + len(cell[number])
            lines.append("".join(parts))
            number += 1
            cells = [placed for placed in cells if len(placed[1]) > number]
    return lines


def _field_text(field: Node) -> str:
    """What an input field or a button made of one shows: its value, or else the hint in it."""
    own = field.attributes
    kind = (own.get("type") or "text").lower()
    if kind in UNWRITTEN:
        return own.get("alt") or "" if kind == "image" else ""
    return own.get("value") or own.get("placeholder") or ""


def render(children: list[Node | str], depth: int = 0) -> list[str]:
    """Lines of text of a row of nodes inside ``depth`` lists and tables, without an empty line at either end."""
    out = Lines()
    waiting: list = [iter(children)]
    ends: list[int | None] = []
    while waiting:
        child = next(waiting[-1], None)
        if child is None:
            waiting.pop()
            if ends and (gap := ends.pop()) is not None:
                out.end(gap)
        elif isinstance(child, str):
            out.text(child)
        elif hidden(child):
            continue
        elif child.tag in ("br", "hr"):
            out.end()
        elif child.tag == "img":
            out.text(child.attributes.get("alt") or "")
        elif child.tag == "input":
            out.text(f" {_field_text(child)} ")
        elif child.tag == "textarea":
            out.end()
            lines = "".join(plain_text(child)).expandtabs().strip("\n").split("\n")
            if any(lines):
                out.put(lines)
        elif child.tag == "li" and depth < MAX_NESTED:
            out.end()
            if lines := _marked("- ", render(child.children, depth + 1)):
                out.put(lines)
        elif child.tag == "option" and child.attributes.get("label"):
            out.end()
            out.text(child.attributes["label"])
            out.end()
        elif child.tag == "pre" or (child.tag in ("ul", "ol", "menu", "table") and depth < MAX_NESTED):
            out.end(1)
            if child.tag == "pre":
                lines = "".join(plain_text(child)).expandtabs().strip("\n").split("\n")
            else:
                lines = (_table_lines if child.tag == "table" else _list_lines)(child, depth + 1)
            if any(lines):
                out.put(lines)
            out.end(1)
        else:
            gap = (1 if child.tag in SPACED else 0) if child.tag in BLOCKS else None
            if gap is not None:
                out.end(gap)
            if child.tag == "optgroup":
                out.text(child.attributes.get("label") or "")
                out.end()
            ends.append(gap)
            waiting.append(iter([" ", *child.children, " "] if child.tag in APART else child.children))
    out.end()
    return out.lines


def plain_text(node: Node) -> Iterator[str]:
    """Text below a node as written."""
    waiting = [iter(node.children)]
    while waiting:
        child = next(waiting[-1], None)
        if child is None:
            waiting.pop()
        elif isinstance(child, str):
            yield child
        elif child.tag == "br":
            yield "\n"
        elif not hidden(child):
            waiting.append(iter(child.children))


def page_text(html: str | None) -> str:
    """All visible text of a page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(render(builder.root.children))


def visible_text(html: str | Column) -> Column:
    """Column of the visible text of an HTML column.

    Paragraphs, headings, lists and tables stand apart by an empty line, list
    items have bullets or numbers, and table cells are aligned.  Nothing that
    a browser shows is left out, navigation, footers and what stands in form
    fields included; scripts, styles and hidden elements are.  Null and empty
    pages give empty text.  Time and length of the text grow in proportion to
    the page: very wide cells and deeply nested lists lose their alignment,
    not their text.
    """

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sys.setrecursionlimit(1_000_000)  # lists and tables may be nested deeply
        for pages in batches:
            yield pa.array((page_text(page.as_py()) for page in pages), type=pa.string())

    of_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of_batches, "string")(html)
